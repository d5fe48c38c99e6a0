"""Column expressions over vector (array<double>) columns, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status of a point row, in the order the checks apply.
POINT_STATUSES = ("null_points", "null_element", "wrong_length", "not_finite", "ok")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_doubles(c) -> Column:
    """Cast any numeric array to array<double>."""
    return _col(c).cast("array<double>")


def has_no_null(points) -> Column:
    """Vector present and free of NULL elements (an empty array passes)."""
    p = _col(points)
    return p.isNotNull() & ~F.exists(p, lambda v: v.isNull())


def all_finite(points) -> Column:
    p = _col(points)
    return F.forall(p, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))


def point_status(points, dim) -> Column:
    """'null_points', 'null_element', 'wrong_length', 'not_finite' or 'ok', the first that applies."""
    p, d = _col(points), (_col(dim) if not isinstance(dim, int) else F.lit(dim))
    return (
        F.when(p.isNull(), "null_points")
        .when(F.exists(p, lambda v: v.isNull()), "null_element")
        .when(d.isNull() | (F.size(p) != d), "wrong_length")
        .when(~all_finite(p), "not_finite")
        .otherwise("ok")
    )


def is_usable(points, dim) -> Column:
    """Present, no NULL element, exactly ``dim`` values, all finite."""
    p, d = _col(points), (_col(dim) if not isinstance(dim, int) else F.lit(dim))
    return F.coalesce(has_no_null(p) & (F.size(p) == d) & all_finite(p), F.lit(False))


def usable_or_null(points, dim) -> Column:
    """The vector when usable, else NULL: the form handed to numeric kernels."""
    return F.when(is_usable(points, dim), _col(points))


def layout_dims(spaces: DataFrame) -> dict:
    """space -> dim of a layout table, for jobs that hold one model or result per layout."""
    return {r["space"]: r["dim"] for r in spaces.select("space", "dim").collect()}


def with_dim(df: DataFrame, spaces: DataFrame, name: str = "_dim", space_col: str = "space") -> DataFrame:
    """Attach each row's layout length; NULL for an unknown layout."""
    right = spaces.select(F.col("space").alias("_space_key"), F.col("dim").cast("int").alias(name))
    return df.join(right, F.col(space_col) == F.col("_space_key"), "left").drop("_space_key")


def sq_distance(a, b) -> Column:
    """Squared Euclidean distance of two equal-length vectors."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def element_mean_rows(df: DataFrame, keys: list[str], points: str, out: str = "mean", count: str = "n_points") -> DataFrame:
    """Element-wise mean vector and row count per key group.

    Vectors are exploded into (position, value) cells and averaged with a partial
    (map-side) aggregate, so a hot group never gathers its rows in one task; only
    groups x dim cells are shuffled and reassembled.
    """
    cells = df.select(*keys, F.posexplode(points).alias("_pos", "_val"))
    per_cell = cells.groupBy(*keys, "_pos").agg(F.avg("_val").alias("_avg"), F.count(F.lit(1)).alias("_n"))
    return per_cell.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_avg"))), lambda e: e["_avg"]).alias(out),
        F.max("_n").alias(count),
    )
