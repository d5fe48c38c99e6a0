"""Assembling vectors and sparse cells into matrices, with Spark's array functions.

These build one array value per group (a model's mean matrix, a covariance), so groups are
matrices of model size; the row-level work before them is ordinary partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reasons a sparse matrix is rejected, in the order they are tested.
BAD_MATRIX_REASONS = ("null_value", "index_out_of_range", "conflicting_cells")


def array_concat_agg(df: DataFrame, group: list[str], order: str, value: str, out: str = "flat",
                     count: str = "n_arrays") -> DataFrame:
    """Concatenate each group's arrays in ascending ``order`` into one flat array.

    NULL arrays are skipped, NULL elements stay in place, and a group with no non-NULL array
    gives []. Row order in the input does not matter; only ``order`` does.
    """
    parts = F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(*group).agg(
        F.count(value).alias(count),
        F.flatten(F.transform(F.array_sort(parts), lambda e: e["v"])).alias(out),
    )


def stack_rows(df: DataFrame, group: list[str], order: str, value: str, out: str = "matrix") -> DataFrame:
    """Stack each group's row vectors, in ascending ``order``, into one 2-D array."""
    parts = F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return df.groupBy(*group).agg(F.transform(F.array_sort(parts), lambda e: e["v"]).alias(out))


def reshape_flat(flat) -> F.Column:
    """Reshape [rows, cols, v...] into a rows x cols matrix, row by row.

    A length other than 2 + rows * cols, or a non-positive or fractional shape, raises.
    """
    c = F.col(flat) if isinstance(flat, str) else flat
    r, k = F.element_at(c, 1), F.element_at(c, 2)
    ok = (
        (F.size(c) >= 2) & (r >= 1) & (k >= 1) & (r == F.floor(r)) & (k == F.floor(k))
        & (F.size(c) == F.lit(2) + r * k)
    )
    ri, ki = r.cast("int"), k.cast("int")
    shaped = F.transform(F.sequence(F.lit(0), ri - 1), lambda i: F.slice(c, F.lit(3) + i * ki, ki))
    return F.when(F.coalesce(ok, F.lit(False)), shaped).otherwise(
        F.raise_error(F.lit("flat array does not hold [rows, cols] followed by rows * cols values"))
    )


def diag_cells(df: DataFrame, group: list[str], vector: str) -> DataFrame:
    """Sparse cells (row_idx = col_idx = position, val) of the diagonal matrix of each vector."""
    return df.select(*group, F.posexplode(vector).alias("row_idx", "val")).select(
        *group, F.col("row_idx").cast("int"), F.col("row_idx").cast("int").alias("col_idx"), "val"
    )


def check_cells(cells: DataFrame, name: str = "matrix_name", size: str = "size") -> DataFrame:
    """Per matrix: its size and the first reason it is bad, or NULL when it is good.

    Exact repeats of a cell count once; two different values for one cell conflict.
    """
    per_cell = cells.groupBy(name, "row_idx", "col_idx").agg(
        F.max(F.col("val").isNull().cast("int")).alias("has_null"),
        F.countDistinct("val").alias("n_vals"),
        F.max(size).alias(size),
    )
    per_matrix = per_cell.groupBy(name).agg(
        F.max("has_null").alias("has_null"),
        F.max(((F.col("row_idx") < 0) | (F.col("col_idx") < 0) | (F.col("row_idx") >= F.col(size))
               | (F.col("col_idx") >= F.col(size)) | F.col(size).isNull()).cast("int")).alias("out_of_range"),
        F.max((F.col("n_vals") > 1).cast("int")).alias("conflict"),
        F.max(size).alias(size),
    )
    return per_matrix.select(
        name, size,
        F.when(F.col("has_null") == 1, "null_value")
        .when(F.col("out_of_range") == 1, "index_out_of_range")
        .when(F.col("conflict") == 1, "conflicting_cells")
        .alias("reason"),
    )


def densify(cells: DataFrame, name: str = "matrix_name", size: str = "size") -> tuple[DataFrame, DataFrame]:
    """Zero-filled dense rows of every good sparse matrix, and the bad matrices with a reason.

    ``cells`` holds (name, row_idx, col_idx, val, size). Every good matrix gives rows
    0..size-1, each ``size`` values long; rows with no listed cell are all zeros.
    """
    status = check_cells(cells, name, size)
    good = status.where(F.col("reason").isNull()).select(name, size)
    bad = status.where(F.col("reason").isNotNull()).select(name, "reason")
    distinct_cells = cells.select(name, "row_idx", "col_idx", "val").dropDuplicates().join(good.select(name), name, "left_semi")
    row_maps = distinct_cells.groupBy(name, "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("col_idx", "val"))).alias("_cells")
    )
    grid = good.select(name, size, F.explode(F.sequence(F.lit(0), F.col(size) - 1)).alias("row_idx"))
    dense = grid.join(row_maps, [name, "row_idx"], "left").select(
        name,
        F.col("row_idx").cast("int"),
        F.transform(
            F.sequence(F.lit(0), F.col(size) - 1),
            lambda c: F.coalesce(F.try_element_at(F.col("_cells"), c), F.lit(0.0)),
        ).alias("val"),
    )
    return dense, bad


def identity_rows(df: DataFrame, group: list[str], size: str) -> DataFrame:
    """Dense rows of the size x size identity, built as the diagonal of a vector of ones."""
    ones = df.select(*group, F.array_repeat(F.lit(1.0), F.col(size).cast("int")).alias("_ones"), F.col(size))
    cells = diag_cells(ones, group + [size], "_ones")
    key = F.concat_ws("\u0001", *[F.col(g).cast("string") for g in group]) if len(group) > 1 else F.col(group[0])
    dense, _ = densify(cells.withColumn("_key", key), name="_key", size=size)
    keys = df.select(*group, key.alias("_key")).dropDuplicates(["_key"])
    return dense.join(keys, "_key").drop("_key")
