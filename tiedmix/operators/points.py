"""Point-table checks: the row filter, per-row status, per-layout shape and dimension statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiedmix.functions.vectors import element_mean_rows, has_no_null, is_usable, point_status, with_dim


def valid_points(df: DataFrame, points: str = "points") -> DataFrame:
    """Rows whose vector is present and holds no NULL, returned unchanged.

    This is the only row filter the aggregates apply; length, NaN and infinity are not
    checked here.
    """
    return df.where(has_no_null(points))


def classify_points(df: DataFrame, spaces: DataFrame, points: str = "points", status: str = "status") -> DataFrame:
    """Every row plus ``status``: the first reason it cannot be used, or 'ok'."""
    return with_dim(df, spaces).withColumn(status, point_status(points, "_dim")).drop("_dim")


def usable_points(df: DataFrame, spaces: DataFrame, points: str = "points") -> DataFrame:
    """Rows that the mixture and k-means jobs read: status 'ok'."""
    return with_dim(df, spaces).where(is_usable(points, "_dim")).drop("_dim")


def quarantine_points(df: DataFrame, spaces: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """pid, space, loaded_at and status of every row; rows not 'ok' are written to a quarantine table."""
    out = classify_points(df, spaces).select("pid", "space", "loaded_at", "status")
    if quarantine_path:
        out.where(F.col("status") != "ok").write.mode("errorifexists").parquet(quarantine_path)
    return out


def point_table_shape(samples: DataFrame, spaces: DataFrame) -> DataFrame:
    """Per layout: row counts by status and distinct ids; layouts with no rows get zeros."""
    tagged = classify_points(samples, spaces)
    counts = tagged.groupBy("space").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{'usable' if s == 'ok' else s}")
          for s in ("ok", "null_points", "null_element", "wrong_length", "not_finite")],
        F.countDistinct("pid").alias("n_pids"),
    )
    cols = ["n_rows", "n_usable", "n_null_points", "n_null_element", "n_wrong_length", "n_not_finite", "n_pids"]
    return spaces.select("space", F.col("dim").cast("int").alias("dim")).join(counts, "space", "left").select(
        "space", "dim", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def dimension_variances(samples: DataFrame, spaces: DataFrame) -> DataFrame:
    """Count, mean and population variance of every dimension per layout, over usable rows."""
    rows = usable_points(samples, spaces)
    cells = rows.select("space", F.posexplode("points").alias("dim_idx", "value"))
    return cells.groupBy("space", "dim_idx").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    ).select("space", F.col("dim_idx").cast("int"), "n_points", "mean", "variance")


def cluster_means(labelled: DataFrame, spaces: DataFrame, label: str = "cluster_id") -> DataFrame:
    """Element-wise mean vector and size of every (space, label) group of usable rows."""
    rows = usable_points(labelled.where(F.col(label).isNotNull()), spaces)
    return element_mean_rows(rows, ["space", label], "points", out="cluster_avg").select(
        "space", F.col(label).cast("int").alias(label), "n_points", "cluster_avg"
    )


def cluster_summary(labelled: DataFrame, spaces: DataFrame, label: str = "cluster_id") -> DataFrame:
    """Size and within-group squared error per (space, label), plus a NULL-label total per space.

    A group's squared error is the sum over dimensions of its row count times their variance, so
    one aggregate over (group, dimension) gives it and no row is joined to its group's mean.
    """
    rows = usable_points(labelled.where(F.col(label).isNotNull()), spaces)
    cells = rows.select("space", label, F.posexplode("points").alias("dim_idx", "value"))
    per_dim = cells.groupBy("space", label, "dim_idx").agg(
        F.count(F.lit(1)).alias("n"), (F.count(F.lit(1)) * F.var_pop("value")).alias("sq"))
    per_group = per_dim.groupBy("space", label).agg(F.max("n").alias("n_points"), F.sum("sq").alias("sse"))
    totals = per_group.groupBy("space").agg(F.sum("n_points").alias("n_points"), F.sum("sse").alias("sse"))
    return per_group.select("space", F.col(label).cast("int"), F.col("n_points").cast("bigint"), "sse").unionByName(
        totals.select("space", F.lit(None).cast("int").alias(label), F.col("n_points").cast("bigint"), "sse")
    )
