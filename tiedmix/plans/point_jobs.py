"""Named jobs over point tables: filters, status, shape, per-dimension statistics, label means."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.operators import matrix, points
from tiedmix.plans.common import read, run_dir


def valid_points(spark: SparkSession, root: str) -> DataFrame:
    """samples rows whose vector is present and free of NULL elements, unchanged."""
    return points.valid_points(read(spark, root, "samples"))


def quarantine_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Status of every samples row; rows that are not 'ok' are written to a quarantine table."""
    out = run_dir(spark, "quarantine_points", out_dir)
    return points.quarantine_points(read(spark, root, "samples"), read(spark, root, "spaces"),
                                     quarantine_path=f"{out}/quarantine")


def point_table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Per layout: rows by status, vector length and distinct ids."""
    return points.point_table_shape(read(spark, root, "samples"), read(spark, root, "spaces"))


def dimension_variances(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and population variance of every dimension of every layout."""
    return points.dimension_variances(read(spark, root, "samples"), read(spark, root, "spaces"))


def matrix_diag(spark: SparkSession, root: str) -> DataFrame:
    """Diagonal cell table of each layout's per-dimension population variances."""
    v = points.dimension_variances(read(spark, root, "samples"), read(spark, root, "spaces"))
    vectors = matrix.stack_rows(v, ["space"], "dim_idx", "variance", out="variances")
    return matrix.diag_cells(vectors, ["space"], "variances")


def cluster_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean vector and size of every labelled group of usable rows."""
    return points.cluster_means(read(spark, root, "labelled_samples"), read(spark, root, "spaces"))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and within-group squared error per label, with per-layout totals."""
    return points.cluster_summary(read(spark, root, "labelled_samples"), read(spark, root, "spaces"))


def array_concat_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per layout, the label means concatenated in ascending label order."""
    means = points.cluster_means(read(spark, root, "labelled_samples"), read(spark, root, "spaces"))
    return matrix.array_concat_agg(means, ["space"], "cluster_id", "cluster_avg", out="means_vec")


def reshape_flat_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per layout, [c, n/c] + concatenated label means reshaped into a c-row mean matrix."""
    flat = array_concat_agg(spark, root).join(
        read(spark, root, "spaces").select("space", "dim"), "space")
    shaped = flat.select(
        "space",
        F.concat(F.array(F.col("n_arrays").cast("double"), F.col("dim").cast("double")),
                 F.col("means_vec")).alias("flat"),
    )
    return shaped.select("space", matrix.reshape_flat("flat").alias("mean_matrix"))


def _valid_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = read(spark, root, "matrix_cells")
    from tiedmix.functions.vectors import with_dim

    return with_dim(cells, read(spark, root, "spaces"), name="size")


def matrix_densify(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled dense rows of every good sparse matrix; bad ones go to a side table."""
    dense, bad = matrix.densify(_valid_cells(spark, root))
    out = run_dir(spark, "matrix_densify", out_dir)
    bad.write.mode("errorifexists").parquet(f"{out}/bad_matrices")
    return dense


def stack_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each good sparse matrix as one dense 2-D value; bad ones are reported with a reason."""
    dense, bad = matrix.densify(_valid_cells(spark, root))
    out = run_dir(spark, "stack_matrix", out_dir)
    bad.write.mode("errorifexists").parquet(f"{out}/bad_matrices")
    return matrix.stack_rows(dense, ["matrix_name"], "row_idx", "val", out="matrix")


def identity_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Per layout, the dim x dim identity built through diagonal cells, dense rows and stacking."""
    spaces = read(spark, root, "spaces").select("space", F.col("dim").cast("int").alias("dim"))
    rows = matrix.identity_rows(spaces, ["space"], "dim")
    return matrix.stack_rows(rows, ["space"], "row_idx", "val", out="covariance_matrix")


def read_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delivered text lines parsed into (file_name, line_no, pid, points); rejects go to a quarantine table."""
    from tiedmix.sources import text

    out = run_dir(spark, "read_points", out_dir)
    parsed = text.parse_lines(text.first_delivery(read(spark, root, "sample_lines"))).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        text.rejected_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
        text.good_points(parsed).write.mode("errorifexists").parquet(f"{out}/points")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/points")


def load_point_files(spark: SparkSession, root: str, out_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Delivered lines loaded into a point table once per line, in arrival-ordered loads."""
    from tiedmix.sources import text

    loader = text.load_point_files(read(spark, root, "sample_lines"), f"{run_dir(spark, 'load_point_files', out_dir)}",
                                   batches=batches)
    return loader.points()
