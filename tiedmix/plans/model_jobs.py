"""Named jobs over model tables and starting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.model import uniform_start
from tiedmix.operators import em, kmeans, matrix, points
from tiedmix.plans.common import (START_SCHEMA, layout, named_model, read, run_dir, space_points, write_rows)
from tiedmix.sources import models as model_tables


def validate_models(spark: SparkSession, root: str) -> DataFrame:
    """Every saved starting model with its component count and first problem."""
    return model_tables.validate_models(read(spark, root, "start_models"), read(spark, root, "spaces"))


def model_long_form(spark: SparkSession, root: str) -> DataFrame:
    """Saved models flattened to one row per parameter entry."""
    return model_tables.model_long_form(read(spark, root, "start_models"))


def load_model(spark: SparkSession, root: str, model_name: str = "probe2-skewed-diag") -> DataFrame:
    """The one valid model of that name, exactly as stored."""
    _, row = model_tables.load_model(read(spark, root, "start_models"), read(spark, root, "spaces"), model_name)
    return spark.createDataFrame([{k: row[k] for k in ("weight_vector", "mean_matrix", "covariance_matrix")}],
                                 START_SCHEMA)


def init_models_from_labels(labelled: DataFrame, spaces: DataFrame, scale: float = 1.0) -> DataFrame:
    """Per layout: weights 1/k, the label means stacked in ascending label order, scale x identity.

    k is the number of labels with a usable row; a missing label number leaves no gap.
    """
    means = points.cluster_means(labelled, spaces)
    stacked = matrix.stack_rows(means, ["space"], "cluster_id", "cluster_avg", out="mean_matrix")
    dims = spaces.select("space", F.col("dim").cast("int").alias("dim"))
    with_dim = stacked.join(dims, "space")
    k = F.size("mean_matrix")
    eye = F.transform(F.sequence(F.lit(0), F.col("dim") - 1),
                      lambda i: F.transform(F.sequence(F.lit(0), F.col("dim") - 1),
                                            lambda j: F.when(i == j, F.lit(float(scale))).otherwise(F.lit(0.0))))
    return with_dim.select(
        "space",
        F.array_repeat(F.lit(1.0) / k, k).alias("weight_vector"),
        "mean_matrix",
        eye.alias("covariance_matrix"),
    )


def gmm_init_model(spark: SparkSession, root: str, scale: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Starting models from labelled points, written as a starting-model table and returned."""
    starts = init_models_from_labels(read(spark, root, "labelled_samples"), read(spark, root, "spaces"), scale)
    path = f"{run_dir(spark, 'gmm_init_model', out_dir)}/start_models"
    starts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def model_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Starting models written to a model table and read back unchanged."""
    starts = init_models_from_labels(read(spark, root, "labelled_samples"), read(spark, root, "spaces"))
    table = starts.select(
        F.concat(F.col("space"), F.lit("-start")).alias("model_name"), "space", "weight_vector", "mean_matrix",
        "covariance_matrix", F.localtimestamp().cast("timestamp_ntz").alias("created_at"))
    path = f"{run_dir(spark, 'model_roundtrip', out_dir)}/models"
    back = model_tables.write_model_table(table, path)
    return back.select("space", "weight_vector", "mean_matrix", "covariance_matrix")


def save_model(spark: SparkSession, root: str, model_name: str = "probe2-learnt", space: str = "probe2",
               start_name: str = "probe2-uniform-identity", overwrite: bool = False,
               out_dir: str | None = None) -> DataFrame:
    """Train from a saved model and store the result under a new name in a copy of the model table."""
    path = f"{run_dir(spark, 'save_model', out_dir)}/models"
    model_tables.write_model_table(read(spark, root, "start_models"), path)
    res = em.train(space_points(spark, root, space), named_model(spark, root, start_name))
    return model_tables.save_model(spark, path, model_name, space, res.model, res.log_likelihood,
                                   res.num_iterations, overwrite=overwrite)


def kmeans_start(rows: DataFrame, k: int, dim: int, seed: int = 0, max_rounds: int = 20,
                 threshold: float = 0.001, out_dir: str | None = None):
    """k-means++ and Lloyd rounds, then a start model from the rows labelled to each final centre.

    Writes the clustered rows (input columns plus cluster_id), the centres and the start model
    under ``out_dir`` when given. Returns (start model, centres).
    """
    res = kmeans.kmeans_pp(rows, k, dim=dim, seed=seed, max_rounds=max_rounds, threshold=threshold,
                           with_label_means=True)
    means, counts = res.label_means, res.label_counts
    start = uniform_start(means)
    if out_dir:
        spark = rows.sparkSession
        kmeans.nearest_centroid(rows, res.centroids, dim=dim).write.mode("errorifexists").parquet(
            f"{out_dir}/clustered_points")
        write_rows(spark, [{"cluster_id": j, "centroid": [float(v) for v in c], "n_points": int(counts[j])}
                           for j, c in enumerate(res.centroids)],
                   "cluster_id int, centroid array<double>, n_points bigint", f"{out_dir}/centres")
        write_rows(spark, [start.as_dict()], START_SCHEMA, f"{out_dir}/start_model")
    return start, res.centroids


def build_start_model(spark: SparkSession, root: str, space: str = "probe2", k: int | None = None,
                      seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """k-means over the layout, label rows, then weights 1/k, label means and identity covariance."""
    lay = layout(spark, root, space)
    out = run_dir(spark, "build_start_model", out_dir)
    kmeans_start(space_points(spark, root, space), k or lay["components"], lay["dim"], seed, out_dir=out)
    return spark.read.parquet(f"{out}/start_model")

