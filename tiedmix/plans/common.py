"""Helpers shared by the named jobs: table reads, layout lookups, model loading and result tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.model import MixtureModel
from tiedmix.session import new_run_dir, table_path
from tiedmix.sources.models import load_model
from tiedmix.sources.tables import write_table

TRAIN_SCHEMA = ("weight_vector array<double>, mean_matrix array<array<double>>, "
                "covariance_matrix array<array<double>>, log_likelihood double, num_iterations int")

START_SCHEMA = "weight_vector array<double>, mean_matrix array<array<double>>, covariance_matrix array<array<double>>"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def layout(spark: SparkSession, root: str, space: str) -> dict:
    """The spaces row of one layout (dim, components); fails when unknown."""
    rows = read(spark, root, "spaces").where(F.col("space") == space).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"unknown or repeated layout {space!r}")
    return rows[0].asDict()


def space_points(spark: SparkSession, root: str, space: str) -> DataFrame:
    """The samples rows of one layout (the filter reaches the parquet scan)."""
    return read(spark, root, "samples").where(F.col("space") == space)


def named_model(spark: SparkSession, root: str, model_name: str) -> MixtureModel:
    model, _ = load_model(read(spark, root, "start_models"), read(spark, root, "spaces"), model_name)
    return model


def named_centroids(spark: SparkSession, root: str, space: str, set_name: str, dim: int) -> np.ndarray:
    from tiedmix.operators.kmeans import centroid_matrix

    rows = (read(spark, root, "centroid_sets")
            .where((F.col("set_name") == set_name) & (F.col("space") == space)).limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"no single centroid set named {set_name!r} for {space!r}")
    return centroid_matrix(rows[0]["centroids"], dim)


def write_rows(spark: SparkSession, rows: list[dict], schema: str, path: str, overwrite: bool = False) -> DataFrame:
    """Write a few driver-side result rows as a table; an existing table is replaced only on request."""
    return write_table(spark.createDataFrame(rows, schema).coalesce(1), path, overwrite)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
