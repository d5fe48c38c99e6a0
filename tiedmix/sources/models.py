"""Model tables: one row per saved model with weight_vector, mean_matrix and covariance_matrix.

Tables are plain parquet folders on shared storage. Validation runs as a Spark job over the
table (a window to find repeated names and an Arrow UDF for the numeric checks), so a table of
any number of models is checked without collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiedmix.functions import kernels
from tiedmix.functions.vectors import with_dim
from tiedmix.model import MixtureModel, ModelError
from tiedmix.sources.tables import next_version, versions

MODEL_TABLE_SCHEMA = (
    "model_name string, space string, weight_vector array<double>, mean_matrix array<array<double>>, "
    "covariance_matrix array<array<double>>, log_likelihood double, num_iterations int, created_at timestamp_ntz"
)


def model_status(models: DataFrame, spaces: DataFrame) -> DataFrame:
    """Every model row plus ``k`` (weight count) and ``status``: the first problem, or 'ok'.

    'duplicate_name' (name on more than one row), then the numeric checks: 'missing_value',
    'ragged', 'shape', 'weights', 'asymmetric', 'not_positive_definite'.
    """
    numeric = F.arrow_udf(kernels.model_status_fn(), "string")
    named = with_dim(models, spaces).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("model_name")))
    return named.select(
        *models.columns,
        F.size("weight_vector").alias("_k"),
        F.when(F.col("_n") > 1, F.lit("duplicate_name"))
        .otherwise(numeric("weight_vector", "mean_matrix", "covariance_matrix", "_dim")).alias("status"),
    ).withColumn("k", F.when(F.col("weight_vector").isNotNull(), F.col("_k")).cast("int")).drop("_k")


def validate_models(models: DataFrame, spaces: DataFrame) -> DataFrame:
    """model_name, created_at, k and status of every model row."""
    return model_status(models, spaces).select("model_name", "created_at", "k", "status")


def load_model(models: DataFrame, spaces: DataFrame, model_name: str) -> tuple[MixtureModel, dict]:
    """The one valid model saved under ``model_name`` and its stored row.

    Fails, naming the reason, when the name is missing, repeated, or its model is invalid.
    Only the named rows are read (the name filter reaches the scan).
    """
    rows = model_status(models.where(F.col("model_name") == model_name), spaces).limit(2).collect()
    if not rows:
        raise ModelError(f"no model named {model_name!r}")
    if len(rows) > 1:
        raise ModelError(f"model name {model_name!r} is saved more than once")
    row = rows[0]
    if row["status"] != "ok":
        raise ModelError(f"model {model_name!r} is invalid: {row['status']}")
    dims = {r["space"]: r["dim"] for r in spaces.where(F.col("space") == row["space"]).select("space", "dim").collect()}
    return MixtureModel.from_row(row, dims.get(row["space"])), row.asDict(recursive=True)


def as_model_table(models: DataFrame) -> DataFrame:
    """A start-model table in the full model-table layout (log_likelihood and count NULL)."""
    cols = {"log_likelihood": "double", "num_iterations": "int"}
    out = models
    for c, t in cols.items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    return out.select("model_name", "space", "weight_vector", "mean_matrix", "covariance_matrix",
                      "log_likelihood", "num_iterations", F.col("created_at").cast("timestamp_ntz"))


def save_model(spark: SparkSession, table_path: str, model_name: str, space: str, model: MixtureModel,
               log_likelihood: float | None = None, num_iterations: int | None = None,
               overwrite: bool = False, created_at: dt.datetime | None = None) -> DataFrame:
    """Store a model under a name in the model table at ``table_path`` and return the new table.

    A new name is appended. An existing name fails unless ``overwrite``, which replaces every
    row of that name by the one new row. The new table version is written as a new folder next
    to the old ones and counts once complete, so a failed save leaves the previous table
    readable and no earlier version is deleted.
    """
    current = read_model_table(spark, table_path)
    exists = current is not None and current.where(F.col("model_name") == model_name).limit(1).count() > 0
    if exists and not overwrite:
        raise ValueError(f"model {model_name!r} already exists")
    stamp = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = dict(model.as_dict(), model_name=model_name, space=space,
               log_likelihood=None if log_likelihood is None else float(log_likelihood),
               num_iterations=None if num_iterations is None else int(num_iterations), created_at=stamp)
    new = spark.createDataFrame([row], MODEL_TABLE_SCHEMA)
    kept = current.where(F.col("model_name") != model_name) if current is not None else None
    table = new if kept is None else kept.unionByName(new)
    version = next_version(spark, table_path)
    table.write.mode("errorifexists").parquet(f"{table_path}/v={version:06d}")
    return read_model_table(spark, table_path)


def write_model_table(models: DataFrame, table_path: str) -> DataFrame:
    """Write a whole model table as a new version and return it as read back."""
    spark = models.sparkSession
    version = next_version(spark, table_path)
    as_model_table(models).write.mode("errorifexists").parquet(f"{table_path}/v={version:06d}")
    return read_model_table(spark, table_path)


def read_model_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest complete version of a model table, or None when none was written."""
    v = versions(spark, table_path)
    if not v:
        return None
    return spark.read.schema(MODEL_TABLE_SCHEMA).parquet(f"{table_path}/v={v[-1]:06d}")


def model_long_form(models: DataFrame) -> DataFrame:
    """One row per stored parameter entry: parameter ('weight', 'mean', 'covariance'), i, j, value.

    Positions are 0-based as stored, so ragged rows keep their lengths; a NULL array gives no
    rows and a NULL element gives value NULL.
    """
    keys = ["model_name", "created_at"]
    weights = models.select(*keys, F.posexplode("weight_vector").alias("i", "value")).select(
        *keys, F.lit("weight").alias("parameter"), "i", F.lit(None).cast("int").alias("j"), "value"
    )

    def matrix(col: str, label: str) -> DataFrame:
        rows = models.select(*keys, F.posexplode(col).alias("i", "_row"))
        return rows.select(*keys, "i", F.posexplode("_row").alias("j", "value")).select(
            *keys, F.lit(label).alias("parameter"), "i", "j", "value"
        )

    out = weights.unionByName(matrix("mean_matrix", "mean")).unionByName(matrix("covariance_matrix", "covariance"))
    return out.select("model_name", F.col("created_at").cast("timestamp_ntz"), "parameter",
                      F.col("i").cast("int"), F.col("j").cast("int"), "value")
