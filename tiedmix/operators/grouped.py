"""One mixture per group of a point table, for any number of groups.

A group of moderate size is trained in one task: its rows meet there once and all iterations run on
them, so a hundred thousand sources cost one shuffle and the driver never lists them. A group with more
than ``LOCAL_CELLS`` numbers is never gathered. Such groups are few, at most one per that many numbers of
the table; they train in shared passes over all tasks, some at a time. Both ways follow the same update
and stop rules.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tiedmix.model
from tiedmix.functions import kernels
from tiedmix.functions.vectors import is_usable
from tiedmix.model import MixtureModel, SingularCovarianceError
from tiedmix.operators import em
from tiedmix.operators.em import GroupStats, TrainResult, next_model
from tiedmix.session import new_run_dir

# Tasks train small groups with functions of these modules, which executors need not have installed.
for module in (tiedmix.model, em, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

LOCAL_CELLS = 4_000_000  # numbers of a group that one task may hold, 32 MB
AT_ONCE = 64  # large groups that train in the same passes

RESULT = ("{group} {type}, status string, weight_vector array<double>, mean_matrix array<array<double>>, "
          "covariance_matrix array<array<double>>, log_likelihood double, num_iterations int")


def train_rows(X, start: MixtureModel, *, max_iterations: int, tolerance: float, formula: str, pooling: str, reg: float) -> TrainResult:
    """Train on rows that are at hand, by the same rules as ``em.train``."""
    model, q = start, None
    for t in range(1, max_iterations + 1):
        sums = kernels.model_sums(X, model.spec(), formula)
        st = GroupStats(sums.n, sums.obs, 0.0, sums.N, sums.s, sums.T)
        found = next_model(st, model, q, t, max_iterations=max_iterations, tolerance=tolerance, formula=formula, pooling=pooling, reg=reg)
        if found is None:
            return TrainResult(None, None, t, "singular")
        model, q, _, done = found
        if done:
            return TrainResult(model, q, t)
    raise AssertionError("unreachable")


def _train_small(rows: DataFrame, schema: str, start: MixtureModel, args: dict) -> DataFrame:
    fields = [f.split(" ")[0] for f in schema.split(", ")]

    def train(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, X = kernels.list_matrix(table.column("x"), start.d)
        try:
            result = train_rows(X, start, **args)
        except SingularCovarianceError:
            result = TrainResult(None, None, 0, "singular")
        row = {**result.as_row(), "status": result.status}
        types = {"log_likelihood": pa.float64(), "num_iterations": pa.int32(), "status": pa.string(), "weight_vector": pa.list_(pa.float64())}
        columns = [pa.array([row[f]], types.get(f, pa.list_(pa.list_(pa.float64())))) for f in fields[1:]]
        return pa.Table.from_arrays([pa.array([key[0].as_py()], key[0].type), *columns], names=fields)

    return rows.groupBy("g").applyInArrow(train, schema)


def _train_large(spark: SparkSession, rows: DataFrame, large: Iterator, schema: str, start: MixtureModel, args: dict) -> DataFrame | None:
    """Train the named groups some at a time; each lot's models are written down before the next begins."""
    out, lots = new_run_dir(spark, "large-groups"), 0
    while names := list(itertools.islice(large, AT_ONCE)):
        codes = {name: i for i, name in enumerate(names)}
        points = em.prepare_points(rows, "x", start.d, group="g", codes=codes)
        try:
            results = em.train_groups(points, dict.fromkeys(codes.values(), start), **args)
        finally:
            points.unpersist()
        found = [(name, results[i].status, *results[i].as_row().values()) for name, i in codes.items()]
        spark.createDataFrame(found, schema).coalesce(1).write.parquet(f"{out}/lot={lots}")
        lots += 1
    return spark.read.schema(schema).parquet(*[f"{out}/lot={i}" for i in range(lots)]) if lots else None


def train_each(df: DataFrame, group: str, start: MixtureModel, points: str = "points", *, max_iterations: int = 20, tolerance: float = 0.01,
               formula: str = "standard", pooling: str = "balanced", reg: float = 0.0, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """Train one model per non-null value of ``df[group]``, each from ``start`` and exactly as if alone.

    One row per group with usable rows: the group, ``status`` ('ok' or 'singular') and the learnt model,
    which is NULL for a singular group.
    """
    em.check_args(max_iterations, tolerance, start.k, reg, formula, pooling)
    start.spec()
    args = dict(max_iterations=max_iterations, tolerance=tolerance, formula=formula, pooling=pooling, reg=reg)
    schema = RESULT.format(group=group, type=df.schema[group].dataType.simpleString())
    rows = df.where(F.col(group).isNotNull() & is_usable(points, start.d)).select(
        F.col(group).alias("g"), F.col(points).cast("array<double>").alias("x"))
    large = [r.g for r in rows.groupBy("g").count().where(F.col("count") * start.d > local_cells).select("g").toLocalIterator()]
    if not large:
        return _train_small(rows, schema, start, args)
    spark = df.sparkSession
    names = spark.createDataFrame([(g,) for g in large], f"g {df.schema[group].dataType.simpleString()}")
    small = _train_small(rows.join(F.broadcast(names), "g", "left_anti"), schema, start, args)
    return small.unionByName(_train_large(spark, rows, iter(large), schema, start, args))
