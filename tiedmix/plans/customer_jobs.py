"""Customer segments: soft clusters of customers by recency, frequency and spend of their orders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.model import uniform_start
from tiedmix.operators import em, scoring
from tiedmix.operators.trimming import value_at
from tiedmix.plans.common import TRAIN_SCHEMA, read, run_dir, write_rows
from tiedmix.sources.tables import write_table

MEASURES = ("recency", "frequency", "spend")


def customer_measures(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: days since the last order (before the latest order of all), orders and their total price.

    Orders without a date or a finite price do not count. Customers without orders have frequency and
    spend 0 and no recency.
    """
    price = F.col("o_totalprice")
    counted = orders.where(F.col("o_orderdate").isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf"))))
    totals = counted.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.max("o_orderdate").alias("last"), F.count(F.lit(1)).alias("frequency"), F.sum("o_totalprice").alias("spend"))
    joined = customers.select("c_custkey").join(totals, "c_custkey", "left")
    latest = joined.agg(F.max("last").alias("latest"))
    days = F.expr("timestampdiff(MICROSECOND, last, latest)") / F.lit(86_400e6)
    return joined.crossJoin(F.broadcast(latest)).select(  # one row
        "c_custkey", days.alias("recency"), F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"))


def _spend_groups(buyers: DataFrame, n: int, k: int) -> F.Column:
    """Index of k groups of equal size by spend, then key, from the first customer of each group."""
    group = F.lit(0)
    for j in range(1, k):
        first = -(-j * n // k)
        spend, below = value_at(buyers, "spend", first, n)
        level = buyers.where(F.col("spend") == spend)
        key, _ = value_at(level, "c_custkey", first - below, level.count())
        group += ((F.col("spend") > spend) | ((F.col("spend") == spend) & (F.col("c_custkey") >= key))).cast("int")
    return group


def customer_segments(spark: SparkSession, root: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Every customer with measures, memberships in ``k`` segments and the most probable segment.

    Training starts from k groups of equal size by spend. Writes the learnt model, on measures scaled to mean
    0 and deviation 1, and a table that describes each segment.
    """
    em.check_args(k=k)
    out = run_dir(spark, "customer_segments", out_dir)
    measured = write_table(customer_measures(read(spark, root, "customer"), read(spark, root, "orders")), f"{out}/measures")
    buyers = measured.where("frequency > 0")
    stats = buyers.agg(F.count(F.lit(1)).alias("n"), *[f(m).alias(f"{name}_{m}") for m in MEASURES
                                                       for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()
    if stats["n"] < k:
        raise ValueError(f"fewer than k={k} customers with orders")
    if any(not stats[f"deviation_{m}"] for m in MEASURES):
        raise ValueError("a measure is the same for all customers")
    scaled = F.array(*[(F.col(m) - stats[f"mean_{m}"]) / stats[f"deviation_{m}"] for m in MEASURES])
    points = measured.withColumn("points", F.when(F.col("frequency") > 0, scaled))
    grouped = points.where("frequency > 0").groupBy(_spend_groups(buyers, stats["n"], k).alias("segment"))
    means = grouped.agg(*[F.avg(F.col("points")[i]).alias(m) for i, m in enumerate(MEASURES)]).orderBy("segment").collect()
    res = em.train(points, uniform_start(np.array([[r[m] for m in MEASURES] for r in means])))
    write_rows(spark, [res.as_row()], TRAIN_SCHEMA, f"{out}/learnt_model")
    scored = scoring.memberships(points, res.model).drop("points")
    best = F.array_position("cluster_membership", F.array_max("cluster_membership")) - 1
    segments = write_table(scored.withColumn("cluster_id", best.cast("int")), f"{out}/customers")
    described = segments.where("cluster_id IS NOT NULL").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_customers"), *[F.avg(m).alias(f"mean_{m}") for m in MEASURES])
    write_table(described, f"{out}/segments")
    return segments
