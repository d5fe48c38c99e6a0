"""Named k-means jobs over one layout of the samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.functions.vectors import is_usable
from tiedmix.operators import kmeans
from tiedmix.plans.common import layout, named_centroids, read, space_points

DEFAULT_SPACE = "probe2"
DEFAULT_SET = "probe2-a"


def _centroid_rows(spark, centroids, extra=None):
    rows = []
    for j, c in enumerate(centroids):
        row = {"cluster_id": j, "centroid": [float(v) for v in c]}
        if extra:
            row.update({k: v[j] for k, v in extra.items()})
        rows.append(row)
    return rows


def nearest_centroid(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, set_name: str = DEFAULT_SET) -> DataFrame:
    """Every samples row of the layout with the index of its nearest centroid of the set."""
    dim = layout(spark, root, space)["dim"]
    C = named_centroids(spark, root, space, set_name, dim)
    return kmeans.nearest_centroid(space_points(spark, root, space), C, dim=dim)


def squared_distances(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, set_name: str = DEFAULT_SET) -> DataFrame:
    """Squared Euclidean distance from every usable row to every centroid of the set."""
    dim = layout(spark, root, space)["dim"]
    C = named_centroids(spark, root, space, set_name, dim)
    return kmeans.squared_distances(space_points(spark, root, space), C)


def lloyd_step(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, set_name: str = DEFAULT_SET) -> DataFrame:
    """One k-means round from the set: per centroid, rows, new centroid and how far it moved."""
    dim = layout(spark, root, space)["dim"]
    C = named_centroids(spark, root, space, set_name, dim)
    return kmeans.lloyd_step(space_points(spark, root, space), C)


def kmeans_lloyd(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, set_name: str = DEFAULT_SET,
                 max_rounds: int = 20, threshold: float = 0.001) -> DataFrame:
    """Lloyd rounds from the set until labels settle: final centroids, their rows and the round count."""
    dim = layout(spark, root, space)["dim"]
    C = named_centroids(spark, root, space, set_name, dim)
    res = kmeans.lloyd(space_points(spark, root, space), C, max_rounds=max_rounds, threshold=threshold)
    rows = _centroid_rows(spark, res.centroids, {"n_points": [int(n) for n in res.n_points],
                                                 "rounds": [res.rounds] * len(res.centroids)})
    return spark.createDataFrame(rows, "cluster_id int, centroid array<double>, n_points bigint, rounds int")


def kmeans_pp(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, k: int | None = None, seed: int = 0,
              max_rounds: int = 20, threshold: float = 0.001) -> DataFrame:
    """k-means++ seeding and Lloyd rounds over the layout: one row per centre."""
    lay = layout(spark, root, space)
    k = k or lay["components"]
    res = kmeans.kmeans_pp(space_points(spark, root, space), k, dim=lay["dim"], seed=seed,
                           max_rounds=max_rounds, threshold=threshold)
    return spark.createDataFrame(_centroid_rows(spark, res.centroids), "cluster_id int, centroid array<double>")


def kmeans_pp_seeds(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, k: int | None = None,
                    seed: int = 0) -> DataFrame:
    """The k-means++ starting centres alone."""
    lay = layout(spark, root, space)
    k = k or lay["components"]
    seeds = kmeans.kmeanspp_seeds(space_points(spark, root, space), k, dim=lay["dim"], seed=seed)
    return spark.createDataFrame(_centroid_rows(spark, seeds), "cluster_id int, centroid array<double>")


def kmeans_cost_by_k(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, max_k: int | None = None,
                     seed: int = 0, max_rounds: int = 20, threshold: float = 0.001) -> DataFrame:
    """Within-cluster squared error of k-means for k = 1 .. max_k (default: the layout's usual
    component count plus two), to choose a component count where the error stops falling fast.
    A k larger than the number of distinct usable points is reported with NULL cost."""
    lay = layout(spark, root, space)
    max_k = max_k or lay["components"] + 2
    ks = list(range(1, max_k + 1))
    results = kmeans.cost_by_k(space_points(spark, root, space), ks, dim=lay["dim"], seed=seed,
                               max_rounds=max_rounds, threshold=threshold)
    rows = [(k, None, None, None) if res is None else (k, float(res.cost), res.rounds, int(sum(res.label_counts)))
            for k, res in zip(ks, results)]
    return spark.createDataFrame(rows, "k int, cost double, rounds int, n_points bigint")


def kmeans_named_functions(spark: SparkSession, root: str, distance: str = "angle", centroid: str = "normalized_mean",
                           k: int = 10, seed: int = 0, max_rounds: int = 20, threshold: float = 0.001,
                           dim: int = 64) -> DataFrame:
    """k-means of the embeddings with the distance and the centroid rule chosen by name.

    One row per centre with the points nearest to it and their summed distance. Embeddings of another
    length than ``dim`` or with missing or infinite values are left out; so are zero vectors when
    angles are measured.
    """
    kmeans.check_functions(distance, centroid)
    rows = read(spark, root, "embeddings").select(F.col("vec_id"), F.col("embedding").cast("array<double>").alias("points"))
    rows = rows.where(is_usable("points", dim))
    if distance == "angle":
        rows = rows.where(F.exists("points", lambda v: v != 0))
    centres = kmeans.kmeans_pp(rows, k, dim=dim, seed=seed, max_rounds=max_rounds, threshold=threshold,
                               distance=distance, centroid=centroid).centroids
    found = {r["cluster_id"]: r for r in kmeans.distance_totals(rows, centres, distance).collect()}
    out = [(j, [float(v) for v in c], found[j]["n_points"] if j in found else 0, found[j]["distance_sum"] if j in found else 0.0)
           for j, c in enumerate(centres)]
    return spark.createDataFrame(out, "cluster_id int, centroid array<double>, n_points bigint, distance_sum double")
