"""k-means over vector tables: nearest-centroid labelling, Lloyd rounds and k-means++ seeding.

Nearest means the smallest squared Euclidean distance, ties to the lowest centroid index. A
Lloyd round is one pass: every task labels its rows and sums them per label (centred on the
current centroid), Spark adds k(1 + d) numbers per task, and the driver moves the centroids.
Label changes between rounds are counted in the same pass by also labelling with the previous
centroids, so no per-row label is ever stored.

Seeding draws rows with probability proportional to a weight by an exponential race: each row
gets key -ln(u) / weight, with u a uniform derived from a hash of the row and the seed, and the
smallest key wins (a global min_by, aggregated per task first). Fully equal rows share a hash, so
they race as one row with their number as a factor of the weight. Draws are therefore
reproducible and independent of partitioning.

Drawing centres one by one takes a pass for each. Beyond ``DRAWN_ONE_BY_ONE`` centres, a few passes
draw many candidates each (Bahmani et al., 2012), one more counts the rows nearest to each candidate,
and the centres are drawn among the candidates by those counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiedmix.functions import kernels
from tiedmix.functions.vectors import is_usable, usable_or_null
from tiedmix.operators.em import collect_stats, prepare_points
from tiedmix.sources.tables import small

_TWO53 = float(2 ** 53)
DRAWN_ONE_BY_ONE = 24
PASSES = 5  # passes that draw candidates
CENTROIDS = ("mean", "normalized_mean")
# A mean this short beside the centre it was summed about is 0 but for rounding: it has no direction.
NO_LENGTH = 1e-12


@dataclass
class KMeansResult:
    centroids: np.ndarray
    n_points: np.ndarray
    rounds: int
    label_means: np.ndarray | None = None
    label_counts: np.ndarray | None = None
    cost: float | None = None


def centroid_matrix(centroids, dim: int | None = None) -> np.ndarray:
    """Check a stored centroid set (rectangular, ``dim`` wide, no NULL) and return it as (k, d)."""
    if centroids is None or len(centroids) == 0:
        raise ValueError("centroid set is empty")
    for row in centroids:
        if row is None or any(v is None for v in row):
            raise ValueError("centroid set holds a NULL")
    widths = {len(r) for r in centroids}
    if len(widths) != 1:
        raise ValueError("centroid set is ragged")
    C = np.asarray(centroids, dtype=float)
    if dim is not None and C.shape[1] != dim:
        raise ValueError(f"centroids are {C.shape[1]} wide, expected {dim}")
    if not np.isfinite(C).all():
        raise ValueError("centroid set holds NaN or infinity")
    return C


def nearest_centroid(df: DataFrame, centroids: np.ndarray, points: str = "points", dim: int | None = None,
                     out: str = "cluster_id") -> DataFrame:
    """All input columns plus the 0-based index of the nearest centroid (NULL when not usable)."""
    dim = centroids.shape[1] if dim is None else dim
    fn = F.arrow_udf(kernels.nearest_fn(centroids), "int")
    return df.withColumn(out, fn(usable_or_null(points, dim)))


def squared_distances(df: DataFrame, centroids: np.ndarray, points: str = "points",
                      keep: tuple[str, ...] = ("pid",)) -> DataFrame:
    """One row per usable row and centroid: cluster_id and squared Euclidean distance."""
    fn = F.arrow_udf(kernels.sq_distance_fn(centroids), "array<double>")
    rows = df.where(is_usable(points, centroids.shape[1])).select(*keep, fn(F.col(points)).alias("_d"))
    return rows.select(*keep, F.posexplode_outer("_d").alias("cluster_id", "sq_distance")).select(
        *keep, F.col("cluster_id").cast("int"), "sq_distance"
    )


def _round(cached: DataFrame, current: np.ndarray, previous: np.ndarray | None, distance: str = "squared_euclidean",
           centroid: str = "mean"):
    d = current.shape[1]
    st = collect_stats(cached, kernels.lloyd_stats_fn({0: current}, None if previous is None else {0: previous}, distance),
                       {0: d}).get(0)
    if st is None:
        return None
    counts = st.N
    moved = current.copy()
    live = counts > 0
    moved[live] = current[live] + st.s[live] / counts[live, None]
    if distance == "angle" or centroid == "normalized_mean":
        lengths = np.linalg.norm(moved, axis=1)
        pointless = live & (lengths <= NO_LENGTH * np.linalg.norm(current, axis=1))
        moved[pointless] = current[pointless]
        if centroid == "normalized_mean":
            scaled = live & ~pointless
            moved[scaled] /= lengths[scaled, None]
    return moved, counts, st


def _lloyd_cached(cached: DataFrame, centroids: np.ndarray, max_rounds: int, threshold: float,
                  distance: str = "squared_euclidean", centroid: str = "mean") -> KMeansResult:
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    current, previous = centroids, None
    for r in range(1, max_rounds + 1):
        out = _round(cached, current, previous, distance, centroid)
        if out is None:
            raise ValueError("no usable rows")
        moved, counts, st = out
        changed = st.changed if previous is not None else st.n
        previous, current = current, moved
        if r == max_rounds or (r >= 2 and changed < threshold * st.n):
            return KMeansResult(current, counts, r)
    raise AssertionError("unreachable")


def lloyd_step(df: DataFrame, centroids: np.ndarray, points: str = "points") -> DataFrame:
    """One k-means round: per centroid index, rows labelled to it, their mean (or the old centroid
    when none) and the squared distance the centroid moved."""
    d = centroids.shape[1]
    cached = prepare_points(df, points, d)
    try:
        out = _round(cached, centroids, None)
    finally:
        cached.unpersist()
    k = centroids.shape[0]
    moved, counts = (centroids, np.zeros(k)) if out is None else out[:2]
    rows = [(j, int(counts[j]), [float(v) for v in moved[j]], float(((moved[j] - centroids[j]) ** 2).sum()))
            for j in range(k)]
    return df.sparkSession.createDataFrame(rows, "cluster_id int, n_points bigint, centroid array<double>, shift double")


def lloyd(df: DataFrame, centroids: np.ndarray, points: str = "points", max_rounds: int = 20,
          threshold: float = 0.001) -> KMeansResult:
    """Lloyd rounds from given centroids until under ``threshold`` of rows change label (from
    round 2 on) or ``max_rounds``; an empty centroid keeps its value."""
    cached = prepare_points(df, points, centroids.shape[1])
    try:
        return _lloyd_cached(cached, centroids, max_rounds, threshold)
    finally:
        cached.unpersist()


def _uniform(h, seed: int, draw: int):
    return (F.pmod(F.xxhash64(h, F.lit(seed), F.lit(draw)), F.lit(2 ** 53)).cast("double") + 0.5) / F.lit(_TWO53)


def _with_copies(rows: DataFrame) -> DataFrame:
    """Add ``copies``, how many fully equal rows there are; only hashes are shuffled to count them."""
    repeated = rows.groupBy("h").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    if repeated.isEmpty():
        return rows.withColumn("copies", F.lit(1))
    return rows.join(small(repeated), "h", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))


def _candidates(rows: DataFrame, first: np.ndarray, k: int, seed: int, distance: str) -> np.ndarray:
    """``first`` and rows drawn in a few passes, about 2k in each, likelier the farther they are from those drawn before."""
    chosen, draw = first[None, :], 0
    while draw < PASSES or len(chosen) < k:
        draw += 1
        fn = F.arrow_udf(kernels.min_distance_fn(chosen, distance), "double")
        weighted = rows.select("h", "x", (fn(F.col("x")) * F.col("copies")).alias("w"))
        total = weighted.agg(F.sum("w")).first()[0]
        if not total:
            break
        drawn = weighted.where(_uniform(F.col("h"), seed, draw) * total < F.col("w") * (2 * k)).select("h", "x").dropDuplicates(["h"]).orderBy("h")
        found = [r.x for r in drawn.collect()]
        if found:
            chosen = np.unique(np.vstack([chosen, np.array(found, dtype=float)]), axis=0)
    return chosen


def _seeds_from_candidates(rows: DataFrame, first: np.ndarray, k: int, seed: int, distance: str) -> np.ndarray:
    chosen = _candidates(rows, first, k, seed, distance)
    if len(chosen) < k:
        raise ValueError(f"fewer than k={k} distinct usable points")
    weights = _round(rows.select(F.lit(0).alias("g"), "x"), chosen, None, distance)[1]
    rng = np.random.default_rng(seed)
    measure = kernels.DISTANCES[distance]
    picked = [int(rng.choice(len(chosen), p=weights / weights.sum()))]
    nearest = measure(chosen, chosen[picked])[:, 0]
    while len(picked) < k:
        # Candidates without rows of their own still serve once all others are taken.
        share = weights * nearest if (weights * nearest).any() else nearest
        if not share.any():
            raise ValueError(f"fewer than k={k} distinct usable points")
        picked.append(int(rng.choice(len(chosen), p=share / share.sum())))
        nearest = np.minimum(nearest, measure(chosen, chosen[picked[-1:]])[:, 0])
    return chosen[picked]


def _seeds_cached(rows: DataFrame, k: int, seed: int, distance: str = "squared_euclidean") -> np.ndarray:
    rows = _with_copies(rows)
    first = rows.agg(F.min_by("x", -F.log1p(-_uniform(F.col("h"), seed, 0)) / F.col("copies")).alias("x")).collect()[0]["x"]
    if first is None:
        raise ValueError("no usable rows")
    chosen = [np.asarray(first, dtype=float)]
    if k > DRAWN_ONE_BY_ONE:
        return _seeds_from_candidates(rows, chosen[0], k, seed, distance)
    for r in range(1, k):
        fn = F.arrow_udf(kernels.min_distance_fn(np.vstack(chosen), distance), "double")
        weighted = rows.select("h", "x", (fn(F.col("x")) * F.col("copies")).alias("w"))
        # A filter on the weight would measure the distances a second time, in Python workers of its own; NULL keys never win.
        key = F.when(F.col("w") > 0, -F.log(_uniform(F.col("h"), seed, r)) / F.col("w"))
        pick = weighted.agg(F.min_by("x", key).alias("x")).collect()
        if pick[0]["x"] is None:
            raise ValueError(f"fewer than k={k} distinct usable points")
        chosen.append(np.asarray(pick[0]["x"], dtype=float))
    return np.vstack(chosen)


def kmeanspp_seeds(df: DataFrame, k: int, points: str = "points", dim: int | None = None, seed: int = 0) -> np.ndarray:
    """k starting centres: the first drawn uniformly, each next with probability proportional to
    its squared distance to the nearest chosen centre. Fewer than k distinct points fails."""
    if k < 1:
        raise ValueError("k must be at least 1")
    dim = dim if dim is not None else len(df.where(F.col(points).isNotNull()).select(points).first()[0])
    rows = prepare_points(df, points, dim, row_hash=True)
    try:
        return _seeds_cached(rows, k, seed)
    finally:
        rows.unpersist()


def check_functions(distance: str, centroid: str) -> None:
    if distance not in kernels.DISTANCES:
        raise ValueError(f"distance must be one of {tuple(kernels.DISTANCES)}")
    if centroid not in CENTROIDS:
        raise ValueError(f"centroid must be one of {CENTROIDS}")


def kmeans_pp(df: DataFrame, k: int, points: str = "points", dim: int | None = None, seed: int = 0,
              max_rounds: int = 20, threshold: float = 0.001, with_label_means: bool = False,
              distance: str = "squared_euclidean", centroid: str = "mean") -> KMeansResult:
    """k-means++ seeding followed by Lloyd rounds, over one cached projection of the usable rows.

    ``distance`` is a name of ``kernels.DISTANCES`` and ``centroid`` one of ``CENTROIDS``: the mean,
    or the mean scaled to length 1. With angles, rows of length 0 must be filtered out before.

    With ``with_label_means`` one more pass labels every row by the final centres and returns
    the mean and count of each label (an empty label keeps its centre) as ``label_means`` and
    ``label_counts``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    check_functions(distance, centroid)
    dim = dim if dim is not None else len(df.where(F.col(points).isNotNull()).select(points).first()[0])
    cached = prepare_points(df, points, dim, row_hash=True)
    try:
        seeds = _seeds_cached(cached, k, seed, distance)
        res = _lloyd_cached(cached, seeds, max_rounds, threshold, distance, centroid)
        if with_label_means:
            means, counts, st = _round(cached, res.centroids, None, distance, centroid)
            res.label_means, res.label_counts, res.cost = means, counts, st.obs
        return res
    finally:
        cached.unpersist()


def distance_totals(df: DataFrame, centroids: np.ndarray, distance: str, points: str = "points") -> DataFrame:
    """Per centroid that is nearest to any row: ``cluster_id``, ``n_points`` and ``distance_sum``."""
    fn = F.arrow_udf(kernels.nearest_with_distance_fn(centroids, distance), "struct<cluster_id:int,distance:double>")
    return df.select(fn(F.col(points)).alias("c")).groupBy("c.cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("c.distance").alias("distance_sum"))


def label_means(df: DataFrame, centroids: np.ndarray, points: str = "points"):
    """Means and counts of the rows nearest to each centroid (one pass); an empty label keeps the centroid."""
    cached = prepare_points(df, points, centroids.shape[1])
    try:
        out = _round(cached, centroids, None)
    finally:
        cached.unpersist()
    if out is None:
        raise ValueError("no usable rows")
    return out[0], out[1]


def cost_by_k(df: DataFrame, ks, points: str = "points", dim: int | None = None, seed: int = 0,
              max_rounds: int = 20, threshold: float = 0.001) -> list[KMeansResult | None]:
    """k-means++ and Lloyd rounds for every k in ``ks`` over one cached projection, each result
    with its final cost: the summed squared distance of every row to its nearest final centre.
    A k with fewer distinct usable points than k gives None."""
    if any(k < 1 for k in ks):
        raise ValueError("k must be at least 1")
    dim = dim if dim is not None else len(df.where(F.col(points).isNotNull()).select(points).first()[0])
    cached = prepare_points(df, points, dim, row_hash=True)
    out = []
    try:
        for k in ks:
            try:
                seeds = _seeds_cached(cached, k, seed)
            except ValueError:
                out.append(None)
                continue
            res = _lloyd_cached(cached, seeds, max_rounds, threshold)
            res.label_means, res.label_counts, st = _round(cached, res.centroids, None)
            res.cost = st.obs
            out.append(res)
    finally:
        cached.unpersist()
    return out
