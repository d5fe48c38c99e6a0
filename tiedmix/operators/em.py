"""Expectation-maximisation for Gaussian mixtures with one shared covariance.

Each iteration is one distributed pass over the cached points. Every task computes the
memberships of its rows in log space and sums, per component j and centred on the current
means, N_j = sum z, s_j = sum z (x - mu_j) and T_j = sum z (x - mu_j)(x - mu_j)'. Each task
emits k(1 + d + d(d+1)/2) cells per group, which Spark adds cell by cell; only the sums are
collected. The driver then derives the new weights, means, covariance and the objective Q
without a second scan:

    mu_j' = mu_j + s_j / N_j,   w_j = N_j / N,   C_j = T_j / N_j - delta_j delta_j'
    Q = sum_j N_j (ln w_j + c) - 1/2 sum_j N_j tr(S'^-1 C_j)

Options: ``formula`` 'standard' (textbook: weight as prior, c = -(d/2) ln 2pi - 1/2 ln det S)
or 'as_written' (weight inside the membership exponent, c = -(d/2) ln(2pi det S));
``pooling`` 'balanced' (plain average of the C_j over non-empty components) or 'weighted'
(sum_j w_j C_j, the maximum-likelihood update); ``reg`` a ridge added to the diagonal.

Several independent models (one per group code) train in the same passes; a group that
converges or fails drops out of later passes. No group is ever gathered into one task: rows are
spread once by (group, salt bucket), buckets in proportion to each group's rows (see
``cluster_by_group``).

With ``share`` above 0 the training is trimmed: every iteration leaves out the share of points that
are least likely under its starting parameters (see ``tiedmix.operators.trimming``).
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiedmix.functions import kernels
from tiedmix.functions.vectors import is_usable
from tiedmix.model import MixtureModel, SingularCovarianceError, is_singular
from tiedmix.operators.trimming import density_cuts

POOLINGS = ("balanced", "weighted")
FORMULAS = ("standard", "as_written")
LOG_2PI = math.log(2.0 * math.pi)


@dataclass
class GroupStats:
    n: float
    obs: float
    changed: float
    N: np.ndarray
    s: np.ndarray
    T: np.ndarray | None


def check_args(max_iterations: int = 20, tolerance: float = 0.01, k: int = 1, reg: float = 0.0,
               formula: str = "standard", pooling: str = "balanced", share: float = 0.0) -> None:
    """Argument checks made before any job starts."""
    if max_iterations is None or max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    if tolerance is None or not tolerance > 0:
        raise ValueError("tolerance must be positive")
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    if reg is None or reg < 0 or not math.isfinite(reg):
        raise ValueError("reg must be a finite non-negative number")
    if formula not in FORMULAS:
        raise ValueError(f"formula must be one of {FORMULAS}")
    if pooling not in POOLINGS:
        raise ValueError(f"pooling must be one of {POOLINGS}")
    if share is None or not 0 <= share < 1:
        raise ValueError("share must be at least 0 and below 1")


def collect_stats(df: DataFrame, kernel, dims: dict) -> dict[int, GroupStats]:
    """Run a partial-sum kernel over (g, x[, z]) rows and gather the summed statistics per group.

    Each task emits one vector per (group, component). Spark adds them cell by cell, so the work
    spreads over as many reducers as the models have numbers, and a reducer receives one number of a
    cell from each task. Only the sums are collected, whose size is that of the models.
    """
    cells = df.mapInArrow(kernel, kernels.STATS_SCHEMA).select("g", "j", F.posexplode("v").alias("pos", "v"))
    table = cells.groupBy("g", "j", "pos").agg(F.sum("v").alias("v"), F.min("v").alias("lo"), F.max("v").alias("hi")).toArrow()
    g, j, pos, v, lo, hi = (c.to_numpy() for c in table.columns)
    order = np.lexsort((pos, j, g))
    starts = order[pos[order] == 0]
    vectors = np.split(v[order], np.flatnonzero(pos[order] == 0)[1:])
    sums = dict(zip(zip(g[starts].tolist(), j[starts].tolist()), vectors))
    clusters = np.flatnonzero((j == -1) & (pos == 2))
    return _assemble(sums, {int(g[i]): (lo[i], hi[i]) for i in clusters}, dims)


def _assemble(sums: dict, k_range: dict, dims: dict) -> dict[int, GroupStats]:
    by_group: dict[int, dict] = {}
    if not k_range:
        return {}
    for (g, j), v in sums.items():
        if j >= 0:
            by_group.setdefault(g, {})[j] = v
    out = {}
    for g, (lo, hi) in k_range.items():
        if lo != hi:
            raise ValueError("cluster_membership lengths differ within a group")
        scalars = sums[(g, -1)].copy()
        scalars[2] = hi
        n, obs, changed, _, N, s_, T = kernels.unpack_stats(scalars, by_group.get(g, {}), dims[g])
        out[g] = GroupStats(n, obs, changed, N, s_, T)
    return out


def pool_covariance(N: np.ndarray, C: np.ndarray, pooling: str) -> np.ndarray:
    """Shared covariance from per-component scatter C_j (d x d); empty components are left out."""
    live = N > 0
    if pooling == "balanced":
        pooled = C[live].mean(axis=0)
    else:
        pooled = (N[live, None, None] * C[live]).sum(axis=0) / N[live].sum()
    return 0.5 * (pooled + pooled.T)


def objective(N: np.ndarray, weights: np.ndarray, C: np.ndarray, cov: np.ndarray, formula: str) -> float:
    """Q = sum_j N_j [ln w_j + c - 1/2 tr(S^-1 C_j)], with 0 ln 0 = 0."""
    d = cov.shape[0]
    sign, logdet = np.linalg.slogdet(cov)
    if sign <= 0:
        raise SingularCovarianceError("covariance is singular or not positive definite")
    c = -0.5 * d * LOG_2PI - (0.5 * d if formula == "as_written" else 0.5) * logdet
    P = np.linalg.inv(cov)
    q = 0.0
    for j in range(len(N)):
        if N[j] <= 0:
            continue
        lw = math.log(weights[j]) if weights[j] > 0 else -math.inf
        q += N[j] * (lw + c - 0.5 * float(np.sum(P * C[j])))
    return float(q)


def m_step(st: GroupStats, old: MixtureModel, pooling: str, reg: float):
    """New model from one group's sums; returns (model, N, per-component scatter about new means)."""
    k, d = old.k, old.d
    n = st.n
    N = st.N
    live = N > 0
    delta = np.zeros((k, d))
    delta[live] = st.s[live] / N[live, None]
    means = old.means + delta
    C = np.zeros((k, d, d))
    for j in np.flatnonzero(live):
        C[j] = st.T[j] / N[j] - np.outer(delta[j], delta[j])
    weights = N / n
    cov = pool_covariance(N, C, pooling) + reg * np.eye(d)
    return MixtureModel(weights, means, cov), N, C


def next_model(st: GroupStats, old: MixtureModel, previous_q: float | None, t: int, *, max_iterations: int, tolerance: float,
               formula: str, pooling: str, reg: float):
    """What iteration ``t`` makes of one group's sums: (model, Q, its change, whether training ends), or None if singular."""
    new, N, C = m_step(st, old, pooling, reg)
    # Up to d points lie in a plane; rounding can hide that from the eigenvalues.
    if (reg == 0 and st.n <= old.d) or is_singular(new.covariance):
        return None
    q = objective(N, new.weights, C, new.covariance, formula)
    change = None if previous_q is None else abs(q - previous_q)
    return new, q, change, t >= max_iterations or (t >= 2 and change is not None and change < tolerance)


@dataclass
class IterationRecord:
    iteration: int
    log_likelihood: float
    change: float | None
    model: MixtureModel
    observed_log_likelihood: float | None = None


@dataclass
class TrainResult:
    model: MixtureModel | None
    log_likelihood: float | None
    num_iterations: int
    status: str = "ok"
    history: list = field(default_factory=list)

    def as_row(self) -> dict:
        base = {"weight_vector": None, "mean_matrix": None, "covariance_matrix": None,
                "log_likelihood": None, "num_iterations": None}
        if self.status == "ok" and self.model is not None:
            base.update(self.model.as_dict())
            base["log_likelihood"] = float(self.log_likelihood)
            base["num_iterations"] = int(self.num_iterations)
        return base


def prepare_points(df: DataFrame, points: str, dim_of_group, group: str | None = None,
                   codes: dict | None = None, row_hash: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project usable rows to (g, x) and cache them for the iterations.

    ``dim_of_group`` is an int (one group) or a Column giving each row's dim. With ``group``
    and ``codes`` the group column is joined with small integer codes; rows of other groups are
    dropped. With ``row_hash`` a hash ``h`` of every input column is kept for seeded draws; columns named in ``keep`` stay as they are.
    Inputs with fewer partitions than the cluster's cores are spread once first.
    """
    extra = [F.xxhash64(*[F.col(c) for c in df.columns]).alias("h")] if row_hash else []
    extra += [F.col(c) for c in keep]
    g = F.lit(0) if group is None else F.col(group)
    rows = df.select(g.alias("g"), F.col(points).cast("array<double>").alias("x"),
                     (F.lit(dim_of_group) if isinstance(dim_of_group, int) else dim_of_group).alias("_d"), *extra)
    rows = rows.where(F.col("g").isNotNull() & is_usable("x", "_d")).drop("_d")
    tasks = max(rows.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    if group is not None:
        rows = cluster_by_group(with_codes(rows, codes), tasks)
    elif rows.rdd.getNumPartitions() < tasks:
        rows = rows.repartition(tasks)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def with_codes(rows: DataFrame, codes: dict, group: str = "g") -> DataFrame:
    """Replace the group column by its code ``g``; rows of groups without a code are dropped.

    The codes are sent to every task: there is one per model, and the driver holds all models.
    """
    table = rows.sparkSession.createDataFrame(list(codes.items()), f"_name {rows.schema[group].dataType.simpleString()}, _code int")
    others = [c for c in rows.columns if c != group]
    return rows.join(F.broadcast(table), F.col(group) == F.col("_name")).select(F.col("_code").alias("g"), *others)


def cluster_by_group(rows: DataFrame, tasks: int) -> DataFrame:
    """Spread rows over ``tasks`` partitions so that each holds few groups.

    Each group is cut into salt buckets in proportion to its share of the rows (a group with a
    third of the rows gets about a third of the buckets), and rows are hash-partitioned by
    (group, bucket), the bucket taken from the row's place in its file. Every task then emits
    statistics for a few groups instead of all of them, and no group, nor a vector repeated in
    it, lands in a single task. Costs one count by group and one shuffle of the projected rows.
    """
    counts = rows.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0]
    if not total:
        return rows
    buckets = counts.select("g", F.ceil(F.col("_n") * tasks / total).alias("_buckets"))
    placed = rows.withColumn("_row", F.monotonically_increasing_id())
    # One row per group, of which there are as many as models on the driver.
    salted = placed.join(F.broadcast(buckets), "g").withColumn("_salt", F.pmod(F.xxhash64("_row"), F.col("_buckets")))
    return salted.repartition(tasks, "g", "_salt").select(*rows.columns)


class IterationStore:
    """Per-iteration training state in a folder on shared storage, so a stopped run can resume.

    Each completed iteration is one small parquet folder ``iter-<t>-<run>.<attempt>``, written once;
    an iteration stored twice (a replay after a failure) is read once. A fingerprint of the
    inputs and arguments guards against resuming someone else's run. Nothing is deleted.
    """

    def __init__(self, spark, path: str, fingerprint: str, on_mismatch: str = "fail"):
        self.spark, self.path, self.fingerprint, self.on_mismatch = spark, path.rstrip("/"), fingerprint, on_mismatch

    def load(self) -> list[dict]:
        from tiedmix.sources.tables import committed_children

        done = committed_children(self.spark, self.path, prefix="iter-")
        if not done:
            return []
        paths = [f"{self.path}/{name}" for name in done.values()]
        rows = [r.asDict(recursive=True) for r in self.spark.read.parquet(*paths).collect()]
        own = [r for r in rows if r["fingerprint"] == self.fingerprint]
        if not own and self.on_mismatch != "restart":
            raise ValueError("stored training state belongs to other inputs or arguments")
        return sorted(own, key=lambda r: r["t"])

    def save(self, t: int, model: MixtureModel, q: float, finished: bool) -> None:
        from tiedmix.sources.tables import new_attempt

        row = dict(model.as_dict(), t=int(t), log_likelihood=float(q), finished=bool(finished),
                   fingerprint=self.fingerprint)
        schema = ("weight_vector array<double>, mean_matrix array<array<double>>, covariance_matrix "
                  "array<array<double>>, t int, log_likelihood double, finished boolean, fingerprint string")
        (self.spark.createDataFrame([row], schema).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.path}/iter-{t:06d}-{self.fingerprint[:16]}.{new_attempt()}"))


def _codes_in(codes) -> F.Column:
    """Filter on a set of group codes, built as one expression (one call however many codes)."""
    return F.expr(f"g IN ({', '.join(str(int(c)) for c in sorted(codes))})")


def fingerprint(df: DataFrame, model: MixtureModel, input_key: str | None = None, **args) -> str:
    """Hash of the input, the starting model, the arguments and the library version.

    The input is named by ``input_key`` when the caller gives one (say, a table and a filter),
    else by its schema and sorted input files; both are stable across sessions.
    """
    from tiedmix import __version__

    source = input_key if input_key is not None else [df.schema.simpleString(), sorted(df.inputFiles())]
    payload = json.dumps({"input": source, "model": model.as_dict(), "args": args, "version": __version__},
                         sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()


def train_groups(points: DataFrame, models: dict, *, max_iterations: int = 20, tolerance: float = 0.01,
                 formula: str = "standard", pooling: str = "balanced", reg: float = 0.0,
                 record_history: bool = False, store: IterationStore | None = None,
                 on_iteration=None, share: float = 0.0, left_out: bool = False) -> dict[int, TrainResult]:
    """Train one model per group code over cached (g, x) rows; returns a result per group.

    A group whose covariance turns singular gets status 'singular' and one with no rows
    'no_rows'; the others are unaffected. ``on_iteration(t)`` is called after each stored
    iteration (used to stop a run on purpose). ``share`` is the share of each group's points that
    every iteration leaves out. With ``left_out`` each model trains on the rows of all groups but its own;
    the models then share every pass and need one dimension.
    """
    for m in models.values():
        check_args(max_iterations, tolerance, m.k, reg, formula, pooling)
    dims = {g: m.d for g, m in models.items()}
    current = dict(models)
    prev_q: dict[int, float | None] = {g: None for g in models}
    results: dict[int, TrainResult] = {}
    history: dict[int, list] = {g: [] for g in models}
    start_t = 0
    if store is not None:
        (g0,) = models.keys()
        saved = store.load()
        if saved:
            last = saved[-1]
            model = MixtureModel(np.asarray(last["weight_vector"]), np.asarray(last["mean_matrix"]),
                                 np.asarray(last["covariance_matrix"]))
            if last["finished"]:
                return {g0: TrainResult(model, last["log_likelihood"], last["t"])}
            current[g0], prev_q[g0], start_t = model, last["log_likelihood"], last["t"]
    specs = {}
    for g, m in current.items():
        try:
            specs[g] = m.spec()
        except SingularCovarianceError:
            results[g] = TrainResult(None, None, start_t, "singular")
    active = set(specs)
    sizes = {r["g"]: r["count"] for r in points.groupBy("g").count().collect()} if share else {}
    if left_out:
        sizes = {g: sum(sizes.values()) - sizes.get(g, 0) for g in models}
    cuts = None
    t = start_t
    while active and t < max_iterations:
        t += 1
        pass_rows = points if left_out or len(active) == len(dims) else points.where(_codes_in(active))
        current_specs = {g: specs[g] for g in active}
        if share:
            cuts = density_cuts(pass_rows, current_specs, share, sizes, near=cuts, left_out=left_out)
        stats = collect_stats(pass_rows, kernels.em_stats_fn(current_specs, formula, cuts=cuts, left_out=left_out),
                              {g: dims[g] for g in active})
        for g in sorted(active):
            st = stats.get(g)
            if st is None or st.n == 0:
                results[g] = TrainResult(None, None, t - 1, "no_rows")
                active.discard(g)
                continue
            if record_history and history[g]:
                history[g][-1].observed_log_likelihood = st.obs
            found = next_model(st, current[g], prev_q[g], t, max_iterations=max_iterations, tolerance=tolerance,
                               formula=formula, pooling=pooling, reg=reg)
            if found is None:
                results[g] = TrainResult(None, None, t, "singular")
                active.discard(g)
                continue
            new, q, change, done = found
            if record_history:
                history[g].append(IterationRecord(t, q, change, new))
            if store is not None:
                store.save(t, new, q, done)
            current[g], prev_q[g] = new, q
            if done:
                results[g] = TrainResult(new, q, t, "ok", history[g])
                active.discard(g)
            else:
                specs[g] = new.spec()
        if on_iteration is not None:
            on_iteration(t)
    for g in active:
        results[g] = TrainResult(current[g], prev_q[g], t, "ok", history[g])
    if record_history:
        pending = {g: r for g, r in results.items() if r.status == "ok" and r.history}
        if pending:
            final = collect_stats(points if left_out else points.where(_codes_in(pending)),
                                  kernels.em_stats_fn({g: r.model.spec() for g, r in pending.items()},
                                                      formula, with_scatter=False, left_out=left_out),
                                  {g: dims[g] for g in pending})
            for g, r in pending.items():
                r.history[-1].observed_log_likelihood = final[g].obs
    return results


def train(df: DataFrame, model: MixtureModel, points: str = "points", *, max_iterations: int = 20,
          tolerance: float = 0.01, formula: str = "standard", pooling: str = "balanced", reg: float = 0.0,
          record_history: bool = False, store_path: str | None = None, on_mismatch: str = "fail",
          on_iteration=None, input_key: str | None = None, share: float = 0.0) -> TrainResult:
    """Fit one model by EM from ``model`` over the usable rows of ``df[points]``.

    Arguments and the starting model are checked before any point is read. Rows that are not
    usable (NULL, NULL element, wrong length, NaN or infinity) are left out. No usable row or a
    singular covariance raises. With ``store_path`` every iteration is stored and a rerun with
    the same inputs and arguments resumes from the last stored iteration. ``share`` is the share
    of points, the least likely ones, that every iteration leaves out.
    """
    check_args(max_iterations, tolerance, model.k, reg, formula, pooling, share)
    model.spec()
    store = None
    if store_path:
        fp = fingerprint(df, model, input_key, points=points, max_iterations=max_iterations, tolerance=tolerance,
                         formula=formula, pooling=pooling, reg=reg, share=share)
        store = IterationStore(df.sparkSession, store_path, fp, on_mismatch)
    cached = prepare_points(df, points, model.d)
    try:
        res = train_groups(cached, {0: model}, max_iterations=max_iterations, tolerance=tolerance,
                           formula=formula, pooling=pooling, reg=reg, record_history=record_history,
                           store=store, on_iteration=on_iteration, share=share)[0]
    finally:
        cached.unpersist()
    if res.status == "no_rows":
        raise ValueError("no usable rows to train on")
    if res.status == "singular":
        raise SingularCovarianceError("covariance became singular during training")
    return res


def em_step(df: DataFrame, model: MixtureModel, points: str = "points", *, formula: str = "standard",
            pooling: str = "balanced", reg: float = 0.0) -> TrainResult:
    """One EM iteration from ``model``: the first iteration of ``train``."""
    return train(df, model, points, max_iterations=1, formula=formula, pooling=pooling, reg=reg)
