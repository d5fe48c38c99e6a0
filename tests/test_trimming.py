"""Trimmed training, filled values, named k-means distances and customer segments against plain NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tiedmix.functions import kernels
from tiedmix.model import MixtureModel
from tiedmix.operators import em, kmeans, trimming
from tiedmix.plans import customer_jobs, trimmed_jobs

T = dt.datetime(2026, 1, 15)


def densities(X, w, M, S):
    diff = X[:, None, :] - M[None]
    dist = np.einsum("nka,ab,nkb->nk", diff, np.linalg.inv(S), diff)
    return np.log((w * np.exp(-0.5 * dist)).sum(axis=1)) - 0.5 * np.linalg.slogdet(2 * math.pi * S)[1], dist


def trimmed_em(X, w, M, S, share, rounds):
    for _ in range(rounds):
        D, dist = densities(X, w, M, S)
        kept = D >= np.sort(D)[math.floor(share * len(X))] - 1e-12
        Y, z = X[kept], w * np.exp(-0.5 * dist[kept])
        z /= z.sum(axis=1, keepdims=True)
        w, M = z.mean(axis=0), (z.T @ Y) / z.sum(axis=0)[:, None]
        S = np.mean([((Y - M[j]).T * z[:, j]) @ (Y - M[j]) / z[:, j].sum() for j in range(len(w))], axis=0)
    return w, M, S


def points(seed=5):
    rng = np.random.default_rng(seed)
    X = np.vstack([rng.normal(-3, 1, (150, 2)), rng.normal(3, 1, (140, 2)), [[20.0, -20.0]] * 3, rng.normal(0, 9, (7, 2))])
    return np.round(X, 3)


START = MixtureModel(np.array([0.5, 0.5]), np.array([[-2.0, -1.0], [2.0, 1.0]]), np.eye(2))


@pytest.fixture
def folder(spark, scratch):
    rows = [(i, "a", f"s{i % 3}", [float(v) for v in x], T + dt.timedelta(days=i % 60)) for i, x in enumerate(points())]
    rows += [(900, "a", None, [None, 3.0], T), (901, "a", None, [None, None], T), (902, "a", None, [None, math.nan], T), (903, "a", None, None, T)]
    # A month with too few points to train on.
    rows += [(904, "a", None, [1.0, 1.0], dt.datetime(2026, 6, 1))]
    spark.createDataFrame(rows, "pid bigint, space string, source string, points array<double>, loaded_at timestamp_ntz").write.parquet(f"{scratch}/samples.parquet")
    spark.createDataFrame([("a", 2, 2, "two")], "space string, dim int, components int, description string").write.parquet(f"{scratch}/spaces.parquet")
    spark.createDataFrame([{"model_name": "a-uniform-identity", "space": "a", "created_at": T, **START.as_dict()}],
                          "model_name string, space string, created_at timestamp_ntz, weight_vector array<double>, mean_matrix "
                          "array<array<double>>, covariance_matrix array<array<double>>").write.parquet(f"{scratch}/start_models.parquet")
    return scratch


@pytest.mark.parametrize("sorted_values", [5, 10_000])
def test_value_at_any_place(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(trimming, "SORTED_VALUES", sorted_values)
    monkeypatch.setattr(trimming, "SKETCH_ACCURACY", 20)
    values = sorted([1.0] * 40 + [2.0] * 30 + [float(v) for v in np.random.default_rng(2).normal(0, 3, 60)])
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4).cache()
    for place in (0, 1, 45, 70, 100, len(values) - 1):
        assert trimming.value_at(df, "v", place, len(values)) == (values[place], values.index(values[place]))


def test_trimmed_training_and_outliers(spark, folder):
    X = np.vstack([points(), [[1.0, 1.0]]])
    w, M, S = trimmed_em(X, START.weights, START.means, START.covariance, 0.02, 4)
    found = {r["pid"]: r for r in trimmed_jobs.outlier_points(spark, folder, "a", share=0.02, max_iterations=4, tolerance=1e-12,
                                                              output_table=f"{folder}/learnt").collect()}
    learnt = spark.read.parquet(f"{folder}/learnt").first()
    assert np.allclose(learnt["weight_vector"], w) and np.allclose(learnt["mean_matrix"], M) and np.allclose(learnt["covariance_matrix"], S)
    D, _ = densities(X, w, M, S)
    cut = np.sort(D)[math.floor(0.02 * len(X))]
    assert set(found) == {i for i, v in enumerate(D) if v < cut - 1e-9}
    assert all(r["log_density"] == pytest.approx(D[i]) for i, r in found.items())
    assert trimmed_jobs.outlier_points(spark, folder, "a", share=0.0).count() == 0
    with pytest.raises(ValueError):
        trimmed_jobs.outlier_points(spark, folder, "a", share=1.0)


def test_equal_rows_rank_alike_wherever_they_lie():
    X = np.tile(np.random.default_rng(3).normal(0, 50, (1, 7)), (101, 1))
    spec = MixtureModel(np.array([0.3, 0.7]), np.random.default_rng(4).normal(0, 1, (2, 7)), np.eye(7) * 3).spec()
    assert {*kernels.ranked_log_density(X, spec), *kernels.ranked_log_density(X[:3], spec)} == {kernels.ranked_log_density(X[:1], spec)[0]}
    assert np.isfinite(kernels.ranked_log_density(np.full((1, 7), 1e300), spec)).all()


def test_filled_values(spark, folder):
    rows = {r["pid"]: r for r in trimmed_jobs.fill_missing_values(spark, folder, "a").collect()}
    m = em.train(spark.read.parquet(f"{folder}/samples.parquet"), START, share=0.01).model
    S = m.covariance
    p = m.weights * np.exp(-0.5 * (3.0 - m.means[:, 1]) ** 2 / S[1, 1])
    expected = (p / p.sum()) @ (m.means[:, 0] + S[0, 1] / S[1, 1] * (3.0 - m.means[:, 1]))
    assert rows[900]["points"] == [pytest.approx(expected), 3.0] and rows[900]["n_filled"] == 1
    assert np.allclose(rows[901]["points"], m.weights @ m.means) and rows[901]["n_filled"] == 2
    assert rows[902]["points"][0] is None and rows[903]["points"] is None and rows[0]["n_filled"] == 0
    assert len(rows) == len(points()) + 5


def test_months_follow_each_other(spark, folder):
    rows = trimmed_jobs.monthly_refit(spark, folder, "a").collect()
    assert [(r["month"].month, r["component"]) for r in rows] == [(m, j) for m in (1, 2, 3, 6) for j in (0, 1)]
    assert all(r["trained"] for r in rows[:6]) and not rows[6]["trained"]
    assert rows[6]["shift"] == 0 and rows[6]["mean"] == rows[4]["mean"] and rows[6]["n_points"] == 1
    january = np.array([x for i, x in enumerate(points()) if (T + dt.timedelta(days=i % 60)).month == 1])
    res = em.train(spark.createDataFrame([([float(v) for v in x],) for x in january], "points array<double>"), START, share=0.01)
    moved = res.model.means[0] - START.means[0]
    assert rows[0]["shift"] == pytest.approx(float(np.sqrt(moved @ moved)))


def test_standard_errors(spark, folder):
    rows = trimmed_jobs.model_standard_errors(spark, folder, "a", groups=3).collect()
    df = spark.read.parquet(f"{folder}/samples.parquet")
    full = em.train(df, START, share=0.01).model
    parts = [em.train(df.where(f"pid % 3 != {p}"), full, share=0.01).model for p in range(3)]
    errors = np.sqrt(2 / 3 * sum((m.means - np.mean([q.means for q in parts], axis=0)) ** 2 for m in parts))
    assert np.allclose([r["mean_error"] for r in rows], errors.ravel())


def test_contradicted_labels(spark, folder):
    near, far = [-3.0, -3.0], [3.0, 3.0]
    labelled = [(1, near, 7), (2, near, 7), (3, near, 5), (4, near, None), (5, far, 4), (6, far, 2), (7, far, None), (8, None, 7), (9, [1.0], 7)]
    spark.createDataFrame([(p, "a", x, c) for p, x, c in labelled], "pid bigint, space string, points array<double>, cluster_id int").write.parquet(
        f"{folder}/labelled_samples.parquet")
    found = {(r["pid"], r["cluster_id"], r["suggested_id"]) for r in trimmed_jobs.relabel_points(spark, folder, "a").collect()}
    assert found == {(3, 5, 7), (4, None, 7), (5, 4, 2), (7, None, 2)}


@pytest.mark.parametrize("distance", list(kernels.DISTANCES))
def test_named_distances(distance):
    rng = np.random.default_rng(1)
    X, C = rng.normal(0, 1, (9, 4)), rng.normal(0, 1, (3, 4))
    one = {"squared_euclidean": lambda x, c: ((x - c) ** 2).sum(), "euclidean": lambda x, c: math.dist(x, c),
           "manhattan": lambda x, c: abs(x - c).sum(), "angle": lambda x, c: math.acos(x @ c / math.hypot(*x) / math.hypot(*c))}[distance]
    assert np.allclose(kernels.DISTANCES[distance](X, C), [[one(x, c) for c in C] for x in X])


def test_clusters_by_angle(spark):
    rng = np.random.default_rng(8)
    X = [[float(v) for v in rng.uniform(1, 90) * (np.eye(3)[i % 3] + rng.normal(0, 0.02, 3))] for i in range(90)]
    found = kmeans.kmeans_pp(spark.createDataFrame([(x,) for x in X], "points array<double>"), 3, dim=3, distance="angle", centroid="normalized_mean")
    assert sorted(found.n_points) == [30, 30, 30] and np.allclose(np.linalg.norm(found.centroids, axis=1), 1)
    with pytest.raises(ValueError):
        kmeans.kmeans_pp(None, 3, distance="cosine")


def test_customer_segments(spark, scratch):
    rng = np.random.default_rng(6)
    orders = [(int(c), T - dt.timedelta(hours=int(h)), float(p)) for c, h, p in zip(rng.integers(0, 40, 400), rng.integers(0, 9000, 400), rng.integers(1, 99, 400))]
    odd = [(1, None, 5.0), (2, T, math.nan), (3, T, None), (None, T, 1.0), (777, T + dt.timedelta(days=9), 1.0)]
    spark.createDataFrame(orders + odd, "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double").write.parquet(f"{scratch}/orders.parquet")
    spark.createDataFrame([(i,) for i in range(45)], "c_custkey bigint").write.parquet(f"{scratch}/customer.parquet")
    rows = {r["c_custkey"]: r for r in customer_jobs.customer_segments(spark, scratch, k=3, out_dir=f"{scratch}/out").collect()}
    latest = max(d for _, d, _ in orders)
    own = {c: [o for o in orders if o[0] == c] for c in range(45)}
    for c, r in rows.items():
        assert (r["frequency"], r["spend"]) == (len(own[c]), sum(o[2] for o in own[c]))
        if own[c]:
            assert r["recency"] == pytest.approx((latest - max(o[1] for o in own[c])).total_seconds() / 86400)
    assert len(rows) == 45 and rows[44]["recency"] is None and rows[44]["cluster_id"] is None
    buyers = [c for c in rows if own[c]]
    X = np.array([[rows[c][m] for m in customer_jobs.MEASURES] for c in buyers], dtype=float)
    X = (X - X.mean(axis=0)) / X.std(axis=0)
    order = sorted(range(len(buyers)), key=lambda i: (rows[buyers[i]]["spend"], buyers[i]))
    groups = [[i for r, i in enumerate(order) if 3 * r // len(order) == g] for g in range(3)]
    start = MixtureModel(np.full(3, 1 / 3), np.array([X[g].mean(axis=0) for g in groups]), np.eye(3))
    res = em.train(spark.createDataFrame([([float(v) for v in x],) for x in X], "points array<double>"), start)
    assert np.allclose(spark.read.parquet(f"{scratch}/out/learnt_model").first()["mean_matrix"], res.model.means)
    assert spark.read.parquet(f"{scratch}/out/segments").groupBy().sum("n_customers").first()[0] == len(buyers)


def test_density_cuts_of_several_models_at_once(spark):
    rng = np.random.default_rng(9)
    X = np.vstack([rng.normal(0, 2, (500, 2)), [[4.0, 4.0]] * 60, [[1e200, 0.0]] * 2, [[3e9, 1.0]]])
    part = np.arange(len(X)) % 3
    rows = spark.createDataFrame([(int(g), [float(v) for v in x]) for g, x in zip(part, X)], "g int, x array<double>").repartition(5)
    specs = {g: MixtureModel(START.weights, START.means + g, START.covariance).spec() for g in range(3)}
    for share in (0.0, 0.002, 0.1, 0.5, 0.99):
        for left_out in (False, True):
            own = {g: X[(part != g) if left_out else (part == g)] for g in specs}
            near = None if share == 0.1 else {0: -5.0, 1: 1e6, 2: -math.inf}
            found = trimming.density_cuts(rows, specs, share, {g: len(x) for g, x in own.items()}, near, left_out)
            for g, x in own.items():
                place = math.floor(share * len(x))
                assert found[g] == (np.sort(kernels.ranked_log_density(x, specs[g]))[place] if place else -math.inf)


def test_trainings_without_a_group_share_their_passes(spark, folder, monkeypatch):
    passes, collect = [], em.collect_stats
    monkeypatch.setattr(em, "collect_stats", lambda *args: passes.append(1) or collect(*args))
    trimmed_jobs.model_standard_errors(spark, folder, "a", groups=10)
    assert len(passes) <= 2 * 20
