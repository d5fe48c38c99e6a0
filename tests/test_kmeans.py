"""k-means: labels against brute force, rounds against NumPy, seeding laws."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tiedmix.operators import kmeans


def frame(spark, X, parts=3):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)],
                                 "pid bigint, points array<double>").repartition(parts)


def test_nearest_centroid_ties_go_to_lowest_index(spark):
    C = np.array([[1.0, 1.0], [-1.0, -1.0], [1.0, 1.0]])
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 2.0]), (4, None)], "pid int, points array<double>")
    got = {r["pid"]: r["cluster_id"] for r in kmeans.nearest_centroid(df, C).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: None}


def test_labels_and_distances_match_brute_force(spark):
    rng = np.random.default_rng(0)
    X, C = rng.normal(size=(200, 3)), rng.normal(size=(5, 3))
    df = frame(spark, X)
    labels = {r["pid"]: r["cluster_id"] for r in kmeans.nearest_centroid(df, C).collect()}
    dist = ((X[:, None, :] - C[None]) ** 2).sum(-1)
    assert all(labels[i] == int(np.argmin(dist[i])) for i in range(len(X)))
    for r in kmeans.squared_distances(df, C).collect():
        assert r["sq_distance"] == pytest.approx(dist[r["pid"], r["cluster_id"]], rel=1e-12)


def numpy_lloyd(X, C, max_rounds, threshold):
    prev = None
    for r in range(1, max_rounds + 1):
        lab = ((X[:, None, :] - C[None]) ** 2).sum(-1).argmin(1)
        changed = len(X) if prev is None else int((lab != prev).sum())
        new = C.copy()
        for j in range(len(C)):
            if (lab == j).any():
                new[j] = X[lab == j].mean(0)
        C, prev = new, lab
        if r == max_rounds or (r >= 2 and changed < threshold * len(X)):
            return C, np.bincount(lab, minlength=len(C)), r


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(1)
    X = np.vstack([rng.normal(m, 1, (60, 2)) for m in (-5, 0, 5)])
    C0 = X[[0, 1, 2, 3]]
    res = kmeans.lloyd(frame(spark, X), C0)
    C, n, r = numpy_lloyd(X, C0, 20, 0.001)
    assert res.rounds == r and np.allclose(res.centroids, C) and list(res.n_points) == list(n)


def test_lloyd_step_keeps_empty_centroid(spark):
    X = np.array([[0.0, 0.0], [1.0, 0.0]])
    C = np.array([[0.0, 0.0], [100.0, 100.0]])
    rows = {r["cluster_id"]: r for r in kmeans.lloyd_step(frame(spark, X), C).collect()}
    assert rows[1]["n_points"] == 0 and rows[1]["centroid"] == [100.0, 100.0] and rows[1]["shift"] == 0.0
    assert rows[0]["centroid"] == [0.5, 0.0] and rows[0]["shift"] == pytest.approx(0.25)


def test_seeding_is_reproducible_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 2))
    a = kmeans.kmeanspp_seeds(frame(spark, X, 1), 4, seed=7)
    b = kmeans.kmeanspp_seeds(frame(spark, X, 6), 4, seed=7)
    assert np.array_equal(a, b)
    assert len({tuple(r) for r in a}) == 4
    assert all(any(np.array_equal(r, x) for x in X) for r in a)


def test_seeding_needs_k_distinct_points(spark):
    X = np.array([[1.0, 1.0]] * 5 + [[2.0, 2.0]] * 5)
    with pytest.raises(ValueError):
        kmeans.kmeanspp_seeds(frame(spark, X), 3)


def test_kmeans_pp_converges_to_label_means(spark):
    rng = np.random.default_rng(3)
    X = np.vstack([rng.normal(m, 0.5, (80, 2)) for m in (-6, 0, 6)])
    res = kmeans.kmeans_pp(frame(spark, X), 3, seed=1)
    lab = ((X[:, None, :] - res.centroids[None]) ** 2).sum(-1).argmin(1)
    means = np.array([X[lab == j].mean(0) for j in range(3)])
    assert np.allclose(means, res.centroids, atol=1e-9)


def test_kmeans_start_side_tables_obey_the_laws(spark, scratch):
    from tiedmix.plans.model_jobs import kmeans_start

    rng = np.random.default_rng(4)
    X = np.vstack([rng.normal(m, 0.7, (50, 2)) for m in (-4, 0, 4)])
    rows = spark.createDataFrame([(i, [float(v) for v in x] if i % 17 else None) for i, x in enumerate(X)],
                                 "pid bigint, points array<double>")
    start, centres = kmeans_start(rows, 3, 2, seed=5, out_dir=scratch)
    written = np.array([r["centroid"] for r in spark.read.parquet(f"{scratch}/centres").orderBy("cluster_id").collect()])
    assert np.array_equal(written, centres)
    labelled = [(r["points"], r["cluster_id"]) for r in spark.read.parquet(f"{scratch}/clustered_points").collect()]
    assert len(labelled) == len(X)
    pts = np.array([p for p, c in labelled if p is not None])
    labels = np.array([c for p, c in labelled if p is not None])
    assert all(c is None for p, c in labelled if p is None)
    assert np.array_equal(labels, ((pts[:, None, :] - written[None]) ** 2).sum(-1).argmin(1))
    model = spark.read.parquet(f"{scratch}/start_model").first()
    means = np.array([pts[labels == j].mean(0) for j in range(3)])
    assert np.allclose(model["mean_matrix"], means, atol=1e-12)
    assert model["weight_vector"] == pytest.approx([1 / 3] * 3)
    assert np.array_equal(np.array(model["covariance_matrix"]), np.eye(2))


def test_cost_by_k_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    X = np.vstack([rng.normal(m, 0.5, (40, 2)) for m in (-5, 0, 5)])
    results = kmeans.cost_by_k(frame(spark, X), [1, 2, 3])
    for k, res in zip([1, 2, 3], results):
        d2 = ((X[:, None, :] - res.centroids[None]) ** 2).sum(-1).min(1)
        assert res.cost == pytest.approx(d2.sum(), rel=1e-9)
        assert int(res.label_counts.sum()) == len(X)
    assert results[0].cost > results[1].cost > results[2].cost
    few = kmeans.cost_by_k(frame(spark, np.array([[1.0, 1.0]] * 4 + [[2.0, 2.0]] * 4)), [2, 3])
    assert few[0] is not None and few[1] is None


def test_equal_rows_are_drawn_as_often_as_they_occur(spark):
    rows = [([0.0, 0.0],)] * 99 + [([float(i), 1.0],) for i in range(1, 100)]
    df = spark.createDataFrame(rows, "points array<double>").repartition(3)
    first = [kmeans.kmeanspp_seeds(df, 1, seed=seed)[0].tolist() for seed in range(60)]
    assert 18 <= first.count([0.0, 0.0]) <= 42


def test_many_centres_take_a_fixed_number_of_passes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    true = rng.uniform(-100, 100, (40, 3))
    X = np.vstack([c + rng.normal(0, 0.5, (40, 3)) for c in true])
    df = frame(spark, X)
    passes = []
    draw = kmeans.kernels.min_distance_fn
    monkeypatch.setattr(kmeans.kernels, "min_distance_fn", lambda *args: passes.append(1) or draw(*args))

    def cost(C):
        return ((X[:, None, :] - C[None]) ** 2).sum(-1).min(1).sum()

    many = kmeans.kmeanspp_seeds(df, 40, seed=1)
    assert len(passes) == kmeans.PASSES and len(np.unique(many, axis=0)) == 40
    assert all(any((x == c).all() for x in X) for c in many)
    monkeypatch.setattr(kmeans, "DRAWN_ONE_BY_ONE", 40)
    assert cost(many) < 2 * cost(kmeans.kmeanspp_seeds(df, 40, seed=1))
    with pytest.raises(ValueError, match="distinct"):
        kmeans.kmeanspp_seeds(frame(spark, X[:30]), 40)


def test_too_few_distinct_points_for_many_centres(spark):
    df = frame(spark, np.repeat(np.arange(60.0).reshape(30, 2), 4, axis=0))
    assert len(np.unique(kmeans.kmeanspp_seeds(df, 30), axis=0)) == 30
    with pytest.raises(ValueError, match="distinct"):
        kmeans.kmeanspp_seeds(df, 31)


def test_seeding_measures_each_distance_once(spark, monkeypatch):
    measured, draw = spark.sparkContext.accumulator(0), kmeans.kernels.min_distance_fn

    def counted(*args):
        fn = draw(*args)

        def run(points: pa.Array) -> pa.Array:
            measured.add(len(points))
            return fn(points)

        return run

    monkeypatch.setattr(kmeans.kernels, "min_distance_fn", counted)
    df = spark.createDataFrame([([float(i), float(i % 7)],) for i in range(200)], "points array<double>")
    assert len(kmeans.kmeanspp_seeds(df, 4, dim=2)) == 4
    assert measured.value == 3 * 200
