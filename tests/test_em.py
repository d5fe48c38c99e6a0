"""EM against a plain NumPy implementation, plus the properties every fit must keep."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiedmix.model import MixtureModel
from tiedmix.operators import em, scoring


def numpy_em(X, w, M, S, iters, tol=0.01, formula="standard", pooling="balanced", reg=0.0):
    """Row-by-row EM as written in textbook form, used as the reference in these tests."""
    n, d = X.shape
    k = len(w)
    prev = None
    for t in range(1, iters + 1):
        P = np.linalg.inv(S)
        m = np.array([[(x - M[j]) @ P @ (x - M[j]) for j in range(k)] for x in X])
        with np.errstate(divide="ignore"):
            a = (-0.5 * m * w) if formula == "as_written" else (np.log(w) - 0.5 * m)
        a -= a.max(axis=1, keepdims=True)
        z = np.exp(a)
        z /= z.sum(axis=1, keepdims=True)
        Nj = z.sum(axis=0)
        w = Nj / n
        M = np.array([(z[:, j] @ X) / Nj[j] if Nj[j] > 0 else M[j] for j in range(k)])
        C = [sum(z[i, j] * np.outer(X[i] - M[j], X[i] - M[j]) for i in range(n)) / Nj[j] for j in range(k) if Nj[j] > 0]
        live = [j for j in range(k) if Nj[j] > 0]
        S = (sum(C) / len(C)) if pooling == "balanced" else sum(w[j] * c for j, c in zip(live, C))
        S = S + reg * np.eye(d)
        P = np.linalg.inv(S)
        logdet = np.linalg.slogdet(S)[1]
        c = -0.5 * d * math.log(2 * math.pi) - (0.5 * d if formula == "as_written" else 0.5) * logdet
        q = 0.0
        for i in range(n):
            for j in range(k):
                if z[i, j] > 0:
                    q += z[i, j] * (math.log(w[j]) + c - 0.5 * (X[i] - M[j]) @ P @ (X[i] - M[j]))
        done = t == iters or (prev is not None and abs(q - prev) < tol)
        prev = q
        if done:
            return w, M, S, q, t
    return w, M, S, prev, iters


def blobs(seed, n, d, k):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 4, (k, d))
    lab = rng.integers(0, k, n)
    return centres[lab] + rng.normal(0, 1, (n, d)), centres


def frame(spark, X, partitions=4):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)],
                                 "pid bigint, points array<double>").repartition(partitions)


@pytest.mark.parametrize("d,k,formula,pooling", [
    (3, 2, "standard", "balanced"), (2, 4, "standard", "weighted"), (4, 3, "as_written", "balanced"),
    (1, 2, "standard", "balanced"),
])
def test_train_matches_numpy(spark, d, k, formula, pooling):
    X, centres = blobs(d * 10 + k, 120, d, k)
    w0, M0, S0 = np.full(k, 1.0 / k), centres + 0.5, np.eye(d) * 2.0
    got = em.train(frame(spark, X), MixtureModel(w0, M0, S0), max_iterations=6, formula=formula, pooling=pooling)
    w, M, S, q, t = numpy_em(X, w0, M0, S0, 6, formula=formula, pooling=pooling)
    assert got.num_iterations == t
    assert np.allclose(got.model.weights, w, atol=1e-9)
    assert np.allclose(got.model.means, M, atol=1e-8)
    assert np.allclose(got.model.covariance, S, atol=1e-8)
    assert got.log_likelihood == pytest.approx(q, rel=1e-9)


def test_partitioning_does_not_change_the_fit(spark):
    X, centres = blobs(3, 150, 2, 3)
    model = MixtureModel(np.full(3, 1 / 3), centres + 0.3, np.eye(2))
    a = em.train(frame(spark, X, 1), model, max_iterations=5)
    b = em.train(frame(spark, X[::-1], 7), model, max_iterations=5)
    assert np.allclose(a.model.covariance, b.model.covariance, atol=1e-10)
    assert np.allclose(a.model.means, b.model.means, atol=1e-10)


def test_fit_properties(spark):
    X, centres = blobs(11, 200, 3, 3)
    res = em.train(frame(spark, X), MixtureModel(np.full(3, 1 / 3), centres, np.eye(3)), max_iterations=8)
    assert res.model.weights.sum() == pytest.approx(1.0)
    assert np.allclose(res.model.covariance, res.model.covariance.T)
    z = np.array([r["cluster_membership"] for r in scoring.memberships(frame(spark, X), res.model).collect()])
    assert np.allclose(z.sum(axis=1), 1.0) and (z >= 0).all() and (z <= 1).all()


def test_shift_moves_only_means(spark):
    X, centres = blobs(5, 100, 2, 2)
    model = MixtureModel(np.array([0.5, 0.5]), centres, np.eye(2))
    shift = np.array([100.0, -50.0])
    a = em.train(frame(spark, X), model, max_iterations=4)
    b = em.train(frame(spark, X + shift), MixtureModel(model.weights, model.means + shift, model.covariance),
                 max_iterations=4)
    assert np.allclose(a.model.weights, b.model.weights, atol=1e-9)
    assert np.allclose(a.model.means + shift, b.model.means, atol=1e-7)
    assert np.allclose(a.model.covariance, b.model.covariance, atol=1e-7)


def test_weighted_pooling_never_lowers_observed_likelihood(spark):
    X, centres = blobs(21, 300, 2, 3)
    X = np.vstack([X, X[:200] * 0.5])
    res = em.train(frame(spark, X), MixtureModel(np.full(3, 1 / 3), centres, np.eye(2) * 3), max_iterations=10,
                   tolerance=1e-9, pooling="weighted", record_history=True)
    obs = [h.observed_log_likelihood for h in res.history]
    assert all(b >= a - 1e-7 for a, b in zip(obs, obs[1:]))


def test_poolings_agree_for_equal_component_mass(spark):
    X = np.array([[0, 0], [2, 0], [0, 2], [2, 2], [10, 10], [12, 10], [10, 12], [12, 12]], dtype=float)
    model = MixtureModel(np.array([0.5, 0.5]), np.array([[1.0, 1.0], [11.0, 11.0]]), np.eye(2))
    a = em.em_step(frame(spark, X), model)
    b = em.em_step(frame(spark, X), model, pooling="weighted")
    assert np.allclose(a.model.covariance, b.model.covariance, atol=1e-9)


def test_k_equals_one_gives_mean_and_population_covariance(spark):
    X, _ = blobs(2, 60, 3, 1)
    res = em.em_step(frame(spark, X), MixtureModel(np.array([1.0]), np.zeros((1, 3)), np.eye(3)))
    assert np.allclose(res.model.means[0], X.mean(axis=0))
    assert np.allclose(res.model.covariance, np.cov(X.T, bias=True))


def test_empty_component_keeps_mean_and_gets_zero_weight(spark):
    X = np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
    model = MixtureModel(np.array([0.5, 0.5]), np.array([[0.5, 0.5], [1e4, 1e4]]), np.eye(2))
    res = em.em_step(frame(spark, X), model)
    assert res.model.weights[1] == 0.0
    assert np.allclose(res.model.means[1], [1e4, 1e4])
    assert math.isfinite(res.log_likelihood)
    assert np.isfinite(res.model.covariance).all()


def test_far_points_do_not_give_nan(spark):
    X = np.array([[1e6, -1e6], [0.0, 0.0], [1.0, 1.0]])
    model = MixtureModel(np.array([0.5, 0.5]), np.array([[0.0, 0.0], [5.0, 5.0]]), np.eye(2) * 1e-3)
    z = [r["cluster_membership"] for r in scoring.memberships(frame(spark, X), model).collect()]
    assert all(np.isfinite(v).all() for v in z)
    dens = [r["log_density"] for r in scoring.log_density(frame(spark, X), model).collect()]
    assert all(math.isfinite(v) for v in dens)


def test_sums_do_not_depend_on_the_number_of_tasks(spark):
    X, centres = blobs(13, 150, 3, 3)
    model = MixtureModel(np.full(3, 1 / 3), centres, np.eye(3))
    few = em.train(frame(spark, X).repartition(2), model, max_iterations=4)
    many = em.train(frame(spark, X).repartition(40), model, max_iterations=4)
    assert np.allclose(few.model.covariance, many.model.covariance, atol=1e-10)
    assert few.log_likelihood == pytest.approx(many.log_likelihood, rel=1e-12)


def test_model_selection_scores_match_their_definition(spark, data_dir):
    import os

    from tiedmix.plans.common import named_model, space_points
    from tiedmix.plans.train_jobs import gmm_model_selection

    root = os.path.join(data_dir, "sf0.001")
    rows = {r["model_name"]: r for r in gmm_model_selection(spark, root).collect()}
    assert "probe2-uniform-identity" in rows and "probe2-asymmetric-cov" not in rows
    r = rows["probe2-uniform-identity"]
    fit = em.train(space_points(spark, root, "probe2"), named_model(spark, root, "probe2-uniform-identity"))
    obs = scoring.observed_log_likelihood(space_points(spark, root, "probe2"), fit.model).first()
    assert r["observed_log_likelihood"] == pytest.approx(obs["log_likelihood"], rel=1e-9)
    assert r["n_points"] == obs["n_points"]
    assert r["n_parameters"] == 2 + 3 * 2 + 3
    assert r["bic"] == pytest.approx(-2 * obs["log_likelihood"] + 11 * math.log(obs["n_points"]), rel=1e-9)


def test_groups_trained_together_equal_each_alone(spark):
    rng = np.random.default_rng(17)
    rows = []
    for g in range(6):
        n = 400 if g == 0 else 40
        X = np.vstack([rng.normal(m + g, 1.0, (n // 2, 2)) for m in (-3, 3)])
        rows += [(f"s{g}", [float(v) for v in x]) for x in X]
    df = spark.createDataFrame(rows, "source string, points array<double>")
    model = MixtureModel(np.array([0.5, 0.5]), np.array([[-2.0, -2.0], [2.0, 2.0]]), np.eye(2))
    codes = {f"s{g}": g for g in range(6)}

    same = spark.createDataFrame([("s0", [1.0, 2.0])] * 300, df.schema)
    cached = em.prepare_points(df.union(same), "points", 2, group="source", codes=codes)
    spread = cached.where("g = 0 AND x = array(1D, 2D)").select(F.spark_partition_id()).distinct().count()
    together = em.train_groups(cached, {g: model for g in range(6)}, max_iterations=5)
    cached.unpersist()
    assert spread > 1
    for g in range(6):
        alone = em.train(df.union(same).where(F.col("source") == f"s{g}"), model, max_iterations=5)
        assert together[g].num_iterations == alone.num_iterations
        assert np.allclose(together[g].model.covariance, alone.model.covariance, atol=1e-10)
        assert together[g].log_likelihood == pytest.approx(alone.log_likelihood, rel=1e-10)


def test_fit_without_a_start_model_uses_kmeans(spark):
    from tiedmix.plans.model_jobs import kmeans_start
    from tiedmix.plans.train_jobs import fit

    X, _ = blobs(31, 120, 2, 3)
    df = frame(spark, X)
    res = fit(df, k=3, seed=4, max_iterations=5)
    start, _ = kmeans_start(df, 3, 2, seed=4)
    direct = em.train(df, start, max_iterations=5)
    assert np.allclose(res.model.covariance, direct.model.covariance, atol=1e-12)
    with pytest.raises(ValueError):
        fit(df)
