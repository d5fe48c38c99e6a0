"""Hand-checkable cases: the worked examples every formula and pooling option must reproduce."""

from __future__ import annotations

import numpy as np
import pytest

from tiedmix.model import MixtureModel, SingularCovarianceError
from tiedmix.operators import em, kmeans, points, scoring
from tiedmix.operators.matrix import array_concat_agg, reshape_flat, stack_rows
from tiedmix.plans.model_jobs import init_models_from_labels

SIX = [((0.0, 0.0), [1.0, 0.0]), ((2.0, 0.0), [1.0, 0.0]), ((0.0, 2.0), [1.0, 0.0]), ((2.0, 2.0), [1.0, 0.0]),
       ((8.0, 8.0), [0.0, 1.0]), ((12.0, 12.0), [0.0, 1.0])]

# The ten 13-dimensional example points, their labels, and the printed label means.
TEN = [
    (1, 0, [14.23, 1.71, 2.43, 15.6, 127, 2.8, 3.06, 0.28, 2.29, 5.64, 1.04, 3.92, 1065]),
    (2, 0, [13.2, 1.78, 2.14, 11.2, 1, 2.65, 2.76, 0.26, 1.28, 4.38, 1.05, 3.49, 1050]),
    (3, 1, [13.16, 2.36, 2.67, 18.6, 101, 2.8, 3.24, 0.3, 2.81, 5.6799, 1.03, 3.17, 1185]),
    (4, 1, [14.37, 1.95, 2.5, 16.8, 113, 3.85, 3.49, 0.24, 2.18, 7.8, 0.86, 3.45, 1480]),
    (5, 0, [13.24, 2.59, 2.87, 21, 118, 2.8, 2.69, 0.39, 1.82, 4.32, 1.04, 2.93, 735]),
    (6, 1, [14.2, 1.76, 2.45, 15.2, 112, 3.27, 3.39, 0.34, 1.97, 6.75, 1.05, 2.85, 1450]),
    (7, 1, [14.39, 1.87, 2.45, 14.6, 96, 2.5, 2.52, 0.3, 1.98, 5.25, 1.02, 3.58, 1290]),
    (8, 1, [14.06, 2.15, 2.61, 17.6, 121, 2.6, 2.51, 0.31, 1.25, 5.05, 1.06, 3.58, 1295]),
    (9, 0, [14.83, 1.64, 2.17, 14, 97, 2.8, 2.98, 0.29, 1.98, 5.2, 1.08, 2.85, 1045]),
    (10, 0, [13.86, 1.35, 2.27, 16, 98, 2.98, 3.15, 0.22, 1.85, 7.2199, 1.01, 3.55, 1045]),
]
TEN_MEANS = [
    [13.872, 1.814, 2.376, 15.56, 88.2, 2.806, 2.928, 0.288, 1.844, 5.35198, 1.044, 3.348, 988],
    [14.036, 2.018, 2.536, 16.56, 108.6, 3.004, 3.03, 0.298, 2.038, 6.10598, 1.004, 3.326, 1340],
]


@pytest.fixture
def six_memberships(spark):
    return spark.createDataFrame([("s", list(p), z) for p, z in SIX],
                                 "space string, data_point array<double>, cluster_membership array<double>")


@pytest.fixture
def ten(spark):
    return spark.createDataFrame([(pid, "wine13", [float(v) for v in x], c) for pid, c, x in TEN],
                                 "pid bigint, space string, points array<double>, cluster_id int")


@pytest.fixture
def spaces13(spark):
    return spark.createDataFrame([("wine13", 13, 2, "example")], "space string, dim int, components int, description string")


def test_one_point_membership_both_formulas(spark):
    one = spark.createDataFrame([(1, [0.0])], "pid int, points array<double>")
    model = MixtureModel(np.array([0.75, 0.25]), np.array([[-1.0], [1.0]]), np.array([[1.0]]))
    std = scoring.memberships(one, model).first()["cluster_membership"]
    lit = scoring.memberships(one, model, formula="as_written").first()["cluster_membership"]
    assert std == pytest.approx([0.75, 0.25], abs=1e-12)
    assert lit == pytest.approx([0.437823, 0.562177], abs=1e-6)


def test_training_stops_after_two_iterations(spark):
    pts = spark.createDataFrame([(i, list(p)) for i, (p, _) in enumerate(SIX)], "pid int, points array<double>")
    start = MixtureModel(np.array([0.5, 0.5]), np.array([[0.0, 0.0], [8.0, 8.0]]), np.eye(2))
    res = em.train(pts, start)
    assert res.num_iterations == 2
    assert res.model.weights == pytest.approx([0.666682, 0.333318], abs=1e-6)
    assert res.log_likelihood == pytest.approx(-23.502427, abs=1e-6)


def test_example_label_means_and_stacking(spark, ten, spaces13):
    means = {r["cluster_id"]: r["cluster_avg"] for r in points.cluster_means(ten, spaces13).collect()}
    for c in (0, 1):
        assert np.allclose(means[c], TEN_MEANS[c], rtol=1e-12)
    flat = array_concat_agg(points.cluster_means(ten, spaces13), ["space"], "cluster_id", "cluster_avg").first()
    assert flat["n_arrays"] == 2 and np.allclose(flat["flat"], TEN_MEANS[0] + TEN_MEANS[1])
    stacked = stack_rows(points.cluster_means(ten, spaces13), ["space"], "cluster_id", "cluster_avg").first()["matrix"]
    assert np.allclose(stacked, TEN_MEANS)
    shaped = spark.createDataFrame([([2.0, 13.0] + [float(v) for v in TEN_MEANS[0] + TEN_MEANS[1]],)], "f array<double>")
    assert np.allclose(shaped.select(reshape_flat("f").alias("m")).first()["m"], TEN_MEANS)


def test_example_labels_from_printed_means(ten):
    labelled = kmeans.nearest_centroid(ten.drop("cluster_id"), np.array(TEN_MEANS, dtype=float), out="label")
    expected = {pid: c for pid, c, _ in TEN}
    assert {r["pid"]: r["label"] for r in labelled.collect()} == expected


def test_example_start_model(ten, spaces13):
    row = init_models_from_labels(ten, spaces13).first()
    assert row["weight_vector"] == [0.5, 0.5]
    assert np.allclose(row["mean_matrix"], TEN_MEANS)
    assert np.array_equal(np.array(row["covariance_matrix"]), np.eye(13))


def test_example_memberships_are_finite_and_one_hot(ten):
    model = MixtureModel(np.array([0.5, 0.5]), np.array(TEN_MEANS, dtype=float), np.eye(13))
    z = np.array([r["cluster_membership"] for r in scoring.memberships(ten, model).collect()])
    assert np.isfinite(z).all()
    assert np.allclose(z.sum(axis=1), 1.0)
    assert ((z > 1 - 1e-9) | (z < 1e-9)).all()


def test_example_is_singular_without_ridge(ten):
    model = MixtureModel(np.array([0.5, 0.5]), np.array(TEN_MEANS, dtype=float), np.eye(13))
    with pytest.raises(SingularCovarianceError):
        em.train(ten, model, max_iterations=2)
    step = em.train(ten, model, max_iterations=1, reg=1e-6)
    assert step.model.weights == pytest.approx([0.5, 0.5])
    assert np.allclose(step.model.means, TEN_MEANS)
