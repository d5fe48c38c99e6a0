"""Argument checks, NULL handling and failure cases."""

from __future__ import annotations

import numpy as np
import pytest

from tiedmix.model import MixtureModel, ModelError
from tiedmix.operators import em, scoring
from tiedmix.operators.points import valid_points

MODEL = MixtureModel(np.array([0.5, 0.5]), np.array([[0.0, 0.0], [5.0, 5.0]]), np.eye(2))


@pytest.fixture
def pts(spark):
    rows = [(1, [0.0, 0.1]), (2, [5.0, 4.9]), (3, None), (4, [1.0, None]), (5, [0.2, 0.3]), (6, [5.1, 5.2]),
            (7, [float("nan"), 1.0]), (8, [1.0, 2.0, 3.0]), (9, [0.0, 0.1])]
    return spark.createDataFrame(rows, "pid bigint, points array<double>")


@pytest.mark.parametrize("kwargs", [dict(max_iterations=0), dict(tolerance=0.0), dict(reg=-1.0),
                                    dict(formula="other"), dict(pooling="other")])
def test_bad_arguments_fail_before_reading(spark, kwargs):
    never = spark.createDataFrame([(1, [0.0, 0.0])], "pid int, points array<double>").where("pid > 1 / 0")
    with pytest.raises(ValueError):
        em.train(never, MODEL, **kwargs)


@pytest.mark.parametrize("w,m,s", [
    ([0.5, 0.6], [[0, 0], [1, 1]], [[1, 0], [0, 1]]),
    ([0.5, None], [[0, 0], [1, 1]], [[1, 0], [0, 1]]),
    ([1.2, -0.2], [[0, 0], [1, 1]], [[1, 0], [0, 1]]),
    ([0.5, 0.5], [[0, 0], [1]], [[1, 0], [0, 1]]),
    ([0.5, 0.5], [[0, 0], [1, 1]], [[1, 0.5], [0, 1]]),
    ([0.5, 0.5], [[0, 0], [1, 1]], [[1, 1], [1, 1]]),
    ([0.5, 0.5], [[0, 0], [1, 1], [2, 2]], [[1, 0], [0, 1]]),
    ([], [], [[1, 0], [0, 1]]),
])
def test_invalid_models_are_rejected(w, m, s):
    with pytest.raises(ModelError):
        MixtureModel.from_values(w, m, s, 2)


def test_unusable_rows_score_null_and_are_skipped(spark, pts):
    got = {r["pid"]: r["cluster_membership"] for r in scoring.memberships(pts, MODEL).collect()}
    assert got[3] is None and got[4] is None and got[7] is None and got[8] is None
    assert got[1] is not None and sum(got[1]) == pytest.approx(1.0)
    res = em.em_step(pts, MODEL)
    clean = em.em_step(pts.where("pid in (1, 2, 5, 6, 9)"), MODEL)
    assert np.allclose(res.model.covariance, clean.model.covariance)


def test_valid_points_keeps_empty_and_nan_rows(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, [None]), (4, [float("nan")]), (5, [1.0, 2.0, 3.0])],
                               "pid int, points array<double>")
    assert sorted(r["pid"] for r in valid_points(df).collect()) == [1, 4, 5]


def test_no_usable_rows_fails(spark, pts):
    with pytest.raises(ValueError):
        em.train(pts.where("pid in (3, 4)"), MODEL)


def test_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(1, [0.0, 0.1]), (2, [5.0, 4.9]), (3, [0.3, 0.0])], "pid int, points array<double>")
    a = em.em_step(df.repartition(1), MODEL, reg=1e-3)
    b = em.em_step(df.repartition(16), MODEL, reg=1e-3)
    assert np.allclose(a.model.covariance, b.model.covariance)
