"""Model tables: validation statuses, loading, saving and flattening."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tiedmix.model import MixtureModel, ModelError
from tiedmix.sources import models

T = dt.datetime(2026, 1, 1)
SCHEMA = ("model_name string, space string, weight_vector array<double>, mean_matrix array<array<double>>, "
          "covariance_matrix array<array<double>>, created_at timestamp_ntz")
I2 = [[1.0, 0.0], [0.0, 1.0]]
MEANS = [[0.0, 0.0], [1.0, 1.0]]


@pytest.fixture
def table(spark):
    rows = [
        ("good", "p", [0.5, 0.5], MEANS, I2, T),
        ("twice", "p", [0.5, 0.5], MEANS, I2, T),
        ("twice", "p", [0.4, 0.6], MEANS, I2, T),
        ("hole", "p", [0.5, None], MEANS, I2, T),
        ("nan", "p", [0.5, 0.5], MEANS, [[1.0, float("nan")], [0.0, 1.0]], T),
        ("ragged", "p", [0.5, 0.5], [[0.0, 0.0], [1.0]], I2, T),
        ("shape", "p", [0.5, 0.5], MEANS, [[1.0]], T),
        ("sum", "p", [0.5, 0.4], MEANS, I2, T),
        ("skew", "p", [0.5, 0.5], MEANS, [[1.0, 0.5], [0.0, 1.0]], T),
        ("singular", "p", [0.5, 0.5], MEANS, [[1.0, 1.0], [1.0, 1.0]], T),
        ("nullcov", "p", [0.5, 0.5], MEANS, None, T),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def spaces(spark):
    return spark.createDataFrame([("p", 2, 2, "x")], "space string, dim int, components int, description string")


def test_statuses(table, spaces):
    got = {(r["model_name"], r["status"]) for r in models.validate_models(table, spaces).collect()}
    assert got == {("good", "ok"), ("twice", "duplicate_name"), ("hole", "missing_value"), ("nan", "missing_value"),
                   ("ragged", "ragged"), ("shape", "shape"), ("sum", "weights"), ("skew", "asymmetric"),
                   ("singular", "not_positive_definite"), ("nullcov", "missing_value")}


def test_load_requires_one_valid_row(table, spaces):
    model, row = models.load_model(table, spaces, "good")
    assert model.k == 2 and row["weight_vector"] == [0.5, 0.5]
    for name in ("missing", "twice", "skew"):
        with pytest.raises(ModelError):
            models.load_model(table, spaces, name)


def test_save_appends_and_replaces_only_on_request(spark, table, scratch):
    models.write_model_table(table, scratch)
    m = MixtureModel(np.array([0.3, 0.7]), np.zeros((2, 2)), np.eye(2))
    after = models.save_model(spark, scratch, "new", "p", m, -1.5, 3)
    assert after.count() == table.count() + 1
    with pytest.raises(ValueError):
        models.save_model(spark, scratch, "new", "p", m)
    models.save_model(spark, scratch, "new", "p", m, overwrite=True)
    final = models.save_model(spark, scratch, "new", "p", m, overwrite=True)
    assert final.where("model_name = 'new'").count() == 1
    assert final.where("model_name = 'twice'").count() == 2


def test_long_form(table):
    rows = models.model_long_form(table.where("model_name in ('good', 'ragged', 'nullcov')")).collect()
    good = [r for r in rows if r["model_name"] == "good"]
    assert len(good) == 2 + 4 + 4
    ragged_means = [r for r in rows if r["model_name"] == "ragged" and r["parameter"] == "mean"]
    assert len(ragged_means) == 3
    assert not [r for r in rows if r["model_name"] == "nullcov" and r["parameter"] == "covariance"]


def test_score_points_writes_unique_row_ids(spark, data_dir, scratch):
    import os

    from pyspark.sql import functions as F

    from tiedmix.plans import mixture_jobs
    from tiedmix.plans.common import space_points

    root = os.path.join(data_dir, "sf0.001")
    table = mixture_jobs.score_points(spark, root, out_dir=scratch)
    n = space_points(spark, root, "probe2").count()
    assert table.count() == n == table.select("row_id").distinct().count()
    scored = {r["pid"]: r["cluster_membership"] for r in mixture_jobs.gmm_memberships(spark, root).collect()}
    for r in table.where(F.col("cluster_membership").isNotNull()).collect():
        assert r["cluster_membership"] == scored[r["pid"]]
