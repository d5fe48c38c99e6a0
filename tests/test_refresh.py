"""Refreshing the model of a catalog table."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pytest

from tiedmix.model import MixtureModel
from tiedmix.operators import em
from tiedmix.plans.refresh_jobs import refresh_model, refresh_model_table

START = MixtureModel(np.array([0.5, 0.5]), np.array([[-1.0], [1.0]]), np.eye(1))


@pytest.fixture
def folder(spark, scratch):
    rng = np.random.default_rng(8)
    times = [dt.datetime(2026, 3, 1), dt.datetime(2026, 5, 1)]
    rows = [(i, "line", [float(rng.normal(rng.choice([-3, 3 + i % 2])))], times[i % 2]) for i in range(300)]
    spark.createDataFrame(rows, "pid long, space string, points array<double>, loaded_at timestamp_ntz").write.parquet(f"{scratch}/samples.parquet")
    spark.createDataFrame([("line", 1, 2, "")], "space string, dim int, components int, description string").write.parquet(f"{scratch}/spaces.parquet")
    models = spark.createDataFrame([dict(START.as_dict(), model_name="m", space="line", created_at=times[0])],
                                   "model_name string, space string, weight_vector array<double>, mean_matrix array<array<double>>, "
                                   "covariance_matrix array<array<double>>, created_at timestamp_ntz")
    models.write.parquet(f"{scratch}/start_models.parquet")
    return scratch


def new_name() -> str:
    return f"current_{uuid.uuid4().hex[:8]}"


def test_each_refresh_goes_on_from_the_table(spark, folder):
    found = refresh_model_table(spark, folder, "line", "m", share=0.1).collect()
    points = spark.read.parquet(f"{folder}/samples.parquet")
    first = em.train(points.where("loaded_at < '2026-04-01'"), START, share=0.1)
    second = em.train(points, first.model, share=0.1)
    assert len(found) == 1 and found[0].num_iterations == second.num_iterations
    assert np.allclose(found[0].mean_matrix, second.model.means) and np.allclose(found[0].weight_vector, second.model.weights)


def test_a_failed_refresh_keeps_the_table(spark, folder):
    early = dt.datetime(2020, 1, 1)
    name = new_name()
    with pytest.raises(ValueError, match="no usable rows"):
        refresh_model_table(spark, folder, "line", "m", name, cut_offs=(early,))
    assert not spark.catalog.tableExists(name)
    refresh_model_table(spark, folder, "line", "m", name, cut_offs=(early, None))
    before = spark.table(name).collect()
    with pytest.raises(ValueError):
        refresh_model_table(spark, folder, "line", "m", name, cut_offs=(early,))
    assert spark.table(name).collect() == before


def test_a_table_without_a_single_model_is_refused(spark, folder):
    name = new_name()
    points = spark.read.parquet(f"{folder}/samples.parquet")
    refresh_model(points, name, START).unionAll(spark.table(name)).write.saveAsTable(f"{name}_two")
    with pytest.raises(ValueError, match="exactly one"):
        refresh_model(points, f"{name}_two", START)
