"""Training many models in shared passes: statuses, and equality with training each alone."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tiedmix.model import MixtureModel
from tiedmix.operators import em
from tiedmix.plans import train_jobs
from tiedmix.plans.common import space_points

T = dt.datetime(2026, 1, 1)


@pytest.fixture
def folder(spark, scratch):
    rng = np.random.default_rng(3)
    spaces = [("a", 2, 2, "two"), ("b", 1, 2, "one"), ("c", 2, 2, "empty"), ("d", 2, 2, "bad model"),
              ("e", 2, 2, "collinear")]
    spark.createDataFrame(spaces, "space string, dim int, components int, description string").write.parquet(
        f"{scratch}/spaces.parquet")
    rows = []
    pid = 0
    for m in (-3.0, 3.0):
        for x in rng.normal(m, 1.0, (60, 2)):
            pid += 1
            rows.append((pid, "a", f"src{pid % 3}", [float(v) for v in x], T, T))
    for m in (-2.0, 2.0):
        for x in rng.normal(m, 0.5, (50, 1)):
            pid += 1
            rows.append((pid, "b", "src0", [float(x[0])], T, T))
    rows.append((pid + 1, "c", "src0", None, T, T))
    for x in rng.normal(0, 1, (30, 2)):
        pid += 2
        rows.append((pid, "d", "src0", [float(v) for v in x], T, T))
    for v in rng.normal(0, 1, 40):
        pid += 2
        rows.append((pid, "e", "src0", [float(v), float(2 * v)], T, T))
    rows.append((pid + 5, "a", "lonely", [0.5, 0.5], T, T))
    schema = ("pid bigint, space string, source string, points array<double>, measured_at timestamp_ntz, "
              "loaded_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/samples.parquet")
    eye = [[1.0, 0.0], [0.0, 1.0]]
    models = [("a-uniform-identity", "a", [0.5, 0.5], [[-1.0, -1.0], [1.0, 1.0]], eye, T),
              ("b-uniform-identity", "b", [0.5, 0.5], [[-1.0], [1.0]], [[1.0]], T),
              ("c-uniform-identity", "c", [0.5, 0.5], [[-1.0, -1.0], [1.0, 1.0]], eye, T),
              ("d-uniform-identity", "d", [0.7, 0.7], [[-1.0, -1.0], [1.0, 1.0]], eye, T),
              ("e-uniform-identity", "e", [0.5, 0.5], [[-1.0, -2.0], [1.0, 2.0]], eye, T)]
    spark.createDataFrame(models, "model_name string, space string, weight_vector array<double>, "
                                  "mean_matrix array<array<double>>, covariance_matrix array<array<double>>, "
                                  "created_at timestamp_ntz").write.parquet(f"{scratch}/start_models.parquet")
    return scratch


def test_all_layouts_statuses_and_equality_with_single_training(spark, folder):
    got = {r["space"]: r for r in train_jobs.gmm_train_all_spaces(spark, folder).collect()}
    assert {s: r["status"] for s, r in got.items()} == {
        "a": "ok", "b": "ok", "c": "no_rows", "d": "bad_model", "e": "singular"}
    for s in ("c", "d", "e"):
        assert got[s]["weight_vector"] is None and got[s]["log_likelihood"] is None
    for s in ("a", "b"):
        model = train_jobs.named_model(spark, folder, f"{s}-uniform-identity")
        alone = em.train(space_points(spark, folder, s), model)
        assert got[s]["num_iterations"] == alone.num_iterations
        assert got[s]["log_likelihood"] == pytest.approx(alone.log_likelihood, rel=1e-10)
        assert np.allclose(got[s]["covariance_matrix"], alone.model.covariance, atol=1e-10)


def test_per_source_statuses(spark, folder):
    got = {r["source"]: r for r in train_jobs.gmm_train_per_group(spark, folder, space="a",
                                                                   model_name="a-uniform-identity").collect()}
    assert set(got) == {"src0", "src1", "src2", "lonely"}
    assert got["lonely"]["status"] == "singular" and got["lonely"]["covariance_matrix"] is None
    model = MixtureModel(np.array([0.5, 0.5]), np.array([[-1.0, -1.0], [1.0, 1.0]]), np.eye(2))
    from pyspark.sql import functions as F

    for src in ("src0", "src1", "src2"):
        alone = em.train(space_points(spark, folder, "a").where(F.col("source") == src), model)
        assert got[src]["status"] == "ok"
        assert got[src]["log_likelihood"] == pytest.approx(alone.log_likelihood, rel=1e-10)


def test_kmeans_started_training_equals_training_from_the_written_start(spark, folder, scratch):
    out = f"{scratch}/run"
    result = train_jobs.gmm_kmeans_init_train(spark, folder, space="a", k=2, seed=3, out_dir=out).first()
    start = spark.read.parquet(f"{out}/start_model").first()
    model = MixtureModel.from_row(start, 2)
    again = em.train(space_points(spark, folder, "a"), model)
    assert result["num_iterations"] == again.num_iterations
    assert result["log_likelihood"] == pytest.approx(again.log_likelihood, rel=1e-10)
    labelled = spark.read.parquet(f"{out}/clustered_points").where("cluster_id IS NOT NULL").collect()
    X = np.array([r["points"] for r in labelled])
    lab = np.array([r["cluster_id"] for r in labelled])
    assert np.allclose(np.array(start["mean_matrix"]), [X[lab == j].mean(0) for j in range(2)], atol=1e-12)


def test_text_to_model_equals_training_from_its_written_tables(spark, data_dir, scratch):
    import os

    from tiedmix.operators.points import usable_points

    root = os.path.join(data_dir, "sf0.001")
    out = f"{scratch}/text"
    result = train_jobs.gmm_train_from_text(spark, root, out_dir=out).first()
    from tiedmix.sources.text import PointFileLoader

    loaded = PointFileLoader(spark, f"{out}/loaded").points()
    assert loaded.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    from pyspark.sql import functions as F

    spaces = spark.read.parquet(os.path.join(root, "spaces.parquet"))
    usable = usable_points(loaded.withColumn("space", F.lit("assay13")), spaces)
    start = MixtureModel.from_row(spark.read.parquet(f"{out}/start_model").first(), 13)
    again = em.train(usable, start)
    assert result["num_iterations"] == again.num_iterations
    assert result["log_likelihood"] == pytest.approx(again.log_likelihood, rel=1e-9)
    unusable = spark.read.parquet(f"{out}/unusable_points").count()
    assert unusable + usable.count() == loaded.count()
