"""Training from named tables: argument checks in order, and the stored result."""

from __future__ import annotations

import numpy as np
import pytest

from tiedmix.model import MixtureModel, SingularCovarianceError
from tiedmix.operators import em
from tiedmix.plans.train_jobs import gmm_train_tables
from tiedmix.sources.tables import open_table, write_table


@pytest.fixture
def tables(spark, scratch):
    rng = np.random.default_rng(1)
    X = np.vstack([rng.normal(m, 1.0, (40, 2)) for m in (-3, 3)])
    pts = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "pid bigint, points array<double>")
    pts.write.parquet(f"{scratch}/points")
    model = {"weight_vector": [0.5, 0.5], "mean_matrix": [[-1.0, -1.0], [1.0, 1.0]],
             "covariance_matrix": [[1.0, 0.0], [0.0, 1.0]]}
    schema = "weight_vector array<double>, mean_matrix array<array<double>>, covariance_matrix array<array<double>>"
    spark.createDataFrame([model], schema).write.parquet(f"{scratch}/model")
    spark.createDataFrame([model, model], schema).write.parquet(f"{scratch}/two_models")
    return scratch


def test_trains_and_stores_all_fields(spark, tables):
    out = gmm_train_tables(spark, f"{tables}/points", "points", f"{tables}/model", f"{tables}/learnt", 2)
    row = out.first()
    assert out.columns == ["weight_vector", "mean_matrix", "covariance_matrix", "log_likelihood", "num_iterations"]
    assert row["num_iterations"] >= 2 and sum(row["weight_vector"]) == pytest.approx(1.0)
    with pytest.raises(ValueError, match="exists"):
        gmm_train_tables(spark, f"{tables}/points", "points", f"{tables}/model", f"{tables}/learnt", 2)
    again = gmm_train_tables(spark, f"{tables}/points", "points", f"{tables}/model", f"{tables}/learnt", 2, max_iterations=1, overwrite=True)
    assert again.first()["num_iterations"] == open_table(spark, f"{tables}/learnt").first()["num_iterations"] == 1


def test_existing_output_is_refused_before_training(spark, tables, monkeypatch):
    monkeypatch.setattr(em, "train", lambda *a, **kw: pytest.fail("points were read"))
    with pytest.raises(ValueError, match="exists"):
        gmm_train_tables(spark, f"{tables}/points", "points", f"{tables}/model", f"{tables}/two_models", 2)


def test_one_step_on_too_few_rows_fails(spark):
    model = MixtureModel(np.array([0.5, 0.5]), np.array([[0.0, 0.0], [1.0, 1.0]]), np.eye(2))
    for seed in range(3):
        rows = [([float(v) for v in x],) for x in np.random.default_rng(seed).normal(size=(2, 2))]
        with pytest.raises(SingularCovarianceError):
            em.em_step(spark.createDataFrame(rows, "points array<double>"), model)


@pytest.mark.parametrize("args,message", [
    (dict(max_iterations=0, tolerance=0.0, k=0), "max_iterations"),
    (dict(tolerance=0.0, k=0), "tolerance"),
    (dict(k=0, data="missing"), "k must"),
    (dict(data="missing", model="missing"), "data table"),
    (dict(model="missing", column="nope"), "model table"),
    (dict(column="nope", output=""), "column"),
    (dict(output="null"), "output"),
    (dict(output=None), "output"),
    (dict(model="two_models"), "exactly one row"),
    (dict(k=3), "components"),
])
def test_argument_errors_in_order(spark, tables, args, message):
    with pytest.raises(ValueError, match=message):
        gmm_train_tables(
            spark, f"{tables}/{args.get('data', 'points')}", args.get("column", "points"),
            f"{tables}/{args.get('model', 'model')}",
            args["output"] if "output" in args else f"{tables}/out",
            args.get("k", 2), max_iterations=args.get("max_iterations", 20), tolerance=args.get("tolerance", 0.01))


def test_catalog_tables_are_replaced_in_one_step(spark, scratch):
    name = f"models_{scratch[-8:].lower().replace('-', '_')}"
    old = write_table(spark.createDataFrame([(1, "a"), (2, "b")], "i int, s string"), name)
    before = old.inputFiles()
    with pytest.raises(ValueError, match="exists"):
        write_table(spark.createDataFrame([(3, "c")], "i int, s string"), name)
    write_table(spark.createDataFrame([(3, "c")], "i int, s string"), name, overwrite=True)
    write_table(spark.table(name).selectExpr("i + 1 as i", "s"), name, overwrite=True)
    assert [tuple(r) for r in spark.table(name).collect()] == [(4, "c")]
    assert spark.read.parquet(*before).count() == 2
    with pytest.raises(ValueError, match="columns"):
        write_table(spark.createDataFrame([(3,)], "i int"), name, overwrite=True)
    assert spark.table(name).count() == 1
    spark.sql(f"CREATE TABLE {name}_parts (i int, s string) USING parquet PARTITIONED BY (s)")
    with pytest.raises(ValueError, match="unpartitioned"):
        write_table(old, f"{name}_parts", overwrite=True)
