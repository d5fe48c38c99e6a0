"""One mixture per group: thousands of groups, large groups in shared passes, and tasks without the package."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from tiedmix.model import MixtureModel
from tiedmix.operators import em, grouped

START = MixtureModel(np.array([0.5, 0.5]), np.array([[-1.0, -1.0], [1.0, 1.0]]), np.eye(2))


def two_clusters(rng, size: int) -> list[list[float]]:
    return (rng.normal(0, 1, (size, 2)) + rng.choice([-2.0, 2.0], (size, 1))).tolist()


def points(spark, groups: dict):
    rows = [(name, x) for name, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "source string, points array<double>")


def test_large_and_small_groups_equal_training_alone(spark):
    rng = np.random.default_rng(5)
    groups = {"big": two_clusters(rng, 400), "second": two_clusters(rng, 300), "small": two_clusters(rng, 60), "two": [[0.0, 1.0], [1.0, 0.0]]}
    df = points(spark, {**groups, None: two_clusters(rng, 9), "none usable": [None, [1.0], [float("nan"), 1.0]]})
    for cells in (grouped.LOCAL_CELLS, 500, 0):
        found = {r.source: r for r in grouped.train_each(df, "source", START, local_cells=cells).collect()}
        assert set(found) == set(groups) and found["two"].status == "singular" and found["two"].mean_matrix is None
        for name in ("big", "second", "small"):
            alone = em.train(points(spark, {name: groups[name]}), START)
            assert found[name].status == "ok" and found[name].num_iterations == alone.num_iterations
            assert found[name].log_likelihood == pytest.approx(alone.log_likelihood, rel=1e-10)
            assert np.allclose(found[name].mean_matrix, alone.model.means) and np.allclose(found[name].covariance_matrix, alone.model.covariance)


def test_thousands_of_groups(spark):
    rng = np.random.default_rng(6)
    groups = {f"s{i}": two_clusters(rng, 12) for i in range(3000)}
    found = {r.source: r for r in grouped.train_each(points(spark, groups), "source", START, max_iterations=4).collect()}
    assert len(found) == 3000
    for name in ("s0", "s1234", "s2999"):
        alone = grouped.train_rows(np.array(groups[name]), START, max_iterations=4, tolerance=0.01, formula="standard", pooling="balanced", reg=0.0)
        assert np.allclose(found[name].weight_vector, alone.model.weights)


def test_tasks_do_not_need_the_package():
    X = np.array(two_clusters(np.random.default_rng(1), 50))
    args = dict(max_iterations=2, tolerance=0.01, formula="standard", pooling="balanced", reg=0.0)
    job = cloudpickle.dumps((grouped.train_rows, X, START, args))
    code = "import sys; from pyspark import cloudpickle; f, X, start, args = cloudpickle.load(sys.stdin.buffer); assert f(X, start, **args).num_iterations == 2"
    clean = [p for p in sys.path if p and "site-packages" in p]
    subprocess.run([sys.executable, "-c", code], input=job, check=True, cwd="/", env={"PYTHONPATH": ":".join(clean)})
