"""Resuming a stopped training run from its stored iterations."""

from __future__ import annotations

import numpy as np
import pytest

from tiedmix.model import MixtureModel
from tiedmix.operators import em


class Stop(Exception):
    pass


def frame(spark, X):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "pid bigint, points array<double>")


@pytest.fixture
def data(spark):
    rng = np.random.default_rng(9)
    X = np.vstack([rng.normal(m, 1.0, (70, 2)) for m in (-3, 0, 4)])
    return frame(spark, X), MixtureModel(np.full(3, 1 / 3), np.array([[-1.0, -1.0], [0.5, 0.5], [2.0, 2.0]]), np.eye(2))


def test_resumed_run_equals_unbroken_run(spark, data, scratch):
    pts, start = data
    whole = em.train(pts, start, tolerance=1e-6)
    state = f"{scratch}/state"

    def stop_after(n):
        def hook(t):
            if t == n:
                raise Stop()
        return hook

    with pytest.raises(Stop):
        em.train(pts, start, tolerance=1e-6, store_path=state, on_iteration=stop_after(3), input_key="k")
    with pytest.raises(Stop):
        em.train(pts, start, tolerance=1e-6, store_path=state, on_iteration=stop_after(7), input_key="k")
    seen = []
    resumed = em.train(pts, start, tolerance=1e-6, store_path=state, on_iteration=seen.append, input_key="k")
    assert seen[0] == 8
    assert resumed.num_iterations == whole.num_iterations
    assert resumed.log_likelihood == pytest.approx(whole.log_likelihood, rel=1e-12)
    assert np.allclose(resumed.model.covariance, whole.model.covariance, atol=1e-12)
    again = []
    final = em.train(pts, start, tolerance=1e-6, store_path=state, on_iteration=again.append, input_key="k")
    assert again == [] and final.num_iterations == whole.num_iterations


def test_changed_arguments_do_not_reuse_state(spark, data, scratch):
    pts, start = data
    state = f"{scratch}/state"
    em.train(pts, start, max_iterations=2, store_path=state, input_key="k")
    with pytest.raises(ValueError):
        em.train(pts, start, max_iterations=2, reg=1e-3, store_path=state, input_key="k")
    fresh = em.train(pts, start, max_iterations=2, reg=1e-3, store_path=state, input_key="k", on_mismatch="restart")
    assert fresh.num_iterations == 2


def test_replaced_input_file_does_not_reuse_state(spark, data, scratch):
    from tiedmix.sources.tables import table_state

    pts, _ = data
    pts.write.parquet(f"{scratch}/samples")
    before = table_state(spark.read.parquet(f"{scratch}/samples"))
    assert table_state(spark.read.parquet(f"{scratch}/samples")) == before
    pts.limit(5).write.mode("overwrite").parquet(f"{scratch}/samples")
    assert table_state(spark.read.parquet(f"{scratch}/samples")) != before


def test_finished_restart_after_a_mismatch_never_iterates_again(spark, scratch):
    df = spark.createDataFrame([([float(v), float(v * v % 7)],) for v in range(40)], "points array<double>")
    model = MixtureModel(np.array([0.5, 0.5]), np.array([[5.0, 2.0], [30.0, 4.0]]), np.eye(2) * 9)
    rounds = []

    def run(iterations: int, on_mismatch: str):
        return em.train(df, model, max_iterations=iterations, store_path=f"{scratch}/state", on_mismatch=on_mismatch,
                        input_key="rows", on_iteration=rounds.append)

    with_two = run(2, "fail")
    run(3, "restart")
    assert rounds == [1, 2, 1, 2, 3]
    assert run(3, "restart").num_iterations == 3 and run(2, "fail").log_likelihood == with_two.log_likelihood
    assert rounds == [1, 2, 1, 2, 3]
