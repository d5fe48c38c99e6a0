"""Properties of the numeric kernels, checked directly on Arrow batches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tiedmix.functions import kernels
from tiedmix.model import MixtureModel


def random_model(seed: int, k: int, d: int) -> MixtureModel:
    rng = np.random.default_rng(seed)
    w = rng.dirichlet(np.ones(k))
    A = rng.normal(size=(d, d))
    return MixtureModel(w, rng.normal(0, 3, (k, d)), A @ A.T + 0.5 * np.eye(d))


def as_list_array(X: np.ndarray) -> pa.Array:
    return pa.array([list(map(float, x)) for x in X], type=pa.list_(pa.float64()))


shapes = st.tuples(st.integers(0, 10_000), st.integers(1, 4), st.integers(1, 5), st.integers(1, 40))


@settings(max_examples=40, deadline=None)
@given(shapes, st.sampled_from(["standard", "as_written"]))
def test_memberships_are_probabilities(shape, formula):
    seed, k, d, n = shape
    model = random_model(seed, k, d)
    X = np.random.default_rng(seed + 1).normal(0, 50, (n, d))
    z = np.array(kernels.membership_fn(model.spec(), formula)(as_list_array(X)).to_pylist())
    assert z.shape == (n, k)
    assert np.isfinite(z).all() and (z >= 0).all()
    assert np.allclose(z.sum(axis=1), 1.0)


@settings(max_examples=40, deadline=None)
@given(shapes)
def test_log_density_matches_the_direct_formula(shape):
    seed, k, d, n = shape
    model = random_model(seed, k, d)
    X = np.random.default_rng(seed + 2).normal(0, 2, (n, d))
    got = np.array(kernels.log_density_fn(model.spec())(as_list_array(X)).to_pylist())
    P = np.linalg.inv(model.covariance)
    logdet = np.linalg.slogdet(model.covariance)[1]
    for i, x in enumerate(X):
        terms = [math.log(model.weights[j]) - 0.5 * (x - model.means[j]) @ P @ (x - model.means[j])
                 for j in range(k)]
        top = max(terms)
        expect = top + math.log(sum(math.exp(t - top) for t in terms)) - 0.5 * d * math.log(2 * math.pi) - 0.5 * logdet
        assert got[i] == np.float64(expect) or math.isclose(got[i], expect, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=30, deadline=None)
@given(shapes, st.integers(1, 39))
def test_partial_sums_add_up_across_batches(shape, cut):
    seed, k, d, n = shape
    cut = min(cut, n)
    model = random_model(seed, k, d)
    X = np.random.default_rng(seed + 3).normal(0, 2, (n, d))
    fn = kernels.em_stats_fn({0: model.spec()})

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(np.zeros(len(rows), dtype=np.int32)), as_list_array(rows)],
                                          names=["g", "x"])

    def summed(batches):
        out = list(fn(iter(batches)))
        total = {}
        for b in out:
            for g, j, v in zip(b.column("g").to_pylist(), b.column("j").to_pylist(), b.column("v").to_pylist()):
                total[(g, j)] = total.get((g, j), 0) + np.asarray(v)
        return total

    whole = summed([batch(X)])
    split = summed([batch(X[:cut])]) if cut == n else {}
    if cut < n:
        a, b = summed([batch(X[:cut])]), summed([batch(X[cut:])])
        split = {key: a[key] + b[key] if key in b else a[key] for key in a}
        split[(0, -1)][2] = a[(0, -1)][2]
    for key, v in whole.items():
        assert np.allclose(split[key], v, rtol=1e-9, atol=1e-9)


def test_model_status_order():
    assert kernels.model_status([0.5, 0.5], [[0, 0], [1, 1]], [[1, 0], [0, 1]], 2) == "ok"
    assert kernels.model_status(None, [[0, 0]], [[1]], 1) == "missing_value"
    assert kernels.model_status([1.0], [[float("inf")]], [[1.0]], 1) == "missing_value"
    assert kernels.model_status([0.5, 0.5], [[0, 0], [1]], [[1, 0], [0, 1]], 2) == "ragged"
    assert kernels.model_status([], [], [[1, 0], [0, 1]], 2) == "shape"
    assert kernels.model_status([0.6, 0.5], [[0, 0], [1, 1]], [[1, 0], [0, 1]], 2) == "weights"
    assert kernels.model_status([0.5, 0.5], [[0, 0], [1, 1]], [[1, 0.1], [0, 1]], 2) == "asymmetric"
    assert kernels.model_status([0.5, 0.5], [[0, 0], [1, 1]], [[1, 1], [1, 1]], 2) == "not_positive_definite"


def test_points_far_beyond_the_range_of_their_squares():
    model = MixtureModel(np.array([0.2, 0.3, 0.5]), np.array([[-1.0, 0.0], [1.0, 0.0], [1.0, 0.0]]), np.array([[2.0, 0.3], [0.3, 1.0]]))
    spec = model.spec()
    far = pa.array([[1e200, 0.0], [-1e200, 0.0], [-1e307, 1e307], None], pa.list_(pa.float64()))
    z = kernels.membership_fn(spec)(far).to_pylist()
    assert np.allclose(z[0], [0, 0.375, 0.625]) and z[1] == [1.0, 0.0, 0.0] and z[3] is None
    assert all(abs(sum(row) - 1) < 1e-12 for row in z[:3])
    assert kernels.membership_fn(spec, "as_written")(far).to_pylist()[0] == [1.0, 0.0, 0.0]
    density = kernels.log_density_fn(spec)(far).to_pylist()
    assert density[3] is None and all(np.isfinite(d) and d < -1e300 for d in density[:3])
    # Where squares still fit, both ways agree.
    X = np.random.default_rng(0).normal(0, 50, (40, 2))
    assert np.allclose(kernels.softmax_rows(kernels._far_logits(X, spec, "standard")), kernels.softmax_rows(kernels.row_logits(X, spec, "standard")))
