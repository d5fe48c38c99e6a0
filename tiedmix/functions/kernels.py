"""Vectorised numeric kernels that run inside Spark tasks on Arrow batches.

This module imports only numpy and pyarrow. It is pickled by value (see ``tiedmix.session``), so
Python workers do not need the package installed. Every function here works on one Arrow batch
at a time; whole tables never pass through one call.

Model specs are plain dicts built on the driver by ``tiedmix.model.MixtureModel.spec``:
``k``, ``d``, ``w`` (k,), ``logw`` (k,), ``means`` (k, d), ``W`` (d, d) the inverse of the
lower Cholesky factor of the shared covariance, and ``logdet`` its log-determinant.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

LOG_2PI = math.log(2.0 * math.pi)

# Rows handled per numpy block, so the (rows, k, d) difference tensor stays small.
_BLOCK_CELLS = 1 << 22


def _combine(arr):
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    return arr


def list_matrix(arr, d: int | None = None, *, name: str = "points", check_finite: bool = False):
    """Turn an Arrow list<double> array into (valid_mask, X) with X shaped (n_valid, d).

    NULL lists are masked out. A non-NULL list holding a NULL, having a length other than ``d``
    (or unequal lengths when ``d`` is None), or, with ``check_finite``, a NaN or infinity raises
    ``ValueError``: callers filter rows they mean to skip before calling.
    """
    arr = _combine(arr)
    n = len(arr)
    valid = arr.is_valid().to_numpy(zero_copy_only=False) if arr.null_count else np.ones(n, dtype=bool)
    flat = arr.flatten()
    if flat.null_count:
        raise ValueError(f"{name} holds a NULL element")
    vals = flat.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    n_valid = int(valid.sum())
    if n_valid == 0:
        return valid, np.zeros((0, d or 0))
    lengths = arr.value_lengths().to_numpy(zero_copy_only=False)[valid].astype(np.int64)
    if d is None:
        d = int(lengths[0])
    if (lengths != d).any():
        raise ValueError(f"{name} has length {int(lengths[lengths != d][0])}, expected {d}")
    if check_finite and not np.isfinite(vals).all():
        raise ValueError(f"{name} holds NaN or infinity")
    return valid, vals.reshape(n_valid, d)


def _to_list_array(mat: np.ndarray, valid: np.ndarray) -> pa.Array:
    """(n_valid, k) matrix back to a list<double> array of len(valid), NULL where not valid."""
    n = len(valid)
    k = mat.shape[1] if mat.ndim == 2 else 0
    counts = np.where(valid, k, 0)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    values = pa.array(np.ascontiguousarray(mat, dtype=np.float64).reshape(-1), type=pa.float64())
    mask = pa.array(~valid) if not valid.all() else None
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values, mask=mask)


def _scatter(values: np.ndarray, valid: np.ndarray, dtype) -> pa.Array:
    out = np.zeros(len(valid), dtype=dtype)
    out[valid] = values
    return pa.array(out, mask=~valid if not valid.all() else None)


def _blocks(n: int, width: int):
    step = max(1, _BLOCK_CELLS // max(1, width))
    for lo in range(0, n, step):
        yield lo, min(n, lo + step)


def sq_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances (n, k), summed from explicit differences so ties stay exact."""
    out = np.empty((X.shape[0], C.shape[0]))
    for lo, hi in _blocks(X.shape[0], C.size):
        diff = X[lo:hi, None, :] - C[None, :, :]
        out[lo:hi] = np.einsum("nkd,nkd->nk", diff, diff)
    return out


def _by_difference(X: np.ndarray, C: np.ndarray, measure) -> np.ndarray:
    out = np.empty((X.shape[0], C.shape[0]))
    for lo, hi in _blocks(X.shape[0], C.size):
        out[lo:hi] = measure(X[lo:hi, None, :] - C[None, :, :])
    return out


def _angles(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Angles in radians, from half the chord so that small ones stay exact."""
    U = X / np.linalg.norm(X, axis=1, keepdims=True)
    V = C / np.linalg.norm(C, axis=1, keepdims=True)
    length = lambda diff: np.sqrt(np.einsum("nkd,nkd->nk", diff, diff))
    return 2.0 * np.arctan2(_by_difference(U, V, length), _by_difference(U, -V, length))


# Distances (n, k) between rows and centroids, by name.
DISTANCES = {
    "squared_euclidean": sq_distances,
    "euclidean": lambda X, C: np.sqrt(sq_distances(X, C)),
    "manhattan": lambda X, C: _by_difference(X, C, lambda diff: np.abs(diff).sum(axis=2)),
    "angle": _angles,
}


def mahalanobis(X: np.ndarray, spec: dict) -> np.ndarray:
    """m_ij = (x_i - mu_j)' S^-1 (x_i - mu_j) = |W (x_i - mu_j)|^2 with W = inverse Cholesky factor."""
    W = spec["W"]
    return sq_distances(X @ W.T, spec["means"] @ W.T)


def component_logits(m: np.ndarray, spec: dict, formula: str) -> np.ndarray:
    """Unnormalised log memberships per row and component."""
    if formula == "as_written":
        return -0.5 * m * spec["w"][None, :]
    with np.errstate(divide="ignore"):
        return spec["logw"][None, :] - 0.5 * m


def _far_logits(X: np.ndarray, spec: dict, formula: str) -> np.ndarray:
    """Log memberships, up to a constant per row, of rows so far away that their squared distances overflow.

    |W x - W mu_j|^2 is |W x|^2, equal for all j, plus |W mu_j|^2 - 2 (W x)(W mu_j)', which is linear in x.
    With the weight inside the exponent, |W x|^2 leaves only the components of the least weight.
    """
    V = spec["means"] @ spec["W"].T
    scale = np.abs(X).max(axis=1, keepdims=True)
    towards = (X / scale) @ spec["W"].T @ V.T
    own = -0.5 * (V * V).sum(axis=1)
    factor = 1.0
    if formula == "as_written":
        factor = spec["w"].min()
        own = np.where(spec["w"] == factor, own * factor, -np.inf)
    else:
        own = own + spec["logw"]
    towards = np.where(np.isfinite(own), towards, -np.inf)
    with np.errstate(all="ignore"):
        return own + factor * (towards - towards.max(axis=1, keepdims=True)) * scale


def row_logits(X: np.ndarray, spec: dict, formula: str) -> np.ndarray:
    """``component_logits`` of points, however far away they are."""
    with np.errstate(over="ignore", invalid="ignore"):
        m = mahalanobis(X, spec)
        out = component_logits(m, spec, formula)
    far = ~np.isfinite(m).all(axis=1)
    if far.any():
        out[far] = _far_logits(X[far], spec, formula)
    return out


def softmax_rows(a: np.ndarray) -> np.ndarray:
    top = a.max(axis=1, keepdims=True)
    e = np.exp(a - top)
    return e / e.sum(axis=1, keepdims=True)


def logsumexp_rows(a: np.ndarray) -> np.ndarray:
    top = a.max(axis=1, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=1, keepdims=True)))[:, 0]


def log_norm_const(spec: dict) -> float:
    """ln of the normal density's constant: -(d/2) ln 2pi - 1/2 ln det S."""
    return -0.5 * spec["d"] * LOG_2PI - 0.5 * spec["logdet"]


def ranked_log_density(X: np.ndarray, spec: dict) -> np.ndarray:
    """Log mixture density for ranking rows: equal rows get the same value, in whatever batch they lie.

    Matrix products may round a row differently by its place in a batch, so each value is summed
    in one fixed order here. Values beyond the range of a double become the lowest finite one.
    """
    W = spec["W"]
    centre = spec["means"].mean(axis=0)
    columns = np.ascontiguousarray((X - centre).T)
    means = (spec["means"] - centre) @ W.T
    distances = np.zeros((spec["k"], len(X)))
    with np.errstate(all="ignore"):
        for i in range(spec["d"]):
            whitened = np.zeros(len(X))
            for a in range(i + 1):
                whitened += W[i, a] * columns[a]
            for j in range(spec["k"]):
                distances[j] += (whitened - means[j, i]) ** 2
        logits = spec["logw"][:, None] - 0.5 * distances
        top = logits.max(axis=0)
        total = np.zeros(len(X))
        for row in logits:
            total += np.exp(row - top)
        out = top + np.log(total) + log_norm_const(spec)
    lowest = np.finfo(float).min
    return np.nan_to_num(out, nan=lowest, neginf=lowest)


# ---------------------------------------------------------------------------------------------
# Scalar Arrow UDF bodies: one output value per input row, NULL for a NULL point.
# ---------------------------------------------------------------------------------------------


def membership_fn(spec: dict, formula: str = "standard"):
    """Memberships z_ij of every row under one model, as list<double>."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, spec["d"])
        z = softmax_rows(row_logits(X, spec, formula)) if len(X) else np.zeros((0, spec["k"]))
        return _to_list_array(z, valid)

    return run


def hard_assign_fn(spec: dict, formula: str = "standard"):
    """Most probable component (ties to the lowest index) and its membership, as a struct."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, spec["d"])
        z = softmax_rows(row_logits(X, spec, formula)) if len(X) else np.zeros((0, spec["k"]))
        best = z.argmax(axis=1) if len(X) else np.zeros(0, dtype=np.int64)
        top = z[np.arange(len(best)), best] if len(X) else np.zeros(0)
        return pa.StructArray.from_arrays(
            [_scatter(best.astype(np.int32), valid, np.int32), _scatter(top, valid, np.float64)],
            names=["cluster_id", "membership"],
            mask=pa.array(~valid) if not valid.all() else None,
        )

    return run


def log_density_fn(spec: dict):
    """ln sum_j w_j phi(x; mu_j, S) per row, in log space so it never underflows; at worst the lowest finite number."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, spec["d"])
        if not len(X):
            return _scatter(np.zeros(0), valid, np.float64)
        with np.errstate(all="ignore"):
            a = spec["logw"][None, :] - 0.5 * mahalanobis(X, spec)
            density = logsumexp_rows(a) + log_norm_const(spec)
        lowest = np.finfo(float).min
        return _scatter(np.nan_to_num(density, nan=lowest, neginf=lowest), valid, np.float64)

    return run


def ranked_log_density_fn(spec: dict):
    """``ranked_log_density`` per row."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, spec["d"])
        return _scatter(ranked_log_density(X, spec) if len(X) else np.zeros(0), valid, np.float64)

    return run


def expected_values_fn(weights: np.ndarray, means: np.ndarray, covariance: np.ndarray):
    """Vectors with each missing value replaced by what the mixture expects given the present ones.

    Every component predicts the missing values by regression on the present ones; the predictions
    count by the component's probability given the present values. Rows are worked out one by
    one, so equal ones are filled equally.
    """
    parts = {}
    with np.errstate(divide="ignore"):
        log_weights = np.log(weights)

    def split(missing: tuple):
        if missing not in parts:
            m = list(missing)
            o = [i for i in range(len(covariance)) if i not in missing]
            whiten = np.linalg.inv(np.linalg.cholesky(covariance[np.ix_(o, o)]))
            parts[missing] = m, o, whiten, covariance[np.ix_(m, o)] @ whiten.T @ whiten
        return parts[missing]

    def fill(x: list) -> list:
        missing = tuple(i for i, v in enumerate(x) if v is None)
        if len(missing) == len(x):
            return [float(v) for v in weights @ means]
        m, o, whiten, slopes = split(missing)
        diff = np.array([x[i] for i in o]) - means[:, o]
        logits = log_weights - 0.5 * ((diff @ whiten.T) ** 2).sum(axis=1)
        expected = softmax_rows(logits[None, :])[0] @ (means[:, m] + diff @ slopes.T)
        found = dict(zip(m, expected.tolist()))
        return [found.get(i, v) for i, v in enumerate(x)]

    def run(points: pa.Array) -> pa.Array:
        return pa.array([None if x is None else fill(x) for x in points.to_pylist()], pa.list_(pa.float64()))

    return run


def mahalanobis_fn(spec: dict):
    """Squared Mahalanobis distance to every component mean, as list<double>."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, spec["d"])
        m = mahalanobis(X, spec) if len(X) else np.zeros((0, spec["k"]))
        return _to_list_array(m, valid)

    return run


def sq_distance_fn(centroids: np.ndarray):
    """Squared Euclidean distance to every centroid, as list<double>."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, centroids.shape[1])
        dist = sq_distances(X, centroids) if len(X) else np.zeros((0, len(centroids)))
        return _to_list_array(dist, valid)

    return run


def nearest_fn(centroids: np.ndarray):
    """0-based index of the nearest centroid; ties go to the lowest index."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, centroids.shape[1])
        idx = sq_distances(X, centroids).argmin(axis=1) if len(X) else np.zeros(0, dtype=np.int64)
        return _scatter(idx.astype(np.int32), valid, np.int32)

    return run


def min_distance_fn(centres: np.ndarray, distance: str = "squared_euclidean"):
    """Distance to the nearest of the chosen centres (k-means++ seeding weight)."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, centres.shape[1])
        dist = DISTANCES[distance](X, centres).min(axis=1) if len(X) else np.zeros(0)
        return _scatter(dist, valid, np.float64)

    return run


def nearest_with_distance_fn(centroids: np.ndarray, distance: str):
    """Index of the nearest centroid (ties to the lowest) and the distance to it, as a struct."""

    def run(points: pa.Array) -> pa.Array:
        valid, X = list_matrix(points, centroids.shape[1])
        dist = DISTANCES[distance](X, centroids) if len(X) else np.zeros((0, len(centroids)))
        best = dist.argmin(axis=1)
        return pa.StructArray.from_arrays(
            [_scatter(best.astype(np.int32), valid, np.int32), _scatter(dist[np.arange(len(best)), best], valid, np.float64)],
            names=["cluster_id", "distance"])

    return run


# ---------------------------------------------------------------------------------------------
# Partial-sum kernels for mapInArrow. Each task emits, per group g, k + 1 rows (g, j, v):
#   j = -1: v = [row count, observed log-likelihood, k, rows whose label changed]
#   j >= 0: v = [N_j, s_j (d values), T_j upper triangle row by row (d(d+1)/2 values, if kept)]
# The rows are summed element-wise per (g, j) across tasks; the driver rebuilds the arrays.
# ---------------------------------------------------------------------------------------------

STATS_SCHEMA = "g int, j int, v array<double>"


class _Acc:
    """Per-group running sums inside one task."""

    def __init__(self, k: int, d: int, with_scatter: bool):
        self.k, self.d = k, d
        self.n = 0.0
        self.obs = 0.0
        self.changed = 0.0
        self.N = np.zeros(k)
        self.s = np.zeros((k, d))
        self.T = np.zeros((k, d, d)) if with_scatter else None

    def add(self, X: np.ndarray, z: np.ndarray, centres: np.ndarray):
        self.n += X.shape[0]
        # One long row per dimension: NumPy is slow over many short ones.
        columns, shares = np.ascontiguousarray(X.T), np.ascontiguousarray(z.T)
        self.N += shares.sum(axis=1)
        for j, zj in enumerate(shares):
            if not zj.any():
                continue
            R = columns - centres[j][:, None]
            self.s[j] += R @ zj
            if self.T is not None:
                self.T[j] += (R * zj) @ R.T

    def vectors(self) -> list[np.ndarray]:
        """The k + 1 summable vectors of this group (scalars first)."""
        out = [np.array([self.n, self.obs, float(self.k), self.changed])]
        parts = [self.N[:, None], self.s]
        if self.T is not None:
            iu, ju = np.triu_indices(self.d)
            parts.append(self.T[:, iu, ju])
        block = np.hstack(parts)
        out.extend(block[j] for j in range(self.k))
        return out


def _emit(accs: dict) -> pa.RecordBatch:
    gs, js, vecs = [], [], []
    for g, acc in accs.items():
        for j, v in enumerate(acc.vectors(), start=-1):
            gs.append(g)
            js.append(j)
            vecs.append(v)
    lengths = np.array([len(v) for v in vecs], dtype=np.int32)
    offsets = np.zeros(len(vecs) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    values = pa.array(np.concatenate(vecs) if vecs else np.zeros(0), type=pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array(gs, pa.int32()), pa.array(js, pa.int32()),
         pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values)],
        names=["g", "j", "v"],
    )


def unpack_stats(scalars: np.ndarray, comps: dict, d: int):
    """Rebuild (n, obs, changed, k, N, s, T or None) from summed vectors of one group.

    ``comps`` maps component index to its summed vector.
    """
    k = int(round(scalars[2]))
    N, s = np.zeros(k), np.zeros((k, d))
    T = None
    iu, ju = np.triu_indices(d)
    for j, v in comps.items():
        if j >= k:
            continue
        N[j] = v[0]
        s[j] = v[1:1 + d]
        if len(v) > 1 + d:
            if T is None:
                T = np.zeros((k, d, d))
            T[j][iu, ju] = v[1 + d:]
            T[j][ju, iu] = v[1 + d:]
    return float(scalars[0]), float(scalars[1]), float(scalars[3]), k, N, s, T


def _group_slices(g: np.ndarray):
    """Yield (group, row indexes) for each distinct group code in a batch."""
    if len(g) == 0:
        return
    first = g[0]
    if (g == first).all():
        yield int(first), slice(None)
        return
    order = np.argsort(g, kind="stable")
    gs = g[order]
    cuts = np.flatnonzero(np.diff(gs)) + 1
    for part in np.split(order, cuts):
        yield int(g[part[0]]), part


def _rows_by_model(batch: pa.RecordBatch, specs: dict, left_out: bool = False):
    """Yield (code, points) for each model that has rows in a batch of ``g`` and ``x``.

    A model's rows are those of its code or, with ``left_out``, those of all other codes; all models then have one dimension.
    """
    g = batch.column("g").to_numpy(zero_copy_only=False)
    xs = batch.column("x")
    if not left_out:
        for code, rows in _group_slices(g):
            if code in specs:
                yield code, list_matrix(xs if isinstance(rows, slice) else xs.take(pa.array(rows)), specs[code]["d"])[1]
        return
    _, X = list_matrix(xs, next(iter(specs.values()))["d"])
    for code in specs:
        rows = g != code
        if rows.any():
            yield code, X[rows]


def add_under_model(acc: _Acc, X: np.ndarray, spec: dict, formula: str) -> None:
    """Add rows to the sums, with their memberships under a model and its observed-data log-likelihood."""
    columns, means = np.ascontiguousarray((X @ spec["W"].T).T), spec["means"] @ spec["W"].T
    m = np.empty((spec["k"], X.shape[0]))
    for j in range(spec["k"]):
        diff = columns - means[j][:, None]
        m[j] = np.einsum("dn,dn->n", diff, diff)
    dens = spec["logw"][:, None] - 0.5 * m
    top = dens.max(axis=0)
    z = np.exp(dens - top)
    total = z.sum(axis=0)
    acc.obs += float((top + np.log(total)).sum()) + X.shape[0] * log_norm_const(spec)
    z = z / total if formula == "standard" else softmax_rows(component_logits(m.T, spec, formula)).T
    acc.add(X, z.T, spec["means"])


def model_sums(X: np.ndarray, spec: dict, formula: str = "standard") -> _Acc:
    """The sums of one iteration over all rows of a small group."""
    acc = _Acc(spec["k"], spec["d"], True)
    step = max(1, _BLOCK_CELLS // (spec["k"] * spec["d"]))
    for i in range(0, len(X), step):
        add_under_model(acc, X[i:i + step], spec, formula)
    return acc


DENSITY_BINS_SCHEMA = "g int, bin int, n bigint, lo double, hi double"


def density_bins_fn(specs: dict, edges: dict, left_out: bool = False):
    """Per model and bin between its ascending ``edges``: rows whose log density lies there, the lowest and the highest value.

    A value equal to an edge lies above it. Rows belong to models as in ``em_stats_fn``.
    """

    def run(batches):
        found = {}
        for batch in batches:
            for code, X in _rows_by_model(batch, specs, left_out) if batch.num_rows else ():
                density = np.sort(ranked_log_density(X, specs[code]))
                bounds = np.concatenate([[0], np.searchsorted(density, edges[code]), [len(density)]])
                filled = np.flatnonzero(np.diff(bounds))
                if code not in found:
                    size = len(bounds) - 1
                    found[code] = np.zeros(size, dtype=np.int64), np.full(size, np.inf), np.full(size, -np.inf)
                n, lo, hi = found[code]
                n[filled] += np.diff(bounds)[filled]
                lo[filled] = np.minimum(lo[filled], density[bounds[filled]])
                hi[filled] = np.maximum(hi[filled], density[bounds[filled + 1] - 1])
        for code, (n, lo, hi) in found.items():
            filled = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(filled), code, dtype=np.int32)), pa.array(filled.astype(np.int32)), pa.array(n[filled]),
                 pa.array(lo[filled]), pa.array(hi[filled])], names=["g", "bin", "n", "lo", "hi"])

    return run


def em_stats_fn(specs: dict, formula: str = "standard", with_scatter: bool = True, cuts: dict | None = None,
                left_out: bool = False):
    """E-step plus sufficient statistics for every group's current model.

    Input batches hold ``g`` (group code) and ``x`` (usable points only). For each row the
    memberships under the group's model are computed in log space (no underflow), then
    N_j = sum z, s_j = sum z (x - mu_j) and T_j = sum z (x - mu_j)(x - mu_j)' are accumulated,
    centred on the current means to limit cancellation, together with the observed-data
    log-likelihood of the current model. ``cuts`` maps a group to the log density below which its
    rows are left out. With ``left_out`` a model takes the rows of all groups but its own.
    """

    def run(batches):
        accs = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for code, X in _rows_by_model(batch, specs, left_out):
                spec = specs[code]
                if cuts is not None:
                    X = X[ranked_log_density(X, spec) >= cuts[code]]
                    if not len(X):
                        continue
                acc = accs.get(code)
                if acc is None:
                    acc = accs[code] = _Acc(spec["k"], spec["d"], with_scatter)
                add_under_model(acc, X, spec, formula)
        if accs:
            yield _emit(accs)

    return run


def given_z_stats_fn(dims: dict, centres: dict | None = None, with_scatter: bool = False):
    """Sufficient statistics from stored memberships (the M-step aggregates).

    Input batches hold ``g``, ``x`` (points) and ``z`` (memberships), with NULL-bearing rows
    already removed. A point of the wrong length, NaN or infinity in either array, or a
    membership length that differs within a group raises. ``centres`` maps a group to the
    (k, d) centres the scatter is taken about; without it sums are about the origin.
    """

    def run(batches):
        accs = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g = batch.column("g").to_numpy(zero_copy_only=False)
            xs, zs = batch.column("x"), batch.column("z")
            for code, rows in _group_slices(g):
                d = dims[code]
                px = xs if isinstance(rows, slice) else xs.take(pa.array(rows))
                pz = zs if isinstance(rows, slice) else zs.take(pa.array(rows))
                _, X = list_matrix(px, d, name="data_point", check_finite=True)
                _, Z = list_matrix(pz, None, name="cluster_membership", check_finite=True)
                k = Z.shape[1]
                acc = accs.get(code)
                if acc is None:
                    acc = accs[code] = _Acc(k, d, with_scatter)
                elif acc.k != k:
                    raise ValueError("cluster_membership lengths differ within a group")
                C = centres[code] if centres is not None else np.zeros((k, d))
                if C.shape[0] != k:
                    raise ValueError("membership length does not match the model's components")
                acc.add(X, Z, C)
        if accs:
            yield _emit(accs)

    return run


def lloyd_stats_fn(current: dict, previous: dict | None = None, distance: str = "squared_euclidean"):
    """One k-means round: counts and centred sums per nearest centroid, plus label changes.

    The scalar slot otherwise used for the observed log-likelihood holds the summed
    distance of every row to its nearest centroid (the k-means cost of ``current``).

    ``current`` maps a group to its (k, d) centroids. With ``previous``, rows whose nearest
    previous centroid differs from their nearest current one are counted as changed, so no
    per-row label has to be stored between rounds.
    """

    def run(batches):
        accs = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g = batch.column("g").to_numpy(zero_copy_only=False)
            xs = batch.column("x")
            for code, rows in _group_slices(g):
                C = current[code]
                k, d = C.shape
                part = xs if isinstance(rows, slice) else xs.take(pa.array(rows))
                _, X = list_matrix(part, d)
                acc = accs.get(code)
                if acc is None:
                    acc = accs[code] = _Acc(k, d, False)
                dist = DISTANCES[distance](X, C)
                label = dist.argmin(axis=1)
                acc.obs += float(dist[np.arange(X.shape[0]), label].sum())
                if previous is not None and previous.get(code) is not None:
                    before = DISTANCES[distance](X, previous[code]).argmin(axis=1)
                    acc.changed += float((before != label).sum())
                z = np.zeros((X.shape[0], k))
                z[np.arange(X.shape[0]), label] = 1.0
                acc.add(X, z, C)
        if accs:
            yield _emit(accs)

    return run


def model_status(weights, means, cov, dim) -> str:
    """Name the first problem of a stored model, or 'ok'.

    Checks, in order: missing values (NULL, NaN, infinity), ragged matrices, shapes, weights
    (non-negative, summing to 1 within 1e-6), symmetry (within 1e-9 of the largest entry) and
    positive definiteness (smallest eigenvalue above 1e-14 times the largest).
    """

    def missing(vec):
        return vec is None or any(v is None or not math.isfinite(v) for v in vec)

    if weights is None or means is None or cov is None:
        return "missing_value"
    if missing(weights) or any(missing(r) for r in means) or any(missing(r) for r in cov):
        return "missing_value"
    if len({len(r) for r in means}) > 1 or len({len(r) for r in cov}) > 1:
        return "ragged"
    k = len(weights)
    if dim is None or k == 0 or len(means) != k or any(len(r) != dim for r in means):
        return "shape"
    if len(cov) != dim or any(len(r) != dim for r in cov):
        return "shape"
    w = np.asarray(weights, dtype=float)
    if (w < 0).any() or abs(w.sum() - 1.0) > 1e-6:
        return "weights"
    S = np.asarray(cov, dtype=float).reshape(dim, dim)
    scale = np.abs(S).max()
    if np.abs(S - S.T).max() > 1e-9 * scale:
        return "asymmetric"
    eig = np.linalg.eigvalsh(0.5 * (S + S.T))
    if eig.max() <= 0 or eig.min() <= 1e-14 * eig.max():
        return "not_positive_definite"
    return "ok"


def model_status_fn():
    """Arrow UDF body over (weight_vector, mean_matrix, covariance_matrix, dim) columns."""

    def run(w: pa.Array, m: pa.Array, s: pa.Array, dim: pa.Array) -> pa.Array:
        out = [
            model_status(wi, mi, si, di)
            for wi, mi, si, di in zip(w.to_pylist(), m.to_pylist(), s.to_pylist(), dim.to_pylist())
        ]
        return pa.array(out, type=pa.string())

    return run
