"""Every query that SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tiedmix.plans import kmeans_jobs, mixture_jobs, model_jobs, point_jobs
from tiedmix.plans.oracles import ORACLES

BATCH_QUERIES = {
    "valid_points": point_jobs.valid_points,
    "quarantine_points": point_jobs.quarantine_points,
    "point_table_shape": point_jobs.point_table_shape,
    "dimension_variances": point_jobs.dimension_variances,
    "matrix_diag": point_jobs.matrix_diag,
    "cluster_means": point_jobs.cluster_means,
    "cluster_summary": point_jobs.cluster_summary,
    "array_concat_agg": point_jobs.array_concat_agg,
    "reshape_flat_matrix": point_jobs.reshape_flat_matrix,
    "identity_covariance": point_jobs.identity_covariance,
    "matrix_densify": point_jobs.matrix_densify,
    "stack_matrix": point_jobs.stack_matrix,
    "gmm_init_model": model_jobs.gmm_init_model,
    "model_roundtrip": model_jobs.model_roundtrip,
    "model_long_form": model_jobs.model_long_form,
    "load_model": model_jobs.load_model,
    "squared_distances": kmeans_jobs.squared_distances,
    "nearest_centroid": kmeans_jobs.nearest_centroid,
    "lloyd_step": kmeans_jobs.lloyd_step,
    "gmm_memberships": mixture_jobs.gmm_memberships,
    "gmm_memberships_as_written": mixture_jobs.gmm_memberships_as_written,
    "gmm_hard_assign": mixture_jobs.gmm_hard_assign,
    "mahalanobis_distances": mixture_jobs.mahalanobis_distances,
    "point_log_density": mixture_jobs.point_log_density,
    "gmm_observed_log_likelihood": mixture_jobs.gmm_observed_log_likelihood,
    "membership_mass_by_group": mixture_jobs.membership_mass_by_group,
    "embedding_label_membership": mixture_jobs.embedding_label_membership,
    "gmm_update_weight": mixture_jobs.gmm_update_weight,
    "gmm_update_covariance": mixture_jobs.gmm_update_covariance,
    "gmm_update_covariance_weighted": mixture_jobs.gmm_update_covariance_weighted,
    "gmm_log_likelihood": mixture_jobs.gmm_log_likelihood,
    "gmm_log_likelihood_as_written": mixture_jobs.gmm_log_likelihood_as_written,
    "log_density_by_source_day": mixture_jobs.log_density_by_source_day,
    "read_points": point_jobs.read_points,
    "load_point_files": point_jobs.load_point_files,
    "membership_entropy_by_source": mixture_jobs.membership_entropy_by_source,
}

TABLES = ["spaces", "samples", "labelled_samples", "memberships", "matrix_cells", "start_models",
          "centroid_sets", "embeddings", "sample_lines"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _key(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.5g}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_key(x) for x in v) + "]"
    return repr(v)


def same(a, b, tol=1e-7) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, columns):
    assert len(spark_rows) == len(duck_rows)
    left = sorted((tuple(r[c] for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(r) for r in duck_rows), key=_key)
    for x, y in zip(left, right):
        assert same(list(x), list(y)), (x, y)


def test_every_sql_has_a_query():
    streamed = {n for n in ORACLES if n.startswith("stream_")}
    assert set(ORACLES) - streamed <= set(BATCH_QUERIES)
