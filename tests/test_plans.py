"""Plan shape: scoring never shuffles points, the UDF runs once, filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tiedmix.plans import kmeans_jobs, mixture_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", [mixture_jobs.gmm_memberships, mixture_jobs.gmm_hard_assign,
                                 mixture_jobs.point_log_density, mixture_jobs.mahalanobis_distances,
                                 kmeans_jobs.nearest_centroid, kmeans_jobs.squared_distances])
def test_row_scoring_does_not_shuffle(spark, data_dir, job):
    text = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in text
    assert text.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(space), EqualTo(space,probe2)]" in text


def test_grouped_mass_aggregates_once_and_prunes_columns(spark, data_dir):
    text = plan(mixture_jobs.membership_mass_by_group(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("ArrowEvalPython") == 1
    assert text.count("Exchange") == 1
    assert "ReadSchema: struct<space:string,source:string,points:array<double>>" in text
