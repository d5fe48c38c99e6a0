"""Streaming jobs: results over arriving files equal the batch results, across restarts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tiedmix.model import MixtureModel
from tiedmix.operators import points, scoring
from tiedmix.sources import text
from tiedmix.streaming import jobs

SAMPLES = "pid bigint, space string, source string, points array<double>, measured_at timestamp_ntz, loaded_at timestamp_ntz"
T = dt.datetime(2026, 2, 1)
DIMS = {"p": 2, "q": 1}
MODEL = MixtureModel(np.array([0.5, 0.5]), np.array([[0.0, 0.0], [3.0, 3.0]]), np.eye(2))


def sample_rows(start, n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(start, start + n):
        pts = [float(v) for v in rng.normal(0, 2, 2)]
        kind = i % 7
        if kind == 1:
            pts = None
        elif kind == 2:
            pts = [pts[0], None]
        elif kind == 3:
            pts = [float("nan"), 1.0]
        rows.append((i, "p" if i % 5 else "q", "src", pts if i % 5 else ([1.0 * i] if kind else None), T, T))
    return rows


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, SAMPLES).coalesce(1).write.mode("append").parquet(folder)


def test_valid_points_stream_restarts_without_loss_or_duplicates(spark, scratch):
    land, out = f"{scratch}/landing", f"{scratch}/out"
    first, second = sample_rows(0, 40, 1), sample_rows(40, 40, 2)
    deliver(spark, land, first[:20])
    deliver(spark, land, first[20:])
    jobs.stream_valid_points(jobs.read_stream(spark, land, SAMPLES), DIMS, out)
    deliver(spark, land, second)
    got = jobs.stream_valid_points(jobs.read_stream(spark, land, SAMPLES), DIMS, out)
    spaces = spark.createDataFrame([(k, v) for k, v in DIMS.items()], "space string, dim int")
    expect = points.usable_points(spark.createDataFrame(first + second, SAMPLES), spaces)
    assert sorted(r["pid"] for r in got.collect()) == sorted(r["pid"] for r in expect.collect())
    bad = jobs.read_output(spark, out, "quarantine", "pid bigint, space string, loaded_at timestamp_ntz, status string")
    assert got.count() + bad.count() == 80
    assert sorted([r["pid"] for r in got.collect()] + [r["pid"] for r in bad.collect()]) == list(range(80))


def test_membership_stream_equals_batch_scoring(spark, scratch):
    land, out = f"{scratch}/landing", f"{scratch}/out"
    rows = sample_rows(0, 60, 3)
    deliver(spark, land, rows[:30])
    jobs.stream_memberships(jobs.read_stream(spark, land, SAMPLES), MODEL, "p", 2, out)
    deliver(spark, land, rows[30:])
    got = {r["pid"]: r["cluster_membership"] for r in
           jobs.stream_memberships(jobs.read_stream(spark, land, SAMPLES), MODEL, "p", 2, out).collect()}
    batch = scoring.memberships(spark.createDataFrame(rows, SAMPLES).where("space = 'p'"), MODEL)
    expect = {r["pid"]: r["cluster_membership"] for r in batch.collect() if r["cluster_membership"] is not None}
    assert got.keys() == expect.keys()
    assert all(np.allclose(got[k], expect[k]) for k in got)


MEMB = "row_id bigint, space string, data_point array<double>, cluster_membership array<double>"


def memb_rows(start, n, seed):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(start, start + n):
        z = rng.dirichlet([1, 1])
        out.append((i, "p", [float(v) for v in rng.normal(0, 1, 2)], [float(v) for v in z]))
    out.append((start + n, "p", None, [0.5, 0.5]))
    return out


LINES = "line_id bigint, file_name string, line_no int, line string, received_at timestamp_ntz"


def test_line_stream_loads_each_line_once(spark, scratch):
    land, out = f"{scratch}/landing", f"{scratch}/out"
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    # Lines made up for this test: two files, one delivered again a day later, and one bad line.
    first = [(1, "in/p_1.txt", 1, "1 | {1, 2}", t0), (2, "in/p_1.txt", 2, "2 | {3, 4}", t0),
             (3, "in/p_2.txt", 1, "3 | {5, x}", t0)]
    again = [(4, "in/p_1.txt", 1, "1 | {1, 2}", t1), (5, "in/p_1.txt", 2, "2 | {3, 4}", t1),
             (6, "in/p_3.txt", 1, "4 | {7, 8}", t1)]
    spark.createDataFrame(first, LINES).coalesce(1).write.mode("append").parquet(land)
    jobs.stream_load_point_lines(jobs.read_stream(spark, land, LINES), out)
    spark.createDataFrame(again, LINES).coalesce(1).write.mode("append").parquet(land)
    got = jobs.stream_load_point_lines(jobs.read_stream(spark, land, LINES), out)
    assert sorted((r["file_name"], r["line_no"], r["pid"]) for r in got.collect()) == [
        ("in/p_1.txt", 1, 1), ("in/p_1.txt", 2, 2), ("in/p_3.txt", 1, 4)]
    assert text.PointFileLoader(spark, f"{out}/table").quarantine().count() == 1


def test_cluster_mean_stream(spark, scratch):
    land = f"{scratch}/landing"
    schema = "pid bigint, space string, points array<double>, cluster_id int"
    rows = [(1, "p", [1.0, 2.0], 0), (2, "p", [3.0, 4.0], 0), (3, "p", None, 0), (4, "p", [5.0, 5.0], None),
            (5, "p", [2.0, 2.0], 1), (6, "p", [1.0, 2.0], 0)]
    spark.createDataFrame(rows[:3], schema).coalesce(1).write.mode("append").parquet(land)
    jobs.stream_cluster_means(jobs.read_stream(spark, land, schema), {"p": 2}, f"{scratch}/m")
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.mode("append").parquet(land)
    got = {r["cluster_id"]: (r["n_points"], r["cluster_avg"]) for r in
           jobs.stream_cluster_means(jobs.read_stream(spark, land, schema), {"p": 2}, f"{scratch}/m").collect()}
    assert got[0][0] == 3 and np.allclose(got[0][1], [5 / 3, 8 / 3])
    assert got[1] == (1, [2.0, 2.0])


def test_nearest_centroid_stream_restarts_and_equals_batch(spark, scratch):
    from tiedmix.operators import kmeans

    land, out = f"{scratch}/landing", f"{scratch}/out"
    rows = sample_rows(0, 50, 6)
    C = np.array([[0.0, 0.0], [3.0, 3.0], [0.0, 0.0]])
    deliver(spark, land, rows[:25])
    jobs.stream_nearest_centroid(jobs.read_stream(spark, land, SAMPLES), C, "p", 2, out)
    deliver(spark, land, rows[25:])
    got = jobs.stream_nearest_centroid(jobs.read_stream(spark, land, SAMPLES), C, "p", 2, out)
    batch = kmeans.nearest_centroid(spark.createDataFrame(rows, SAMPLES).where("space = 'p'"), C, dim=2)
    as_pairs = lambda df: sorted((r["pid"], r["cluster_id"]) for r in df.collect())
    assert as_pairs(got) == as_pairs(batch)
    assert 2 not in {c for _, c in as_pairs(got)}


def test_daily_density_stream_equals_batch_across_a_restart(spark, scratch):
    from pyspark.sql import functions as F

    land, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [(i, "p", f"s{i % 3}", [float(i % 5), float(i % 7)], T + dt.timedelta(days=i % 4), T) for i in range(60)]
    deliver(spark, land, rows[:30])
    jobs.stream_log_density_by_source_day(jobs.read_stream(spark, land, SAMPLES), MODEL, "p", 2, out)
    deliver(spark, land, rows[30:])
    got = jobs.stream_log_density_by_source_day(jobs.read_stream(spark, land, SAMPLES), MODEL, "p", 2, out)
    batch = scoring.log_density(spark.createDataFrame(rows, SAMPLES), MODEL).groupBy(
        "source", F.to_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("log_density").alias("m"), F.min("log_density").alias("lo"))
    want = {(r["source"], r["day"]): (r["n"], r["m"], r["lo"]) for r in batch.collect()}
    have = {(r["source"], r["day"]): (r["n_points"], r["mean_log_density"], r["min_log_density"]) for r in got.collect()}
    assert want.keys() == have.keys()
    for key, (n, m, lo) in want.items():
        assert have[key][0] == n and have[key][1] == pytest.approx(m) and have[key][2] == pytest.approx(lo)
