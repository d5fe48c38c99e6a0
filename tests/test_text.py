"""Text lines of points: parsing, rejects, re-delivered files and restartable loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiedmix.sources import text

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)
T1 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Lines made up for this test, covering the accepted spellings and typical delivery faults.
LINES = [
    ("f1", 1, "1 | {1, 2.5, 3e-1}", T0),
    ("f1", 2, "  2|{ -1.0 ,\t+2 , .5 }  ", T0),
    ("f1", 3, "\t3 |  {NULL, nan, Infinity, -INFINITY}", T0),
    ("f1", 4, "4 | {}", T0),
    ("f1", 5, "", T0),
    ("f1", 6, "\\.", T0),
    ("f1", 7, "pid | points", T0),
    ("f1", 8, "# comment", T0),
    ("f1", 9, "9 | {1, 2", T0),
    ("f1", 10, "10 | {1,,2}", T0),
    ("f1", 11, "11 | {−1.0, 2}", T0),
    ("f1", 12, "12 | {1, 2}", T0),
    ("f1", 13, "99999999999999999999 | {1}", T0),
    ("f1", 14, "-14 | {1.5e+03}", T0),
]


def frame(spark, rows, first_id=0):
    data = [(first_id + i, f, n, line, t) for i, (f, n, line, t) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no int, line string, received_at timestamp_ntz")


def test_parse_good_and_rejected_lines(spark):
    good, bad = text.read_points(frame(spark, LINES))
    got = {r["line_no"]: (r["pid"], r["points"]) for r in good.collect()}
    assert got[1] == (1, [1.0, 2.5, 0.3])
    assert got[2] == (2, [-1.0, 2.0, 0.5])
    pid, pts = got[3]
    assert pid == 3 and pts[0] is None and pts[1] != pts[1] and pts[2] == float("inf") and pts[3] == float("-inf")
    assert got[4] == (4, [])
    assert got[14] == (-14, [1500.0])
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {7: "bad_layout", 8: "bad_layout", 9: "bad_layout", 10: "bad_token", 11: "non_ascii",
                       12: "non_ascii", 13: "bad_id"}
    assert 5 not in got and 6 not in got


def test_redelivered_file_is_read_once(spark):
    first = [("f2", 1, "1 | {1}", T0), ("f2", 2, "2 | {2}", T0)]
    again = [("f2", 1, "1 | {1}", T1), ("f2", 2, "2 | {2}", T1)]
    good, _ = text.read_points(frame(spark, again + first))
    assert good.count() == 2


def test_loader_is_exactly_once_across_batches_and_reruns(spark, scratch):
    lines = frame(spark, [("a", 1, "1 | {1}", T0), ("a", 2, "2 | {2}", T0), ("b", 1, "3 | {3}", T0)])
    redelivery = frame(spark, [("a", 1, "1 | {1}", T1), ("a", 2, "2 | {2}", T1), ("c", 1, "x", T1)], first_id=10)
    loader = text.PointFileLoader(spark, scratch)
    loader.load(lines)
    loader.load(lines)
    loader.load(redelivery)
    loader.load(redelivery, load_id="replayed")
    loader.load(redelivery, load_id="replayed")
    pts = loader.points()
    assert pts.count() == 3
    assert pts.where(F.col("received_at") != F.lit(T0)).count() == 0
    assert loader.quarantine().count() == 1


def test_split_delivery_over_two_loads_keeps_all_lines(spark, scratch):
    loader = text.PointFileLoader(spark, scratch)
    loader.load(frame(spark, [("a", 1, "1 | {1}", T0)]))
    loader.load(frame(spark, [("a", 2, "2 | {2}", T0), ("a", 1, "1 | {1}", T1)], first_id=5))
    assert sorted(r["line_no"] for r in loader.points().collect()) == [1, 2]


def test_formatted_points_read_back_exactly(spark):
    import random

    rng = random.Random(11)
    blanks = ["", " ", "  ", "\t", " \t "]
    rows, expected = [], {}
    for n in range(1, 301):
        pid = rng.randint(-10**15, 10**15)
        values = [rng.choice([0.0, 1.0, -2.5, 1e-7, 123456.789, -0.001]) * rng.random() * 10 ** rng.randint(-3, 6)
                  for _ in range(rng.randint(0, 6))]
        tokens = [rng.choice([repr(v), f"{v:.17e}", f"{v:.17g}"]) for v in values]
        sep = rng.choice(blanks)
        line = (rng.choice(blanks) + str(pid) + rng.choice(blanks) + "|" + rng.choice(blanks) + "{"
                + ("," + sep).join(sep + t for t in tokens) + rng.choice(blanks) * bool(tokens) + "}" + rng.choice(blanks))
        rows.append(("roundtrip.txt", n, line, T0))
        expected[n] = (pid, values)
    good, bad = text.read_points(frame(spark, rows))
    assert bad.count() == 0
    got = {r["line_no"]: (r["pid"], r["points"]) for r in good.collect()}
    assert got == expected


def test_carriage_returns_and_signed_infinity_are_rejected(spark):
    lines = spark.createDataFrame([("1 | {1.0}\r",), ("2 | {+Infinity}",), ("3 | {-Infinity, Infinity}",)], "line string")
    reasons = [r.reason for r in text.parse_lines(lines).orderBy("line").collect()]
    assert reasons == ["bad_layout", "bad_token", None]


def test_longer_second_delivery_adds_nothing(spark, scratch):
    # Lines made up for this test: the second delivery of a file has one more line.
    rows = [(i, "f", i, f"{i} | {{1}}", T0) for i in (1, 2)] + [(10 + i, "f", i, f"{i} | {{2}}", T1) for i in (1, 2, 3)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string, received_at timestamp")
    for batches in (1, 2):
        loaded = text.load_point_files(lines, f"{scratch}/{batches}", batches=batches).points()
        assert sorted((r.pid, r.points) for r in loaded.collect()) == [(1, [1.0]), (2, [1.0])]


def test_lines_of_clean_files_are_not_shuffled(spark, scratch):
    clean = [(f"f{i % 3}", i, f"{i} | {{1.0}}", T0) for i in range(1, 400)]
    again = [("f1", n, line, T1) for f, n, line, _ in clean if f == "f1"]
    for name, rows in (("clean", clean), ("again", again + clean)):
        frame(spark, rows).write.parquet(f"{scratch}/{name}")
        lines = text.first_delivery(spark.read.parquet(f"{scratch}/{name}"))
        plan = lines._jdf.queryExecution().optimizedPlan().toString()
        with_text = [step for step in plan.splitlines() if "Aggregate" in step and "line#" in step]
        assert not with_text and lines.count() == len(clean)
    repeated = text.first_delivery(frame(spark, [*clean, ("f2", 2, "other", T0), *again]))
    assert sorted(r.line_id for r in repeated.collect()) == list(range(len(clean)))
