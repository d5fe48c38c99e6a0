"""Matrix assembly: concatenation, stacking, reshaping, diagonal cells and densifying."""

from __future__ import annotations

import pytest

from tiedmix.operators import matrix


def test_concat_skips_null_arrays_keeps_null_elements(spark):
    df = spark.createDataFrame([("a", 2, [3.0, 4.0]), ("a", 1, [1.0, None]), ("a", 3, None), ("b", 1, None)],
                               "g string, o int, v array<double>")
    got = {r["g"]: (r["n_arrays"], r["flat"]) for r in matrix.array_concat_agg(df, ["g"], "o", "v").collect()}
    assert got == {"a": (2, [1.0, None, 3.0, 4.0]), "b": (0, [])}


def test_reshape_rejects_bad_shapes(spark):
    ok = spark.createDataFrame([([2.0, 2.0, 1.0, 2.0, 3.0, 4.0],)], "f array<double>")
    assert ok.select(matrix.reshape_flat("f").alias("m")).first()["m"] == [[1.0, 2.0], [3.0, 4.0]]
    for bad in ([2.0, 2.0, 1.0], [1.5, 2.0, 1.0, 2.0, 3.0], [0.0, 1.0]):
        df = spark.createDataFrame([(bad,)], "f array<double>")
        with pytest.raises(Exception):
            df.select(matrix.reshape_flat("f")).collect()


def test_densify_fills_zeros_and_reports_bad_matrices(spark):
    cells = [("ok", 0, 0, 1.0, 3), ("ok", 0, 0, 1.0, 3), ("ok", 2, 1, 0.0, 3), ("ok", 1, 2, 5.0, 3),
             ("nul", 0, 0, None, 2), ("nul", 5, 5, 1.0, 2),
             ("range", 0, 2, 1.0, 2),
             ("clash", 0, 0, 1.0, 2), ("clash", 0, 0, 2.0, 2)]
    df = spark.createDataFrame(cells, "matrix_name string, row_idx int, col_idx int, val double, size int")
    dense, bad = matrix.densify(df)
    rows = {r["row_idx"]: r["val"] for r in dense.where("matrix_name = 'ok'").collect()}
    assert rows == {0: [1.0, 0.0, 0.0], 1: [0.0, 0.0, 5.0], 2: [0.0, 0.0, 0.0]}
    assert dense.where("matrix_name != 'ok'").count() == 0
    assert {r["matrix_name"]: r["reason"] for r in bad.collect()} == {
        "nul": "null_value", "range": "index_out_of_range", "clash": "conflicting_cells"}
    stacked = matrix.stack_rows(dense, ["matrix_name"], "row_idx", "val").first()["matrix"]
    assert stacked == [[1.0, 0.0, 0.0], [0.0, 0.0, 5.0], [0.0, 0.0, 0.0]]


def test_identity_through_cells(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "space string, dim int")
    rows = matrix.identity_rows(df, ["space"], "dim")
    got = {r["space"]: r["matrix"] for r in matrix.stack_rows(rows, ["space"], "row_idx", "val").collect()}
    assert got == {"a": [[1.0]], "b": [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]}
