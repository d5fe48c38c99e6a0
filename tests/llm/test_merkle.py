"""Merkle manifests against hashes computed row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tiedmix.llm import merkle

SCHEMA = "doc_id long, lang string, text string, leaf string, path int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, text) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, text)])


def tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def proofs(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    found = merkle.manifest(df, merkle.leaf_of([F.col("doc_id"), F.col("text")]))
    return found.withColumns({"folded": merkle.folded(F.col("leaf"), F.col("path")), "other": merkle.folded(F.lit(digest("x")), F.col("path"))}).collect()


@pytest.mark.parametrize("sizes", [(1,), (8, 1), (9, 64, 65), (513, 3, 1, 1, 1, 1, 1, 1, 2), (4200,)])
def test_roots_and_proofs(spark, sizes):
    rows = [(i, f"l{lang}", f"é{i}", "own", 1) for lang, size in enumerate(sizes) for i in range(size)]
    subroots = [tree([leaf(i, f"é{i}") for i in range(size)]) for size in sizes]
    found = proofs(spark, rows[::-1])
    assert sorted(r.leaf for r in found) == sorted(leaf(r[0], r[2]) for r in rows)
    assert {r.subroot for r in found} == set(subroots) and {r.root for r in found} == {tree(subroots)}
    assert all(r.folded == r.root and r.other != r.root for r in found)


def test_odd_rows(spark):
    rows = [(None, None, None, "", 0), (None, None, None, "", 0), (1, None, "", "", 0), (1, None, None, "", 0), (1, "", "z" * 100_000, None, None)]
    found = proofs(spark, rows)
    nulls = [leaf(None, None)] * 2 + sorted([leaf(1, ""), leaf(1, None)])
    assert {r.root for r in found} == {tree([tree(nulls), leaf(1, "z" * 100_000)])}
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    assert proofs(spark, []) == []


def test_the_drill_finds_every_changed_text(spark, data_dir):
    found = merkle.document_manifest(spark, f"{data_dir}/odd").drop("root")
    texts = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    changed = texts.filter("crc32(cast(cast(doc_id as string) as binary)) % 3 = 0 and text rlike '[A-Z]'").count()
    assert changed > 0 and found.filter("not verified").count() == changed
