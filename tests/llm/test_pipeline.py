"""The corpus pipeline on small rows, stage by stage."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, size: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bcdfgh')}{draw.choice('aeiou')}{draw.randrange(500)}" for _ in range(size))


def table(spark, folder: str, rows: list[tuple], items: list[tuple]) -> str:
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, scratch):
    shared, item = "A line that two documents share", words(9, 30)
    rows = [
        (1, f"{words(1)}\n{shared}"), (2, f"{words(2)}\n{shared}\nend"), (3, f"{words(1)} tail"), (4, f"{words(4)} {item}"),
        (5, "too short"), (6, None), (7, ""), (8, "again and again " * 60), (9, words(5)),
    ]
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, table(spark, scratch, rows, [(1, item)])).collect()}
    kept = {1: f"{words(1)}\n{shared}", 2: f"{words(2)}\nend", 9: words(5)}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    assert {i: np.frombuffer(r.ids, "<u4").tolist() for i, r in found.items()} == {
        i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in kept.items()}


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, table(spark, scratch, [], [])).count() == 0
