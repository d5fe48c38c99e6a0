"""Toxicity scores: neighbours against a full comparison, held-out accuracy and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tiedmix.llm import toxicity

PLAIN = [f"w{i}" for i in range(200)]
INSULTS = ["twerp", "twerplike", "nitwit", "blockhead"]


def invented(seed: int, size: int) -> tuple[list[tuple], list[tuple]]:
    """Texts made up for the test, a quarter of them with insults, and their labels."""
    draw = random.Random(seed)
    docs, labels = [], []
    for doc in range(size):
        toxic = draw.random() < 0.25
        words = [draw.choice(PLAIN) for _ in range(draw.randrange(5, 80))]
        for _ in range(1 + len(words) // 20 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS).title())
        docs.append((doc, " ".join(words)))
        labels.append((doc, int(toxic)))
    return docs, labels


def tables(spark, docs, labels):
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_neighbours_equal_those_of_a_full_comparison(spark):
    docs, labels = invented(1, 900)
    index = toxicity.build_index(*tables(spark, docs, labels))
    vectors = np.zeros((len(index.n), index.width))
    for cell in range(index.blocks * index.width):
        held = slice(index.first[cell], index.first[cell + 1])
        vectors[cell // index.width * toxicity.BLOCK + index.entry[held], cell % index.width] = index.weight[held]
    assert np.allclose((vectors**2).sum(1), 1) and index.n.sum() == sum(zlib.crc32(str(d).encode()) % 5 != 0 for d, _ in docs)
    for _, text in [*invented(2, 200)[0], (0, ""), (0, "twerp"), (0, "twerp " * 5000)]:
        places, counts = index.vocabulary.counts(text)
        query = np.zeros(index.width)
        query[places] = index.vocabulary.vector(places, counts)
        every = np.sort(vectors @ query)[::-1]
        entries, cosines = index.nearest(places, query[places])
        assert np.allclose(cosines, every[: len(cosines)]) and np.allclose(vectors[entries] @ query, cosines)
        assert index.n[entries[:-1]].sum() < toxicity.NEIGHBOURS <= index.n[entries].sum()


def test_held_out_texts(spark):
    docs, labels = invented(3, 1500)
    df, marked = tables(spark, docs, labels)
    # Wrong labels in the held-out part must not matter: they are never read.
    wrong = marked.withColumn("toxic", F.when(toxicity.in_training(F.col("doc_id")), F.col("toxic")).otherwise(1 - F.col("toxic")))
    found = toxicity.with_scores(df, toxicity.build_index(df, wrong)).collect()
    held = [(r.toxicity.score, labels[r.doc_id][1]) for r in found if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(found) == 1500 and len(held) > 200
    assert sum((score >= 0.5) == label for score, label in held) > 0.95 * len(held)


def test_odd_rows_and_clashing_columns(spark):
    docs, labels = invented(4, 300)
    rows = [*docs, (None, None), (None, ""), (7, "twerp nitwit"), (7, "twerp nitwit"), (8, "long " * 100_000)]
    df, marked = tables(spark, rows, [*labels, (7, None), (7, 1), (9999, 1)])
    df = df.withColumns({"score": F.lit("own"), "toxic": F.lit(5), "id": F.lit(None)})
    found = toxicity.with_scores(df, toxicity.build_index(df, marked)).collect()
    assert len(found) == len(rows) and all(0 <= r.toxicity.score <= 1 and r.score == "own" and r.toxic == 5 for r in found)
    assert {r.toxicity.score < 0.5 for r in found if not r.text} == {True}


def test_without_examples(spark):
    docs, labels = invented(5, 40)
    for rows, marks, expected in ((docs, [], 0.5), (docs, [(d, 0) for d, _ in labels], 0.0), (docs, [(d, 1) for d, _ in labels], 1.0), ([], labels, None)):
        df, marked = tables(spark, rows, marks)
        scores = {r.toxicity.score for r in toxicity.with_scores(df, toxicity.build_index(df, marked)).collect()}
        assert scores == ({expected} if rows else set())
