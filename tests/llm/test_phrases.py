"""Mined phrases against counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tiedmix.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def invented(seed: int) -> list[tuple[str | None, str | None]]:
    draw = random.Random(seed)
    words = ["New", "york", "city", "hall", "the", "of", "déjà", "VU", "ÄB", "x", "\x00"]
    rows = []
    for i in range(300):
        parts = [draw.choice(words) if draw.random() < 0.5 else "New York City" for _ in range(draw.randrange(40))]
        text = "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " \x0b"]) for p in parts)
        rows.append((draw.choice(["en", "en", "fr", None, "und"]), text))
    long_piece = " ".join(draw.choice(words) for _ in range(3000))
    return [*rows, ("en", None), ("en", ""), (None, " \n "), ("en", long_piece), ("en", long_piece), ("fr", "z" * 5000)]


def frame(spark, rows):
    return spark.createDataFrame([(i % 250 or None, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")


def expected(rows, min_count: int, size: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, found in counts.items():
        found = {run: c for run, c in found.items() if c >= min_count}
        inside = {run[i : i + k] for run, c in found.items() for k in range(2, len(run)) for i in range(len(run) - k + 1) if 100 * c >= 80 * found[run[i : i + k]]}
        scored = []
        for run, a in found.items():
            if len(run) > 1 and run not in inside:
                score, k = min((2_000_000 * a // (found[run[:k]] + found[run[k:]]), k) for k in range(1, len(run)))
                scored.append((-score, -a, " ".join(run).encode(), found[run[:k]], found[run[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:size])]
    return sorted(out)


@pytest.mark.parametrize(("chunk", "size"), [(1 << 21, 2000), (200, 7)])
def test_phrases_equal_counts_of_all_runs(spark, chunk, size, monkeypatch):
    rows = invented(chunk)
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    counts = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *args: counts(*args, chunk=chunk))
    found = phrases.best_phrases(frame(spark, rows), size, min_count=20)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20, size)


def test_phrases_that_share_a_fingerprint(spark, monkeypatch):
    rows = invented(3)
    keys = phrases.Words.keys
    monkeypatch.setattr(phrases.Words, "keys", lambda words, n: keys(words, n) % np.uint64(50))
    found = phrases.best_phrases(frame(spark, rows), min_count=20)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20, 2000)


def test_scores_beyond_64_bits(spark):
    big = 9 * 10**18
    counts = spark.createDataFrame([("en", 1, "a", big), ("en", 1, "b", big), ("en", 2, "a b", big // 3), ("en", 0, "", big)], "lang string, words int, phrase string, n long")
    assert [tuple(r) for r in phrases.scored_phrases(counts).collect()] == [("en", "a b", big // 3, big, big, 333333)]


def test_tables_without_phrases(spark):
    for rows in ([], [(None, None)], [("en", "one")]):
        assert phrases.best_phrases(frame(spark, rows)).count() == 0
