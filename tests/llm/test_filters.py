"""Quality rules, shared lines and near duplicates against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from rows import documents, frame

from tiedmix.llm import line_dedup, near_dup, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_quality_measures(spark):
    rows = [*documents(), (None, "a b c a b c a b c"), (None, "a b c a b c a b c")]
    expected = Counter()
    for doc, text in rows:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        expected[(doc, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))] += 1
    found = quality.rule_ledger(frame(spark, rows)).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == expected


def test_policies_and_ablation_agree(spark):
    ledger = quality.rule_ledger(frame(spark, [*documents(), (99, " ".join(f"w{i}$$" for i in range(80)))])).cache()
    for row in quality.ablation(ledger, "v1").collect():
        others = tuple(r for r in quality.POLICIES["v1"] if r != row.rule)
        assert row.n_kept_without == ledger.filter(F.col("failed_rules").bitwiseAND(F.lit(quality.mask_of(others))) == 0).count()


def test_filter_keeps_clashing_columns(spark):
    df = frame(spark, documents()).withColumns({"n_words": F.lit("own"), "row": F.lit(1), "key": F.lit(2)})
    assert quality.filter_by_policy(df).columns == df.columns
    assert line_dedup.with_lines_removed(df).columns == df.columns
    assert near_dup.without_near_duplicates(df).columns == df.columns


@pytest.mark.parametrize("slots", [1 << 10, 1 << 20])
def test_shared_lines(spark, slots):
    rows = documents(2)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        expected[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = line_dedup.drop_repeated_lines(frame(spark, rows), slots=slots).select("row.doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_near_duplicate_components(spark):
    rows = documents(3, 80)
    sets = {}
    for doc, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    found = near_dup.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc: (r.n_shingles, r.component) for r in found} == {d: (len(sets[d]), component[d]) for d in sets}


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert quality.filter_by_policy(empty).count() == 0
    assert line_dedup.with_lines_removed(empty).count() == 0
    assert near_dup.near_duplicates(empty).count() == 0
