"""Toxicity scores from the labelled examples that are most like a text.

A text is a TF-IDF vector over telling terms: words and beginnings of words that toxic examples hold more
often than others. All its words together are one more, light dimension, so a single insult weighs less in
a long text. The score is the share of toxic examples among the nearest ones by cosine, nearer ones counting
more, drawn a little towards the share of toxic examples overall.

Examples lie in an inverted index whose postings are cut into blocks of similar examples. Each block knows
its largest weight per term, so whole blocks are passed over once nothing in them can be near enough; the
neighbours found are exactly those of a full comparison. Equal vectors are one entry with a count.

The index is fitted on at most about ``max_examples`` labelled rows, chosen by a hash of their id, and goes to
every task. Null and empty texts have no words and are scored like the examples without telling terms. Rows
of one id are scored one by one; an id labelled twice counts as toxic if one label says so. Without any
example the score is 0.5 for all rows, and without toxic or without clean ones it is that side's end of the scale.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import batches, table

MAX_EXAMPLES = 10_000
TERMS = 256
MIN_TEXTS = 3  # toxic examples that must hold a term before it may tell anything
STEMS = range(3, 8)  # lengths of the word beginnings that are terms
ALL_WORDS = 0.2  # weight of a text's words together
NEIGHBOURS = 25
PRIOR = 0.5  # examples' worth of the overall share in every vote
NEAREST = 0.02  # distance below which examples count alike
BLOCK = 64
HELD = 1_000_000

_WORD = re.compile(r"\w+")
_TERM_ROWS = pa.schema([("term", pa.string()), ("n", pa.int64()), ("toxic", pa.int64())])
_EXAMPLE = pa.schema([("id", pa.int64()), ("toxic", pa.int64()), ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which end in a star."""
    return [word, *(f"{word[:n]}*" for n in STEMS if n < len(word))]


def _words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


def _count_terms(known: dict[str, int] | None = None):
    """Task that counts, per term, the examples and the toxic examples that hold it; only ``known`` terms if they are given.

    The empty term counts all examples.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, toxic = Counter(), Counter()
        lookup = Vocabulary(known) if known is not None else None

        def rows() -> Iterator[tuple]:
            return ((term, n, toxic[term]) for term, n in total.items())

        for batch in parts:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                words = _words(text.as_py())
                found = {term for word in words for term in terms_of(word)} if lookup is None else {t for _, terms in lookup.telling(words) for t in terms}
                found.add("")
                total.update(found)
                if label:
                    toxic.update(found)
                if len(total) > HELD:
                    yield from batches(rows(), _TERM_ROWS, 1 << 16)
                    total, toxic = Counter(), Counter()
        yield from batches(rows(), _TERM_ROWS, 1 << 16)

    return count


class Vocabulary:
    """Terms with their inverse document frequencies, and the words of a text that hold such terms."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.places = {term: place for place, term in enumerate(terms)}
        self.weights = np.array([*terms.values(), ALL_WORDS**0.5])
        self.silent: set[str] = set()

    def telling(self, words: Counter) -> Iterator[tuple[str, list[str]]]:
        """The words with a known term, and those terms. Words without one are remembered, since most are."""
        for word in words.keys() - self.silent:
            terms = [t for t in terms_of(word) if t in self.terms]
            if terms:
                yield word, terms
            elif len(self.silent) < HELD:
                self.silent.add(word)

    def counts(self, text: str | None) -> tuple[list[int], list[int]]:
        """Places of the terms that a text holds and how often it does; the last place counts all words."""
        words = _words(text)
        found = Counter()
        for word, terms in self.telling(words):
            for term in terms:
                found[self.places[term]] += words[word]
        places = sorted(found)
        return [*places, len(self.places)], [*(found[p] for p in places), words.total() if places else 1]

    def vector(self, places: list[int], counts: list[int]) -> np.ndarray:
        """Weights of length 1 at the given places."""
        weights = np.sqrt(np.array(counts, float)) * self.weights[places]
        return weights / np.sqrt(weights @ weights)


class Index:
    """Examples by term, in blocks that know their largest weights."""

    def __init__(self, vocabulary: Vocabulary, examples: list[tuple[int | None, int, list[int], list[int]]]):
        grouped: dict[tuple, list] = {}
        for doc, toxic, places, counts in examples:
            weights = vocabulary.vector(places, counts)
            entry = grouped.setdefault((tuple(places), tuple(weights.round(12))), [weights, 0, 0, doc])
            entry[1] += 1
            entry[2] += toxic
            entry[3] = min((d for d in (entry[3], doc) if d is not None), default=None)
        # Examples that share their heaviest terms lie side by side, which keeps the blocks' largest weights low elsewhere.
        ordered = sorted(grouped.items(), key=lambda e: ([p for _, p in sorted(zip(-e[1][0][:-1], e[0][0]))[:4]], e[0]))
        self.vocabulary = vocabulary
        self.n = np.array([e[1] for _, e in ordered])
        self.toxic = np.array([e[2] for _, e in ordered])
        self.docs = [e[3] for _, e in ordered]
        self.share = (self.toxic.sum() / self.n.sum()) if ordered else 0.5
        width, self.blocks = len(vocabulary.weights), -(-len(ordered) // BLOCK)
        place = np.array([p for (places, _), _ in ordered for p in places], np.int64)
        entry = np.repeat(np.arange(len(ordered)), [len(places) for (places, _), _ in ordered])
        weight = np.concatenate([e[0] for _, e in ordered]) if ordered else np.zeros(0)
        cell = entry // BLOCK * width + place
        order = np.argsort(cell, kind="stable")
        self.entry, self.weight = entry[order] % BLOCK, weight[order]
        self.first = np.searchsorted(cell[order], np.arange(self.blocks * width + 1)).reshape(-1)
        largest = np.zeros(self.blocks * width)
        np.maximum.at(largest, cell, weight)
        self.largest = np.ascontiguousarray(largest.reshape(self.blocks, width).T)
        self.width = width

    def nearest(self, places: list[int], weights: np.ndarray, size: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Entries and cosines of the nearest entries that together hold ``size`` examples, nearest first."""
        bounds = weights @ self.largest[places]
        entries, cosines, least = np.zeros(0, np.int64), np.zeros(0), -1.0
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] < least - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for place, weight in zip(places, weights, strict=True):
                a, b = self.first[block * self.width + place], self.first[block * self.width + place + 1]
                scores[self.entry[a:b]] += weight * self.weight[a:b]
            here = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.n)))
            entries, cosines = np.concatenate([entries, here]), np.concatenate([cosines, scores[: len(here)].round(12)])
            order = np.lexsort((entries, -cosines))
            held = np.cumsum(self.n[entries[order]])
            order = order[: np.searchsorted(held, size) + 1]
            entries, cosines = entries[order], cosines[order]
            if held[-1] >= size:
                least = cosines[-1]
        return entries, cosines

    def score(self, places: list[int], counts: list[int]) -> tuple[float, int | None, float]:
        """Distance-weighted share of toxic examples, and the nearest example with its cosine."""
        if not len(self.n):
            return 0.5, None, 0.0
        entries, cosines = self.nearest(places, self.vocabulary.vector(places, counts))
        before = np.cumsum(self.n[entries]) - self.n[entries]
        votes = np.minimum(self.n[entries], NEIGHBOURS - before) / (np.maximum(1 - cosines, 0) + NEAREST)
        prior = PRIOR / (1 - cosines[0] + NEAREST)
        score = (votes @ (self.toxic[entries] / self.n[entries]) + prior * self.share) / (votes.sum() + prior)
        return float(min(max(score, 0), 1)), self.docs[entries[0]], float(cosines[0])


def in_training(doc_id: Column) -> Column:
    """Four fifths of all ids, by checksum; labels of the others are never read."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Texts with their label, for an evenly chosen part of the labelled training ids."""
    usable = labels.filter(in_training(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
    share = min(1.0, max_examples / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen.withColumnRenamed("doc_id", "id")), "id")


def _telling_terms(examples: DataFrame) -> Vocabulary:
    """The terms that set toxic examples apart most, by their chi-squared statistic.

    Terms are counted in toxic examples first; only those that enough of them hold are counted in all examples.
    """
    schema = "term string, n long, toxic long"

    def totals(rows: DataFrame, known: dict[str, int] | None = None) -> DataFrame:
        return rows.select("text", "toxic").mapInArrow(_count_terms(known), schema).groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))

    often = {r.term: r.n for r in totals(examples.filter("toxic > 0")).filter(F.col("n") >= MIN_TEXTS).collect()}
    terms = {r.term: (float(r.n), float(r.toxic)) for r in totals(examples, often).collect()}
    size, toxic = terms.pop("", (0.0, 0.0))

    def apart(term: str) -> float:
        n, held = terms[term]
        return held * (size - toxic) - (n - held) * toxic

    told = [t for t, (n, _) in terms.items() if n < size and apart(t) > 0]
    told.sort(key=lambda t: (-(apart(t) ** 2) / (terms[t][0] * (size - terms[t][0])), t))
    return Vocabulary({t: float(np.log1p(size / terms[t][0])) for t in told[:TERMS]})


def build_index(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Index:
    """Fit the terms and the index on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``)."""
    examples = _examples(docs, labels, max_examples)
    vocabulary = _telling_terms(examples)

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in parts:
                for doc, toxic, text in zip(batch.column("id").to_pylist(), batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
                    yield doc, int(toxic > 0), *vocabulary.counts(text.as_py())

        yield from batches(rows(), _EXAMPLE)

    found = examples.select(F.col("id").cast("long").alias("id"), "toxic", "text").mapInArrow(vectors, "id long, toxic long, places array<int>, counts array<int>")
    return Index(vocabulary, [tuple(r) for r in found.collect()])


def with_scores(df: DataFrame, index: Index, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a struct: ``score`` from 0 to 1, the labelled document ``nearest`` to the text and its ``similarity``."""
    shared = df.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("score double, nearest long, similarity double")
    def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[tuple, tuple] = {}
        for texts in parts:
            out = []
            for text in texts:
                places, counts = shared.value.vocabulary.counts(text.as_py())
                key = (*places, *counts)
                if key not in known:
                    if len(known) > HELD // 10:
                        known.clear()
                    known[key] = shared.value.score(places, counts)
                out.append(known[key])
            score, nearest, similarity = zip(*out, strict=True) if out else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(nearest, pa.int64()), pa.array(similarity, pa.float64())], ["score", "nearest", "similarity"])

    return df.withColumn(into, scored(F.col(text_col)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learnt from the labelled documents outside the held-out fifth."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, build_index(docs, table(spark, sf_dir, "labels")))
    score = F.col("toxicity.score")
    return scored.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
