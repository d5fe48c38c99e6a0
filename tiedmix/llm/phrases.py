"""Phrase mining: runs of two to four words that occur together far more often than apart.

Texts become pieces at punctuation and line ends, and pieces become words; A-Z counts as a-z. Every run of
words has a fingerprint, the difference of two prefix polynomials that numpy computes for a whole chunk of
text at once. Runs are counted by fingerprint, one length after the other: a run can only be frequent if
both runs one word shorter are, so all others stay out of the shuffle. With its count, each fingerprint
carries a pointer to a document that holds it. Two more passes follow. The first reads the text of frequent
phrases at their pointers, once each. The second compares every occurrence with that text by a checksum of
its own; runs that share a phrase's fingerprint but not its text are counted apart.

What is frequent, and where to read it, travels to the tasks as bit maps of fixed size. When a corpus
outgrows them, more runs are counted or read in vain and the counts stay the same.

Counts are kept per language; a null language is ``und``. Null and empty texts have no words. Repeated rows
count as often as they occur. Phrases do not cross pieces or texts. An empty table has no phrases.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiedmix.llm.common import batches, per_process, small, stored, table

LONGEST = 4  # words
MIN_COUNT = 30
KEEP_SHARE = 80  # percent of a phrase's occurrences that a longer one must hold to replace it
SLOTS = 1 << 27  # bits of the map of frequent fingerprints
BITMAP = 1 << 15  # bits that Spark's bitmap aggregate packs into one value
CHUNK = 1 << 20  # bytes of text handled at once
HELD = 1 << 21  # different fingerprints or phrases that a task holds before it passes them on
HOT_PARTS = 100_000

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
PLACES = 1 << 24  # values of the pointers to documents
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(range(256)).lower().replace(b"\t", b" ")
_COUNTS = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("place", pa.int32())])
_PHRASES = pa.schema([("key", pa.int64()), ("checksum", pa.int64()), ("lang", pa.string()), ("phrase", pa.binary()), ("words", pa.int32()), ("n", pa.int64())])
_PHRASE_COLUMNS = "key long, checksum long, lang string, phrase binary, words int, n long"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them behave like sums of random numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """The powers of a base from 0 on, modulo 2^64; kept by the process for the usual chunk size."""

    def make(size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return make(size) if size > 2 * CHUNK else per_process(f"powers of {base}", lambda: make(2 * CHUNK))[:size]


class Polynomials:
    """Prefix polynomials of a row of numbers, which give the fingerprint of any run in two steps."""

    def __init__(self, values: np.ndarray, base: int):
        self.up = _powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(pow(base, -1, 1 << 64), len(values) + 1)[:-1], out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.up[starts])


class Chunk(NamedTuple):
    """Texts of one language with line ends between them."""

    lang: str
    text: bytes
    ends: list[int]  # where each text ends
    places: list[int]  # the pointer of each text
    seen: int = 0  # first words, which an earlier chunk has counted


class Words:
    """The words of a chunk, where runs of them stand and the fingerprints of those runs."""

    def __init__(self, chunk: Chunk):
        data = np.frombuffer(chunk.text, np.uint8)
        breaks = np.isin(data, np.frombuffer(_ENDS, np.uint8))
        edges = np.flatnonzero(np.diff((~(breaks | (data == 32))).view(np.int8), prepend=0, append=0))
        self.chunk, self.data = chunk, data.astype(np.uint64) + np.uint64(1)
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.starts]
        self.salt = xxhash.xxh3_64_intdigest(chunk.lang.encode())
        self.words = self._polynomials(_BASES[0])

    def __len__(self) -> int:
        return len(self.starts)

    def _polynomials(self, base: int) -> Polynomials:
        return Polynomials(Polynomials(self.data, base).runs(self.starts, self.ends), base)

    def keys(self, n: int) -> np.ndarray:
        """Fingerprints of the runs of ``n`` words at every word; those across pieces mean nothing."""
        at = np.arange(max(0, len(self) - n + 1))
        return _mixed(self.words.runs(at, at + n) + np.uint64((self.salt + n) % (1 << 64)))

    @cached_property
    def others(self) -> Polynomials:
        return self._polynomials(_BASES[1])

    def checksums(self, at: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of runs under another base, which tell apart runs that share the first one."""
        return self.others.runs(at, at + n) ^ np.uint64(self.salt)

    def places(self, at: np.ndarray) -> np.ndarray:
        """The pointers of the texts that hold the given words."""
        return np.array(self.chunk.places, np.int64)[np.searchsorted(self.chunk.ends, self.starts[at], side="right")]

    def whole(self, n: int) -> np.ndarray:
        """Whether a run of ``n`` words lies in one piece and ends after the words that an earlier chunk has counted."""
        last = self.piece[n - 1 :]
        return (self.piece[: len(last)] == last) & (np.arange(n - 1, n - 1 + len(last)) >= self.chunk.seen)

    def phrases(self, at: np.ndarray, n: int) -> list[bytes]:
        """The text of runs of ``n`` words, with one space between words."""
        starts, ends = self.starts[at].tolist(), self.ends[at + n - 1].tolist()
        return [re.sub(b"  +", b" ", self.chunk.text[a:b]) for a, b in zip(starts, ends, strict=True)]


def _cuts(text: bytes, size: int) -> Iterator[tuple[bytes, int]]:
    """Parts of a long text and how many of their first words an earlier part has counted.

    A text is cut where a piece ends, or else between words, and then the next part starts with the last
    words of the one before. A word longer than ``size`` stays whole.
    """
    text = re.sub(b"  +", b" ", text)
    start = seen = 0
    while len(text) - start > size:
        limit = start + size
        cut = max(text.rfind(end, start, limit) for end in (_ENDS[i : i + 1] for i in range(len(_ENDS)))) + 1
        if cut > start:
            yield text[start:cut], seen
            start, seen = cut, 0
            continue
        tail = text[start:limit].rsplit(b" ", LONGEST)
        if len(tail) > LONGEST and tail[0]:
            cut = limit - len(tail[-1])
            yield text[start:cut], seen
            start, seen = cut - sum(len(w) + 1 for w in tail[1:-1]), LONGEST - 1
        else:
            size *= 2
    yield text[start:], seen


def _chunks(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[Chunk]:
    """The texts of all batches in chunks of about ``size`` bytes, in the order of their pointers within a chunk."""

    def joined(held: dict[str, list[tuple[int, bytes]]]) -> Iterator[Chunk]:
        for lang, texts in held.items():
            texts.sort(key=lambda t: t[0])
            ends = np.cumsum([len(text) + 1 for _, text in texts])
            yield Chunk(lang, b"\n".join(text for _, text in texts), ends, [place for place, _ in texts])

    for batch in parts:
        held: dict[str, list[tuple[int, bytes]]] = {}
        weight = 0
        for lang, place, text in zip(batch.column("lang").to_pylist(), batch.column("place").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            text = text.as_py().translate(_PLAIN)
            if len(text) > size:
                yield from (Chunk(lang, part, [len(part) + 1], [place], seen) for part, seen in _cuts(text, size))
                continue
            held.setdefault(lang, []).append((place, text))
            weight += len(text)
            if weight > size:
                yield from joined(held)
                held, weight = {}, 0
        yield from joined(held)


def _beside(keys, small):
    """Combine fingerprints with a number below 2^27, so that both bits of the result depend on it; for arrays and columns."""
    if isinstance(keys, Column):
        return keys.bitwiseXOR(small * ((1 << 32) + 1))
    return keys ^ np.asarray(small * ((1 << 32) + 1)).astype(np.uint64)


def _marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether both bits of each value are set."""

    def is_set(slots: np.ndarray) -> np.ndarray:
        slots = (slots % np.uint64(SLOTS)).astype(np.int64)
        return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    return is_set(values) & is_set(values >> np.uint64(32))


def _count_runs(n: int, frequent, size: int):
    """Task that counts runs of ``n`` words by fingerprint, with their least pointer; runs with rare parts are left out."""

    def totals(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        keys, counts, places = (np.concatenate(column) for column in zip(*held, strict=True))
        order = np.argsort(keys)
        keys, counts, places = keys[order], counts[order], places[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        return (keys[first], np.add.reduceat(counts, first), np.minimum.reduceat(places, first)) if len(keys) else (keys, counts, places)

    def rows(*columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(columns[0]), 1 << 16):
            keys, counts, places = (column[i : i + (1 << 16)] for column in columns)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts), pa.array(places.astype(np.int32))], schema=_COUNTS)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _unpacked(frequent) if n > 1 else None
        held, weight = [], 0
        for chunk in _chunks(parts, size):
            words = Words(chunk)
            usable = words.whole(n)
            if n > 1:
                known = _marked(bits, words.keys(n - 1))
                usable &= known[:-1] & known[1:]
            at = np.flatnonzero(usable)
            keys, first, counts = np.unique(words.keys(n)[at], return_index=True, return_counts=True)
            held.append((keys, counts, words.places(at[first])))
            weight += len(keys)
            if weight > HELD:
                held = [totals(held)]
                weight = len(held[0][0])
                if weight > HELD // 2:
                    yield from rows(*held[0])
                    held, weight = [], 0
        if held:
            yield from rows(*totals(held))

    return count


def _frequent_runs(words: Words, frequent: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length, all fingerprints and the places of the runs that were counted and found frequent."""
    known = None
    for n, bits in enumerate(frequent, 1):
        keys, usable = words.keys(n), words.whole(n)
        if known is not None:
            usable &= known[:-1] & known[1:]
        known = _marked(bits, keys)
        yield n, keys, np.flatnonzero(usable & known)


def _read_phrases(frequent: list, pointers, size: int):
    """Task that reads the text of frequent phrases in the documents that their pointers name."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, named = [_unpacked(bits) for bits in frequent], _unpacked(pointers)

        def rows() -> Iterator[tuple]:
            for chunk in _chunks(parts, size):
                words = Words(chunk)
                for n, keys, at in _frequent_runs(words, known):
                    at = at[_marked(named, _beside(keys[at], n * PLACES + words.places(at)))]
                    checks = words.checksums(at, n)
                    _, first = np.unique(keys[at] ^ checks, return_index=True)
                    found = zip(keys[at[first]].view(np.int64).tolist(), checks[first].view(np.int64).tolist(), words.phrases(at[first], n), strict=True)
                    yield from ((key, check, chunk.lang, phrase, n, 0) for key, check, phrase in found)

        yield from batches(rows(), _PHRASES, 1 << 16)

    return read


def _find_strays(frequent: list, texts, size: int):
    """Task that finds runs with the fingerprint of a frequent phrase and another text, and counts all words as the empty phrase."""

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, same = [_unpacked(bits) for bits in frequent], _unpacked(texts)
        total = Counter()

        def rows() -> Iterator[tuple]:
            for chunk in _chunks(parts, size):
                words = Words(chunk)
                total[chunk.lang] += max(0, len(words) - chunk.seen)
                for n, keys, at in _frequent_runs(words, known):
                    checks = words.checksums(at, n)
                    stray = ~_marked(same, keys[at] ^ checks)
                    found = zip(keys[at[stray]].view(np.int64).tolist(), checks[stray].view(np.int64).tolist(), words.phrases(at[stray], n), strict=True)
                    yield from ((key, check, chunk.lang, phrase, n, 1) for key, check, phrase in found)
            yield from ((0, 0, lang, b"", 0, n) for lang, n in total.items())

        yield from batches(rows(), _PHRASES, 1 << 16)

    return find


def _unpacked(shared) -> np.ndarray:
    return np.frombuffer(zlib.decompress(shared.value), np.uint8)


def _bit_map(df: DataFrame, value: Column):
    """Two bits for every value, packed on the executors and sent to all tasks; at most ``SLOTS`` / 8 bytes at any number of them."""
    slots = df.select(F.explode(F.array(F.pmod(value, F.lit(SLOTS)), F.pmod(F.shiftrightunsigned(value, 32), F.lit(SLOTS)))).alias("slot"))
    slots = slots.select(F.expr(f"cast(slot div {BITMAP} as int)").alias("part"), (F.col("slot") % BITMAP).alias("bit"))
    out = np.zeros(SLOTS // 8, np.uint8)
    for part, bits in slots.groupBy("part").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        out[part * (BITMAP // 8) : (part + 1) * (BITMAP // 8)] = np.frombuffer(bits, np.uint8)
    return df.sparkSession.sparkContext.broadcast(zlib.compress(out.tobytes(), 1))


def frequent_phrases(
    df: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", min_count: int = MIN_COUNT, chunk: int = CHUNK
) -> DataFrame:
    """Exact counts ``n`` of all phrases of up to ``LONGEST`` words that occur at least ``min_count`` times.

    One row per ``lang`` and ``phrase`` with its number of ``words``; the empty phrase counts all words. The
    id only spreads the pointers, so rows may share one.
    """
    place = F.pmod(F.xxhash64(id_col, text_col), F.lit(PLACES)).cast("int")
    texts = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), place.alias("place"), F.col(text_col).alias("text")).filter("text != ''")
    frequent, found = [], []
    for n in range(1, LONGEST + 1):
        counts = texts.mapInArrow(_count_runs(n, frequent[-1] if frequent else None, chunk), "key long, n long, place int")
        counts = counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("place").cast("long").alias("place")).filter(F.col("n") >= min_count)
        found.append(stored(counts.withColumn("words", F.lit(n)), f"runs-of-{n}"))
        frequent.append(_bit_map(found[-1], F.col("key")))
    found = reduce(DataFrame.unionByName, found)

    pointers = _bit_map(found, _beside(F.col("key"), F.col("words") * PLACES + F.col("place")))
    spelled = texts.mapInArrow(_read_phrases(frequent, pointers, chunk), _PHRASE_COLUMNS)
    spelled = spelled.groupBy("key", "words").agg(F.min(F.struct("checksum", "lang", "phrase")).alias("at")).select("key", "words", "at.*")
    spelled = stored(found.drop("place").join(spelled, ["key", "words"]), "phrases")
    checksums = _bit_map(spelled, F.col("key").bitwiseXOR(F.col("checksum")))
    strays = stored(texts.mapInArrow(_find_strays(frequent, checksums, chunk), _PHRASE_COLUMNS), "stray-phrases")

    taken = strays.filter("words > 0").groupBy("key", "words").agg(F.sum("n").alias("taken"))
    spelled = spelled.join(small(taken), ["key", "words"], "left").withColumn("n", F.col("n") - F.coalesce("taken", F.lit(0)))
    phrases = spelled.select("lang", "phrase", "words", "n").unionByName(strays.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))
    return stored(phrases.filter((F.col("words") == 0) | (F.col("n") >= min_count)).withColumn("phrase", F.col("phrase").cast("string")), "phrase-counts")


def _wide(column: str) -> Column:
    """A count as a number that may be multiplied beyond 64 bits."""
    return F.col(column).cast("decimal(20,0)")


def _first_words(phrase: str, k: int) -> Column:
    return F.substring_index(phrase, " ", k)


def _after(phrase: str, k: int) -> Column:
    return F.expr(f"substring({phrase}, length(substring_index({phrase}, ' ', {k})) + 2)")


def _with_part_counts(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """Look up the count of every part.

    Parts that make up a fixed share of all words stand in very many phrases. There can only be so many of
    them, so they go to every task; the rest meets its counts in a shuffle.
    """
    per_length = counts.agg(F.sum(F.when(F.col("words") == 0, F.col("n")))).first()[0] or 0
    hot = F.col("n") > per_length / HOT_PARTS
    counts = counts.filter("words > 0").select("lang", F.col("phrase").alias("part"), "n")
    often = parts.join(F.broadcast(counts.filter(hot)), ["lang", "part"], "left")
    rest = often.filter("n is null").drop("n").join(counts.filter(~hot), ["lang", "part"])
    return often.filter("n is not null").unionByName(rest)


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases with their count ``a``, the counts ``l`` and ``r`` of their least bound parts and the ``score``.

    The score is the share of the parts' occurrences that the phrase makes up, in millionths. Phrases that
    mostly occur inside one longer phrase are left out.
    """
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    sides = [F.struct(F.lit(f"{side}{k}").alias("side"), part.alias("part"), F.lit(k).alias("k")) for k in range(1, LONGEST) for side, part in (("l", _first_words("phrase", k)), ("r", _after("phrase", k)))]
    parts = phrases.select("lang", "phrase", "a", "words", F.explode(F.array(*sides)).alias("cut")).filter("cut.k < words")
    parts = _with_part_counts(parts.select("lang", "phrase", "a", F.col("cut.side").alias("side"), F.col("cut.part").alias("part")), counts)
    names = [f"{side}{k}" for k in range(1, LONGEST) for side in "lr"]
    cut = parts.groupBy("lang", "phrase", "a").agg(*[F.max(F.when(F.col("side") == name, F.col("n"))).alias(name) for name in names])
    score = "cast(cast(a as decimal(20,0)) * 2000000 div (cast({l} as decimal(20,0)) + cast({r} as decimal(20,0))) as long)"
    options = [f"case when l{k} is not null then struct({score.format(l=f'l{k}', r=f'r{k}')} as score, {k} as k, l{k} as l, r{k} as r) end" for k in range(1, LONGEST)]
    scored = cut.select("lang", "phrase", "a", F.expr(f"array_min(array({', '.join(options)}))").alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = [(_after("phrase", skip) if skip else F.col("phrase"), skip, size) for size in range(2, LONGEST) for skip in range(LONGEST - size + 1)]
    inner = [F.struct(F.substring_index(rest, " ", size).alias("phrase"), F.lit(skip + size).alias("last"), F.lit(size).alias("size")) for rest, skip, size in inner]
    longer = phrases.filter("words > 2").select("lang", "a", "words", F.explode(F.array(*inner)).alias("inner")).filter("inner.last <= words and inner.size < words")
    longer = longer.groupBy("lang", F.col("inner.phrase").alias("phrase")).agg(F.max("a").alias("longer"))
    replaced = _wide("longer") * 100 >= _wide("a") * KEEP_SHARE
    return scored.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | ~replaced).drop("longer")


def best_phrases(
    df: DataFrame, size: int = 2000, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", min_count: int = MIN_COUNT
) -> DataFrame:
    """The ``size`` phrases of each language that score highest, with ``rank`` and the language's word count ``n``."""
    counts = frequent_phrases(df, text_col, lang_col, id_col, min_count)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored_phrases(counts).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= size)
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= size)
    totals = counts.filter("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most strongly bound phrases of every language of the documents."""
    return best_phrases(table(spark, sf_dir, "documents"))
