"""Remove every byte run that repeats an earlier one of at least 100 bytes, within and across documents.

Suffixes are ordered by names, as in the difference-cover construction of suffix arrays: a name stands for
three bytes, then for three names, and so on, until two names that may overlap cover 100 bytes. Names are 64-bit
fingerprints, so each task can recurse on its own texts and equal strings have equal names everywhere.

Few suffixes are shuffled one by one. Of all names of 54 bytes inside 100 bytes the smallest is sampled; equal
strings sample the same name. Neighbouring suffixes with the same sample form a run, and only runs whose sample
occurs twice in the corpus are compared:

1. A run that equals an earlier one in full is a repeat from end to end.
2. Where a sample has different runs, as at the edges of a shared passage, the first run of each kind is cut into pieces
   of up to 8 suffixes, at places counted from the sample. Pieces that equal an earlier one are repeats too.
3. All suffixes of a piece have 93 bytes in common. Only where different pieces agree in these bytes can one
   suffix of them still repeat, and only there single suffixes are compared by name.

Later runs and pieces of a kind are settled as a whole, so no repeat is missed.

Each task settles the repeats among 200,000 of its own rows at a time and shuffles only the earliest row of each name, so a passage that
a third of all texts share puts only a few rows of each task into one. Later copies of whole texts are settled before that.

Null and empty texts have no bytes. Documents come in the order of their ids, rows without an id last; rows of
equal id come in the order of a hash of their text, and rows equal in both count as one document. Strings are judged on the input, not on what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import batches, small, stored, table

LENGTH = 100
SAMPLED = 54
PIECE = 8
#: Bits of each map of keys that every task holds; more keys than that cost time, not results.
SLOTS = 1 << 27
CHUNK = 1 << 15

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_ORDER = ("name", "doc", "content", "start")
_CHUNKS = pa.schema([("chunk", pa.int32()), ("bits", pa.binary())])
_PLACES = "doc long, content long, start int, length int"
_STRETCHES = f"{_PLACES}, name long, sample long, inside boolean, later boolean"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x *= _FACTORS[1]
    x ^= x >> np.uint64(29)
    return x


def _three(names: np.ndarray, width: int) -> np.ndarray:
    """What stands for three neighbouring names of ``width`` bytes each."""
    size = len(names) - 2 * width
    joined = names[:size] * _FACTORS[0]
    joined += names[width : width + size] * _FACTORS[1]
    joined += names[2 * width :] * _FACTORS[2]
    return joined


def sampled_names(text: bytes) -> np.ndarray:
    """Names of the 54 bytes that begin at each place of a text of at least 100 bytes."""
    values = np.frombuffer(text, np.uint8).astype(np.uint32)
    triples = values[:-2] | values[1:-1] << np.uint32(8) | values[2:] << np.uint32(16)
    names = _three(_mixed(_three(triples.astype(np.uint64), 3)), 9)
    return _mixed(names[:-27] * _FACTORS[0] + names[27:])


def suffix_names(sampled: np.ndarray) -> np.ndarray:
    """Names of the 100 bytes that begin at each place, from those of 54 bytes."""
    return sampled[: SAMPLED - LENGTH] * _FACTORS[0] + sampled[LENGTH - SAMPLED :]


def _sliding(values: np.ndarray, choose: Callable[[np.ndarray, np.ndarray], np.ndarray], window: int = LENGTH - SAMPLED + 1) -> np.ndarray:
    """What ``choose`` prefers, such as the smallest, among each ``window`` neighbours."""
    width = 1
    while 2 * width <= window:
        values = choose(values[:-width], values[width:])
        width *= 2
    rest = window - width
    return choose(values[: len(values) - rest], values[rest:])


def _smallest_inside(sampled: np.ndarray) -> np.ndarray:
    """The smallest sampled name inside the 100 bytes that begin at each place."""
    return _sliding(sampled, np.minimum)


def _samples_of(text: bytes) -> np.ndarray:
    """Every occurrence of a name that is the smallest inside some 100 bytes around it."""
    sampled = sampled_names(text)
    around = np.pad(_smallest_inside(sampled), LENGTH - SAMPLED)
    return sampled[_sliding(around, np.maximum) == sampled]


def _slices(parts: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, size) for batch in parts for at in range(0, batch.num_rows, size))


def _bytes(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts one by one, so that a task holds them only once."""
    return (text.as_buffer().to_pybytes() for text in batch.column("text"))


def _sample(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(parts):
        found = [np.empty(0, np.uint64), *(_samples_of(text) for text in _bytes(batch) if len(text) >= LENGTH)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["sample"])


def _joint_names(names: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Names of stretches of at most 100 suffixes: the first and the last suffix of one hold all its bytes."""
    return _mixed(names[starts] * _FACTORS[0] + names[starts + lengths - 1] * _FACTORS[1] + lengths.astype(np.uint64))


def runs_of(sampled: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first suffix, length, sample and name of each run of a text's suffixes, given their names."""
    smallest = _smallest_inside(sampled)
    starts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    lengths = np.diff(starts, append=len(names))
    if lengths.max() > LENGTH:
        since = np.arange(len(names)) - np.repeat(starts, lengths)
        starts = np.flatnonzero(since % LENGTH == 0)
        lengths = np.diff(starts, append=len(names))
    return starts, lengths, smallest[starts], _joint_names(names, starts, lengths)


def _sample_places(sampled: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the smallest sampled name inside the 100 bytes from each of the places ``at`` begins, the first of equal ones."""
    begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    steps = np.zeros(len(sampled) + 1, np.int32)
    steps[at[begins]] += 1
    np.add.at(steps, at[np.append(begins[1:], len(at)) - 1] + LENGTH - SAMPLED + 1, -1)
    near = np.flatnonzero(np.cumsum(steps[:-1]))
    values = sampled[near]
    first = _sliding(np.arange(len(near)), lambda a, b: np.where(values[a] <= values[b], a, b))
    return near[first[np.searchsorted(near, at)]]


def pieces_of(sampled: np.ndarray, names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first suffix, length, name of the common bytes and name of each piece of the suffixes ``at`` some places.

    Equal suffixes have their sample at the same distance, so they stand at the same place of their pieces, and no two suffixes of
    a piece are equal.
    """
    sample_at = _sample_places(sampled, at)
    last = sample_at - (sample_at - at) // PIECE * PIECE  # where the last suffix of a whole piece begins
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(sample_at) != 0) | (np.diff(last) != 0)]))
    starts, lengths, last = at[begins], np.diff(begins, append=len(at)), last[begins]
    common = _mixed(sampled[last] * _FACTORS[0] + sampled[last + LENGTH - PIECE + 1 - SAMPLED] * _FACTORS[1])
    return starts, lengths, common, _joint_names(names, starts, lengths)


def _repeats_inside(names: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs with a suffix that occurs again among the given ones, perhaps in the same run."""
    ordered = np.sort(names)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.logical_or.reduceat(np.isin(names, twice), np.cumsum(lengths) - lengths) if len(twice) else np.zeros(len(lengths), bool)


def _slots(*key: np.ndarray | int) -> np.ndarray:
    parts = (np.atleast_1d(k).astype(np.uint64) * factor for k, factor in zip(key, _FACTORS, strict=False))
    return (_mixed(sum(parts)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _bit_map(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(SLOTS // 8, np.uint8)
    for batch in parts:
        key = [column.to_numpy() for column in batch.columns]
        for at in (_slots(*key), _slots(key[0])) if len(key) > 1 else (_slots(*key),):
            np.bitwise_or.at(bits, at >> 3, (128 >> (at & 7)).astype(np.uint8))
    chunks = bits.reshape(-1, CHUNK)
    yield from batches(((i, c.tobytes()) for i, c in enumerate(chunks) if c.any()), _CHUNKS, max_bytes=1 << 20)


def _merge_maps(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, np.ndarray] = {}
    for batch in parts:
        for chunk, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            merged[chunk] = merged.get(chunk, np.uint8(0)) | np.frombuffer(bits, np.uint8)
    yield from batches(((i, c.tobytes()) for i, c in merged.items()), _CHUNKS, max_bytes=1 << 20)


def _shared_map(keys: DataFrame):
    """A broadcast map of ``SLOTS`` bits that has every key, a row of up to three integers, the first integer of each, and few others."""
    schema = "chunk int, bits binary"
    merged = bytearray(SLOTS // 8)
    for row in keys.mapInArrow(_bit_map, schema).repartition(16, "chunk").mapInArrow(_merge_maps, schema).collect():
        merged[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = row.bits
    return keys.sparkSession.sparkContext.broadcast(bytes(merged))


def _has(shared, *key: np.ndarray | int) -> np.ndarray:
    at = _slots(*key)
    return (np.frombuffer(shared.value, np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def _long_texts(parts: Iterator[pa.RecordBatch], documents=None) -> Iterator[tuple[int, int, bytes]]:
    """Texts of at least 100 bytes, of all documents or of those that begin a key of a shared map."""
    for batch in _slices(parts):
        if documents is not None:
            batch = batch.filter(pa.array(_has(documents, batch.column("doc").to_numpy())))
        for doc, content, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "content")), _bytes(batch), strict=True):
            if len(text) >= LENGTH:
                yield doc, content, text


def _later(keys: np.ndarray) -> np.ndarray:
    """Which places, sorted by name and place, have an earlier one of the same name; the same place given twice is one."""
    begins = np.concatenate([[True], keys[0, 1:] != keys[0, :-1]])
    return (keys != keys[:, np.flatnonzero(begins)[np.cumsum(begins) - 1]]).any(axis=0)


def _packed(found: Iterator[tuple[int, int, dict[str, np.ndarray]]], size: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Rows of many texts in one batch: the columns found in each text, with its ``doc`` and ``content``.

    ``later`` is set where an earlier place in the batch has the same name.
    """
    types = {"start": np.int32, "length": np.int32, "inside": bool}

    def batch(held: list[tuple[int, int, dict[str, np.ndarray]]]) -> pa.RecordBatch:
        counts = [len(columns["start"]) for _, _, columns in held]
        arrays = {k: np.repeat(np.array([text[i] for text in held], np.int64), counts) for i, k in enumerate(("doc", "content"))}
        arrays |= {k: np.concatenate([columns[k] for _, _, columns in held]).astype(types.get(k, np.int64)) for k in held[0][2]}
        order = np.lexsort([arrays[k] for k in reversed(_ORDER)])
        arrays["later"] = np.empty(len(order), bool)
        arrays["later"][order] = _later(np.stack([arrays[k][order].astype(np.int64) for k in _ORDER]))
        return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in arrays.items()})

    held, rows = [], 0
    for text in found:
        held.append(text)
        rows += len(text[2]["start"])
        if rows >= size:
            yield batch(held)
            held, rows = [], 0
    if held:
        yield batch(held)


def _runs(repeated_samples):
    def runs(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, dict[str, np.ndarray]]]:
        for doc, content, text in _long_texts(parts):
            sampled = sampled_names(text)
            names = suffix_names(sampled)
            starts, lengths, samples, run_names = runs_of(sampled, names)
            at = _has(repeated_samples, samples)
            if at.any():
                inside = _repeats_inside(names[np.repeat(at, lengths)], lengths[at])
                yield doc, content, {"start": starts[at], "length": lengths[at], "name": run_names[at], "sample": samples[at], "inside": inside}

    return lambda parts: _packed(runs(parts))


def _pieces(open_runs, open_pieces=None):
    """Lists the pieces of open runs or, given the open ones among them, the suffixes of these."""

    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, dict[str, np.ndarray]]]:
        for doc, content, text in _long_texts(parts, open_pieces or open_runs):
            sampled = sampled_names(text)
            names = suffix_names(sampled)
            starts, lengths, _, run_names = runs_of(sampled, names)
            at = np.flatnonzero(np.repeat(_has(open_runs, doc, starts, run_names), lengths))
            if not len(at):
                continue
            starts, lengths, common, piece_names = pieces_of(sampled, names, at)
            if open_pieces is None:
                yield doc, content, {"start": starts, "length": lengths, "name": piece_names, "sample": common, "inside": np.zeros(len(starts))}
                continue
            at = at[np.repeat(_has(open_pieces, doc, starts, piece_names), lengths)]
            if len(at):
                yield doc, content, {"start": at, "length": np.ones(len(at)), "name": names[at]}

    return lambda parts: _packed(pieces(parts))


def _mark_later(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark rows, sorted by name and place, whose name an earlier place has."""
    first = np.empty((len(_ORDER), 0), np.int64)
    for batch in parts:
        if not batch.num_rows:
            continue
        keys = np.concatenate([first, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in _ORDER])], axis=1)
        later = _later(keys)
        first = keys[:, np.flatnonzero(keys[0] == keys[0, -1])[:1]]
        yield batch.set_column(batch.schema.get_field_index("later"), "later", pa.array(later[-batch.num_rows :]))


def _with_later(places: DataFrame, job: str, read_again: bool = True) -> DataFrame:
    """Places with ``later`` set where any earlier one has the same name, given those marked within batches."""
    own = stored(places, f"repeated-{job}")
    firsts = own.filter("not later").repartition("name").sortWithinPartitions(*_ORDER).mapInArrow(_mark_later, own.schema)
    return own.filter("later").unionByName(stored(firsts, f"kinds-of-{job}") if read_again else firsts)


def _open(stretches: DataFrame) -> DataFrame:
    """The first stretch of each kind, if others differ from it around the same sample or if it repeats inside."""
    kinds = stretches.filter("not later")
    mixed = kinds.groupBy("sample").agg(F.count(F.lit(1)).alias("n"), F.max("inside").alias("inside")).filter("n > 1 or inside")
    return kinds.join(mixed.select("sample"), "sample", "left_semi").select("doc", F.col("start").cast("long").alias("start"), "name")


def _cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in _slices(parts):
            columns = (batch.column(c).to_pylist() for c in ("id", "is_copy", "runs"))
            for key, is_copy, runs, text in zip(*columns, _bytes(batch), strict=True):
                steps = np.zeros(len(text) + 1, np.int32)
                if is_copy and len(text) >= LENGTH:
                    runs = [0, len(text) - LENGTH + 1]
                starts, lengths = np.array(runs or [], np.int64).reshape(-1, 2).T
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + lengths + LENGTH - 1, -1)
                removed = np.cumsum(steps[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
                yield key, len(text), int(removed.sum()), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()

    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    yield from batches(rows(), schema, max_bytes=2 << 20)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, byte counts, number of removed runs and the bytes ``kept``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = F.col(id_col).cast("long")
    texts = df.select(own.alias("id"), F.coalesce(own, F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(text).alias("content"), text.alias("text"))
    copies = texts.groupBy("content").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("content", "first")
    texts = texts.join(small(stored(copies, "copied-texts")), "content", "left").withColumn("is_copy", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)))
    singles = texts.filter("not is_copy")

    samples = singles.select("text").mapInArrow(_sample, "sample long").groupBy("sample").count().filter("count > 1").select("sample")
    located = singles.select("doc", "content", "text")
    runs = _with_later(located.mapInArrow(_runs(_shared_map(samples)), _STRETCHES), "runs")
    open_runs = _shared_map(_open(runs))
    pieces = _with_later(located.mapInArrow(_pieces(open_runs), _STRETCHES), "pieces")
    suffixes = located.mapInArrow(_pieces(open_runs, _shared_map(_open(pieces))), f"{_PLACES}, name long, later boolean")
    suffixes = _with_later(suffixes, "suffixes", read_again=False)

    later = runs.unionByName(pieces).select(suffixes.columns).unionByName(suffixes).filter("later")
    later = later.groupBy("doc", "content").agg(F.flatten(F.collect_list(F.array("start", "length"))).alias("runs"))
    return texts.join(later, ["doc", "content"], "left").select("id", "is_copy", "runs", "text").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated bytes of every document and the digest of the rest."""
    found = remove_repeats(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
