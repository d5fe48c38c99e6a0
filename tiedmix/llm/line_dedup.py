"""Remove lines that several documents share, keeping each line in the first document that holds it.

Two Bloom filters sort lines before anything is shuffled: one marks keys seen once, the other keys seen
again. Only lines that the second filter suspects are shuffled, to confirm the repeat on the exact key
and to find the smallest document id that holds it. The filters have a fixed size, ``slots`` bits each.
When a corpus outgrows them more lines are suspected and shuffled, and the result stays the same; give
about ten slots per line to keep false suspicion near one percent.

A line's key is the line without white space at its ends, A-Z in lower case. Keys shorter than
``min_chars`` code points stay. Null and empty texts have one empty line. Rows that share a document id
count as one document. Rows without an id are left as they are and remove nothing from others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import SPACE, batches, table

MIN_CHARS = 10
SLOTS = 1 << 26
CHUNK = 1 << 16  # bytes of a filter that travel as one row

_FILTER_ROWS = pa.schema([("chunk", pa.int32()), ("once", pa.binary()), ("again", pa.binary())])
_SUSPECTS = pa.schema([("key", pa.binary()), ("doc", pa.int64()), ("content", pa.int64()), ("lines", pa.list_(pa.int32()))])


def line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """The long enough keys of a text and the numbers of their lines."""
    found: dict[bytes, list[int]] = {}
    space = SPACE.encode()
    for number, line in enumerate(text.lower().split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(space)
            if len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars:
                found.setdefault(key, []).append(number)
    return found


def _slots_of(keys: list[bytes], slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))
    mask = np.uint64(slots - 1)
    return hashes, (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def _is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _set(bits: np.ndarray, *slots: np.ndarray) -> None:
    for at in slots:
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _fill_filters(min_chars: int, slots: int):
    def fill(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(slots // 8, np.uint8), np.zeros(slots // 8, np.uint8)
        for batch in parts:
            keys = [k for text in _texts(batch) if text for k in line_keys(text, min_chars)]
            hashes, first, second = _slots_of(keys, slots)
            _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            first, second = first[at], second[at]
            repeated = (_is_set(once, first) & _is_set(once, second)) | (counts > 1)
            _set(again, first[repeated], second[repeated])
            _set(once, first, second)
        once, again = once.reshape(-1, min(CHUNK, slots // 8)), again.reshape(-1, min(CHUNK, slots // 8))
        rows = ((i, once[i].tobytes(), again[i].tobytes()) for i in range(len(once)) if once[i].any())
        yield from batches(rows, _FILTER_ROWS, size=32)

    return fill


def _merge_filters(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the filters of all tasks: a slot that two of them have seen has been seen again."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in parts:
        for chunk, once, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            once, again = np.frombuffer(once, np.uint8), np.frombuffer(again, np.uint8)
            if chunk in merged:
                had_once, had_again = merged[chunk]
                once, again = once | had_once, again | had_again | (once & had_once)
            merged[chunk] = (once, again)
    yield from batches(((c, b"", again.tobytes()) for c, (_, again) in merged.items()), _FILTER_ROWS, size=32)


def repeat_filter(df: DataFrame, min_chars: int = MIN_CHARS, slots: int = SLOTS) -> bytes:
    """The filter of keys seen again, over a frame with a ``text`` column; ``slots`` / 8 bytes at any input size."""
    schema = "chunk int, once binary, again binary"
    filled = df.select("text").mapInArrow(_fill_filters(min_chars, slots), schema)
    merged = filled.repartition(16, "chunk").mapInArrow(_merge_filters, schema)
    out = np.zeros(slots // 8, np.uint8)
    size = min(CHUNK, slots // 8)
    for row in merged.toLocalIterator():
        out[row.chunk * size : (row.chunk + 1) * size] = np.frombuffer(row.again, np.uint8)
    return out.tobytes()


def _suspects(shared_filter, min_chars: int, slots: int):
    def probe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.frombuffer(shared_filter.value, np.uint8)

        def rows() -> Iterator[tuple]:
            for batch in parts:
                found = []
                for text, doc, content in zip(_texts(batch), batch.column("doc").to_pylist(), batch.column("content").to_pylist(), strict=True):
                    if text:
                        found += [(k, doc, content, lines) for k, lines in line_keys(text, min_chars).items()]
                _, first, second = _slots_of([f[0] for f in found], slots)
                yield from (found[i] for i in np.flatnonzero(_is_set(again, first) & _is_set(again, second)))

        yield from batches(rows(), _SUSPECTS)

    return probe


def repeated_lines(df: DataFrame, min_chars: int = MIN_CHARS, slots: int = SLOTS) -> DataFrame:
    """Line numbers to drop, ``lines``, by ``doc`` and ``content``, for a frame of ``doc``, ``content`` and ``text``."""
    shared_filter = df.sparkSession.sparkContext.broadcast(repeat_filter(df, min_chars, slots))
    suspects = df.filter("doc is not null").mapInArrow(
        _suspects(shared_filter, min_chars, slots), "key binary, doc long, content long, lines array<int>"
    )
    holders = suspects.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    dropped = suspects.join(holders, "key").filter("doc > first")
    return dropped.groupBy("doc", "content").agg(F.flatten(F.collect_list("lines")).alias("lines"))


def _without(lines: Column, dropped: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, slots: int = SLOTS
) -> DataFrame:
    """The input's rows as ``row``, with ``kept_text`` and the line counts ``n_lines`` and ``n_dropped``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(id_col).cast("long").alias("doc"), text.alias("text"), F.xxhash64(text).alias("content")
    )
    drops = repeated_lines(rows.select("doc", "content", "text"), min_chars, slots)
    joined = rows.join(drops, ["doc", "content"], "left").withColumn("all_lines", F.split("text", "\n"))
    return joined.select(
        "row",
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(_without(F.col("all_lines"), F.col("lines"))).alias("kept_text"),
        F.size("all_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dropped"),
    )


def with_lines_removed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The input's rows and columns with shared lines taken out of the text and its length, if there is one, counted anew."""
    kept = drop_repeated_lines(df, id_col, text_col)
    new = {text_col: F.col("kept_text"), length_col: F.length("kept_text").cast("long")}
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in df.columns])


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the digest of what stays of every document."""
    kept = drop_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
