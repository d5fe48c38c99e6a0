"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Every text becomes the set of its distinct five-word shingles and a signature of 128 minima. Texts
   with equal sets are merged at once; only one of them, the representative, goes on.
2. Bands of four minima put similar representatives into common buckets. A pair at the similarity
   threshold misses all 32 bands with a chance of 5 in a million, a more similar pair far less often.
   Representatives that share buckets, directly or through others, form a candidate cluster.
3. Only the lowest two bits of each minimum are kept for comparing. Inside a cluster, the count of
   equal bit pairs, corrected for chance agreement, rules out pairs far below the threshold, and the rest
   are confirmed on their full sets. Large clusters are split into blocks, and every pair of
   blocks is compared in its own task; a task reports links that connect what it has found, not all pairs.
4. Components of the confirmed links name the smallest document id as each group's representative.

Words are compared with A-Z in lower case. A text of fewer than five words is one shingle; a text
without words has an empty set and links to nothing. Rows with equal document ids are one node. Rows without an
id link to nothing and are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import batches, small, stored, table
from tiedmix.llm.components import connected_components

WIDTH = 5
MINIMA = 128
ROWS_PER_BAND = 4
PERCENT = 75
#: Five standard deviations of the two-bit estimate below the threshold.
LOWEST_ESTIMATE = PERCENT / 100 - 0.23
#: Shingles of a cluster that one task compares are at most twice this many, unless one text has more.
BLOCK_SHINGLES = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = np.uint64(0x5555555555555555)
_HASHED = pa.schema([
    ("doc", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64())),
])
_SETS = pa.schema([("task", pa.string()), ("doc", pa.int64()), ("signature", pa.binary()), ("shingles", pa.binary())])
_LINKS = pa.schema([("doc", pa.int64()), ("other", pa.int64())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _PRIME
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * _PRIME + hashes[i : i + len(total)]
    return np.unique(_mixed(total))


def _minima(hashes: np.ndarray, seeds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(lowest, ((short[at : at + 1024, None] ^ seeds) * factors).min(axis=0), out=lowest)
    return lowest


def _low_bits(minima: np.ndarray) -> bytes:
    bits = np.stack([minima & 1, (minima >> 1) & 1], axis=1).astype(np.uint8)
    return np.packbits(bits.ravel()).tobytes()


def _hash_texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    draw = np.random.default_rng(20_11)
    seeds = draw.integers(0, 1 << 32, MINIMA, np.uint32)
    factors = draw.integers(0, 1 << 32, MINIMA, np.uint32) | np.uint32(1)
    band_no = np.arange(MINIMA // ROWS_PER_BAND, dtype=np.uint64)

    def rows() -> Iterator[tuple]:
        for batch in parts:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                found = shingles(text)
                if not len(found):
                    yield doc, 0, None, None, None
                    continue
                minima = _minima(found, seeds, factors)
                bands = band_no.copy()
                for column in minima.reshape(-1, ROWS_PER_BAND).T:
                    bands = _mixed(bands * _PRIME + column)
                yield doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), _low_bits(minima), bands.view(np.int64)

    yield from batches(rows(), _HASHED, size=2000)


def _sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in parts:
            values = [batch.column(c).to_pylist() for c in ("tasks", "doc", "signature")]
            for tasks, doc, signature, text in zip(*values, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                found = shingles(text).tobytes()
                yield from ((task, doc, signature, found) for task in tasks)

    yield from batches(rows(), _SETS)


def cluster_links(docs: list[int], signatures: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Confirmed links that connect all documents of a cluster whose similarity reaches the threshold.

    A document is compared with everything outside its component, except once it belongs to the
    component of the first one; so every link has at least one end that was compared, or lies inside a component.
    """
    sizes = np.array([len(s) for s in sets])
    component = np.arange(len(docs))
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked = np.zeros(places.max() + 1, np.int32)

    def similar(x: int) -> np.ndarray:
        differing = signatures ^ signatures[x]
        differing = np.bitwise_count((differing | (differing >> np.uint64(1))) & _PAIRS).sum(axis=1, dtype=np.int64)
        estimate = 1 - differing / MINIMA * 4 / 3
        return np.flatnonzero((estimate >= LOWEST_ESTIMATE) & (component != component[x]))

    centre = 0
    if len(docs) > 50:  # begin with a text that many others resemble
        centre = max(range(0, len(docs), len(docs) // 50), key=lambda x: len(similar(x)))
    for x in [centre, *range(len(docs))]:
        if x != centre and component[x] == component[centre]:
            continue
        near = similar(x)
        if not len(near):
            continue
        mine = places[starts[x] : starts[x] + sizes[x]]
        marked[mine] = 1
        if len(near) > len(docs) // 4:
            common = np.add.reduceat(marked[places], starts)[near]
        else:
            common = np.array([marked[places[starts[y] : starts[y] + sizes[y]]].sum() for y in near])
        marked[mine] = 0
        for y in near[100 * common >= PERCENT * (sizes[x] + sizes[near] - common)]:
            if component[x] != component[y]:
                component[component == component[y]] = component[x]
                yield docs[x], docs[y]


def _compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def members() -> Iterator[tuple]:
        for batch in parts:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def links() -> Iterator[tuple[int, int]]:
        for _, group in groupby(members(), key=lambda r: r[0]):
            _, docs, signatures, sets = zip(*group, strict=True)
            signatures = np.frombuffer(b"".join(signatures), np.uint64).reshape(len(docs), -1)
            yield from cluster_links(list(docs), signatures, [np.frombuffer(s, np.uint64) for s in sets])

    yield from batches(links(), _LINKS)


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``n_shingles`` and ``component``, the smallest id that links lead to, for every row."""
    texts = df.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    hashed = stored(
        texts.mapInArrow(_hash_texts, "doc long, n_shingles long, set_key binary, signature binary, bands array<long>"), "near-dup"
    )
    usable = hashed.filter("doc is not null and set_key is not null")
    firsts = usable.groupBy("set_key").agg(F.min("doc").alias("first"))
    banded = usable.join(firsts, "set_key").filter("doc = first")
    banded = banded.select("doc", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).filter("leader < last")
    clusters = connected_components(banded.join(buckets, "band").filter("doc > leader").select("doc", "leader").distinct())

    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(usable.select(F.col("doc").alias("node"), "n_shingles", "signature").distinct(), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    partners = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("block")) | (F.col("blocks") == 1))
    tasks = F.transform(partners, lambda i: F.concat_ws("-", "root", F.least(i, F.col("block")), F.greatest(i, F.col("block"))))
    members = members.join(blocks, "root").withColumn("block", block).select(F.col("node").alias("doc"), "signature", tasks.alias("tasks"))

    sets = texts.join(members, "doc").mapInArrow(_sets, "task string, doc long, signature binary, shingles binary")
    links = sets.repartition("task").sortWithinPartitions("task").mapInArrow(_compare, "doc long, other long")
    roots = connected_components(links)

    groups = firsts.join(roots, firsts["first"] == roots["node"], "left")
    groups = groups.select("set_key", F.coalesce("root", "first").alias("component"))
    return hashed.select("doc", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc", "n_shingles", F.coalesce("component", "doc").alias("component")
    )


def without_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows, with only the smallest id of each group of near duplicates."""
    dropped = near_duplicates(df, id_col, text_col).filter("doc > component").select(F.col("doc").alias("_dropped")).distinct()
    return df.join(small(stored(dropped, "near-dup")), F.col(id_col) == F.col("_dropped"), "left_anti")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count, component and whether it stays, for every document."""
    found = near_duplicates(table(spark, sf_dir, "documents"))
    return found.select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.expr("coalesce(doc = component, true)").alias("kept")
    )
