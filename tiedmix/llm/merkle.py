"""Merkle manifest of a table: one root for all rows, and for every row the siblings that prove it belongs.

A row's leaf is the SHA-256 of its fields. The leaves of a group, in order, are the lowest level of a tree
in which every ``FANOUT`` consecutive nodes become the digest of their concatenated hex text. What remains
of each group is its subroot; the subroots, ordered by group, form the levels up to the root.

Rows are numbered within their groups by a range sort. An aligned block of ``BLOCK`` nodes then keeps each
of its levels as one string of hex digits: parents hash fixed-width pieces of it, and a node's siblings are
the pieces beside its own. The tops of the blocks are the nodes of the next, much smaller tree, until one
node per group remains. No task holds more than some blocks, however large a group is.

Nulls count as fields of their own kind, so a null and an empty text give different leaves. Rows of one
key are ordered by leaf. Repeated rows have equal leaves and each has its own proof. A null group comes
first. An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiedmix.llm.common import small, stored, table

FANOUT = 8
LEVELS = 3  # levels that one block spans
BLOCK = FANOUT**LEVELS
WIDTH = 64  # hex digits of a node
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_of(fields: Iterable[Column]) -> Column:
    """Digest of a row's fields: each is ``-`` if null, otherwise its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place in its ``grp`` by ``order``, and ``size``, the rows of the group.

    A range sort deals rows out by group and order; a partition's rows are counted per group, and the
    counts of earlier partitions, a few numbers each, give its first place.
    """
    nodes = nodes.withColumn("tie", F.monotonically_increasing_id())
    keys = ["grp", *order, "tie"]
    ranged = stored(nodes, "manifest-nodes").repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
    ranged = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    ranged = ranged.withColumn("part", F.shiftright("place", 33))
    parts = ranged.groupBy("grp", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("grp", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("first"), F.sum("n").over(group).alias("size"))
    joined = ranged.join(small(parts), ["grp", "part"])
    return joined.withColumn("at", F.col("place") - F.col("first")).drop("part", "place", "first")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``BLOCK`` nodes: ``members`` in order, ``level0`` and up as hex text, and ``top``, the last level.

    A block that is its whole group stops at one node; the others hash all their levels.
    """
    members = F.array_sort(F.collect_list(F.struct("at", "node", "kept")))
    blocks = nodes.groupBy("grp", "size", F.expr(f"at div {BLOCK}").alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("level0", F.expr("cast(array_join(transform(members, m -> m.node), '') as binary)"))
    run = FANOUT * WIDTH
    for level in range(LEVELS):
        below = f"level{level}"
        parents = f"transform(sequence(0, (length({below}) - 1) div {run}), i -> sha2(substring({below}, cast(i * {run} + 1 as int), {run}), 256))"
        blocks = blocks.withColumn(
            f"level{level + 1}",
            F.expr(f"case when size > {BLOCK} or length({below}) > {WIDTH} then cast(array_join({parents}, '') as binary) end"),
        )
    top = F.coalesce(*[F.col(f"level{level}") for level in range(LEVELS, -1, -1)]).cast("string")
    return blocks.withColumn("top", top)


def _siblings(level: int) -> str:
    """SQL for the pieces beside node ``i``'s ancestor on a level: earlier and later nodes of its run."""
    node = f"(i div {FANOUT**level})"
    first = f"({node} - {node} % {FANOUT})"
    left = f"substring(level{level}, cast({first} * {WIDTH} + 1 as int), cast(({node} - {first}) * {WIDTH} as int))"
    right = f"substring(level{level}, cast(({node} + 1) * {WIDTH} + 1 as int), cast(({FANOUT - 1} - {node} % {FANOUT}) * {WIDTH} as int))"
    return f"case when level{level + 1} is not null then struct({left} as `left`, {right} as `right`) end"


def _climb(nodes: DataFrame, largest: int) -> DataFrame:
    """Blocks of the nodes, with the ``top`` of their group and ``upper``, the path from the block's own top to it.

    ``nodes`` has ``grp``, ``size``, ``at``, ``node`` and ``kept``; ``largest`` is the size of the largest group.
    """
    blocks = stored(_blocks(nodes), "manifest-blocks")
    no_path = F.expr("cast(array() as array<struct<`left`: binary, `right`: binary>>)")
    if largest <= BLOCK:
        return blocks.withColumn("upper", no_path)
    tops = blocks.filter(F.col("size") > BLOCK).select(
        "grp", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"), F.col("top").alias("node"), F.col("block").alias("kept")
    )
    above = _paths(_climb(tops, -(-largest // BLOCK))).select("grp", F.col("kept").alias("block"), F.col("path").alias("upper"), F.col("top").alias("last"))
    return blocks.join(above, ["grp", "block"], "left").withColumns({"upper": F.coalesce("upper", no_path), "top": F.coalesce("last", "top")})


def _paths(blocks: DataFrame) -> DataFrame:
    """The nodes of climbed blocks, each with its ``kept`` value, its ``path`` of siblings and the ``top`` of its group."""
    own = ", ".join(_siblings(level) for level in range(LEVELS))
    rows = blocks.select("grp", "top", "upper", *[f"level{level}" for level in range(LEVELS + 1)], F.posexplode("members").alias("i", "member"))
    path = F.expr(f"concat(filter(array({own}), s -> s is not null), upper)")
    return rows.select("grp", "member.node", "member.kept", path.alias("path"), "top")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def manifest(df: DataFrame, leaf: Column, group_col: str = "lang", order_col: str = "doc_id", keep: Column | None = None) -> DataFrame:
    """One row per input row: ``kept`` (``keep``, by default the order column), ``leaf``, ``subroot``, ``root`` and ``path``.

    ``path`` lists the siblings of the row's run on each level up to the root, as the hex text before and
    after the row's own node.
    """
    group = F.col(group_col).cast("string")
    leaves = df.select(
        F.when(group.isNull(), "0").otherwise(F.concat(F.lit("1"), group)).alias("grp"),
        F.col(order_col).alias("key"), leaf.alias("node"), (F.col(order_col) if keep is None else keep).alias("kept"),
    )
    leaves = _numbered(leaves, ["key", "node"]).drop("key")
    blocks = _climb(leaves, _largest(leaves))
    subroots = blocks.filter("block = 0").select(F.lit("").alias("grp"), F.col("grp").alias("key"), F.col("top").alias("node"), F.col("grp").alias("kept"))
    subroots = _numbered(subroots, ["key"]).drop("key")
    roots = _paths(_climb(subroots, _largest(subroots))).select(F.col("kept").alias("grp"), F.col("path").alias("last_path"), F.col("top").alias("root"))
    return _paths(blocks).join(small(roots), "grp").select(
        "kept", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "last_path").alias("path")
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings of a path; it equals the manifest's root only for the proven leaf."""
    return F.aggregate(
        path, leaf.cast("binary"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256).cast("binary"), lambda node: node.cast("string")
    )


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, left to right and level by level."""
    return F.sha2(F.aggregate(path, F.lit(b""), lambda text, s: F.concat(text, s["left"], s["right"])), 256)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof, and a drill: a third of the documents are checked with capitals changed in their text.

    Their proofs must fail wherever the text has capitals, and all others must hold.
    """
    docs = table(spark, sf_dir, "documents")
    changed = leaf_of([F.translate("text", _UPPER, _LOWER) if f == "text" else F.col(f) for f in FIELDS])
    drilled = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    keep = F.struct("doc_id", F.when(drilled, changed).alias("changed"))
    proofs = manifest(docs, leaf_of([F.col(f) for f in FIELDS]), keep=keep)
    checked = folded(F.coalesce("kept.changed", "leaf"), F.col("path"))
    return proofs.select(
        "kept.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), checked.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
