"""Find passages of benchmark items in a corpus, tolerating replaced words.

Spaced seeds do the search: a mask compares some words of a window and ignores the others, so a replaced
word at an ignored place leaves the hash as it is. Every place is ignored by some mask, so no single replaced
word hides a window. Items and texts are hashed at every position, and equal hashes are joined. Each hit
aligns an item with a text; the item's words are then compared with those of the text around the hit, whose
words are hashed once however many hits it has. The text counts as contaminated by the item if at least ``min_share`` of
the item's words stand in their places, or if it quotes a passage of the item: 13 words with at most two replaced
ones between them, however long the item is.

Words are compared in lower case. A copied run of ten words is always a hit. Items of fewer words
than a window, and null or empty texts, match nothing. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import BROADCAST_ROWS, small, stored, table, word_array

#: Places of a ten-word window that each mask compares.
MASKS = ((0, 1, 4, 6, 8, 9), (0, 2, 3, 5, 6, 7), (0, 2, 6, 7, 8, 9), (1, 2, 3, 5, 8, 9))
SPAN = 10
MIN_SHARE = 0.5
#: A quoted passage has so many words in their places, and at most so many others between them.
PASSAGE_WORDS = 13
PASSAGE_REPLACED = 2


def _words(text: Column) -> Column:
    return word_array(F.lower(text))


def _seeds(df: DataFrame, hashes: str) -> DataFrame:
    """Replace an array of word hashes by its masked windows: rows of ``seed`` and ``start``."""
    words = F.col(hashes)
    starts = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN))
    # The outer form: Spark would otherwise compute the array once more to filter out empty ones.
    windows = df.select("*", F.explode_outer(starts).alias("start"))
    masked = [F.xxhash64(F.lit(no), *[F.get(words, F.col("start") + p) for p in places]) for no, places in enumerate(MASKS)]
    return windows.withColumn("seed", F.explode_outer(F.when(F.col("start").isNotNull(), F.array(*masked)))).drop(hashes)


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _has_passage(places: Column) -> Column:
    """Whether ascending places hold ``PASSAGE_WORDS`` that lie close enough together."""
    later = F.slice(places, PASSAGE_WORDS, F.greatest(F.size(places), F.lit(1)))
    return F.exists(F.zip_with(later, places, lambda last, first: last - first), lambda d: d < PASSAGE_WORDS + PASSAGE_REPLACED)


def benchmark_overlaps(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """One row per text and item it contains or quotes: ``doc``, ``content`` (hash of the text), ``item_id``, item length, matched words and place.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = df.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text).alias("content"), text.alias("text"))
    items = benchmark.select("item_id", _hashed(_words(F.col("text"))).alias("item")).distinct()

    seeds = _seeds(items.withColumn("item_words", F.size("item")), "item").withColumnRenamed("start", "item_start")
    seeds = small(seeds)
    hits = _seeds(texts.select("doc", "content", _hashed(_words(F.col("text"))).alias("w")), "w").join(seeds, "seed")
    aligned = hits.select(F.col("doc").alias("hit_doc"), F.col("content").alias("hit_content"), "item_id", "item_words", (F.col("start") - F.col("item_start")).alias("shift")).distinct()
    aligned = stored(aligned, "benchmark-hits")
    by_text = aligned.groupBy("hit_doc", "hit_content").agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("hits"))
    by_text = F.broadcast(by_text) if aligned.count() <= BROADCAST_ROWS else by_text

    def covered(hit: Column) -> Column:
        """The part of the text that an aligned item covers; less than the item where that starts before the text."""
        # Naming the words twice keeps Spark from hashing them anew for every hit.
        length = F.least(hit["item_words"] + F.least(hit["shift"], F.lit(0)), F.size("w"))
        return F.slice("w", F.greatest(hit["shift"], F.lit(0)) + 1, length)

    with_words = F.transform("hits", lambda hit: F.struct(hit["item_id"].alias("item_id"), hit["item_words"].alias("item_words"), hit["shift"].alias("shift"), covered(hit).alias("around")))
    around = F.col("around")
    places = F.filter(F.transform("item", lambda h, i: F.when(F.get(around, i + F.least("shift", F.lit(0))) == h, i)), lambda i: i.isNotNull())
    same_text = F.col("doc").eqNullSafe(F.col("hit_doc")) & (F.col("content") == F.col("hit_content"))
    compared = (
        texts.join(by_text, same_text)
        .select("doc", "content", "hits", _hashed(_words(F.col("text"))).alias("w"))
        .select("doc", "content", F.inline(with_words))
        .join(items, "item_id")
        .select("doc", "content", "item_id", "item_words", "shift", places.alias("places"))
    )
    found = compared.groupBy("doc", "content", "item_id", "item_words").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched_words"),
        F.min(F.col("shift") + F.array_min("places")).alias("first_word"),
        F.max(F.col("shift") + F.array_max("places")).alias("last_word"),
        F.max(_has_passage(F.col("places"))).alias("quoted"),
    )
    return found.filter((F.col("matched_words") >= min_share * F.col("item_words")) | F.col("quoted")).drop("quoted")


def without_benchmark(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows, less those whose text contains or quotes a benchmark item."""
    found = benchmark_overlaps(df, benchmark, id_col, text_col).select(F.col("doc").alias("_doc"), F.col("content").alias("_content")).distinct()
    found = small(stored(found, "benchmark-found"))
    same_text = F.col("_doc").eqNullSafe(F.col(id_col).cast("long")) & (F.col("_content") == F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    return df.join(found, same_text, "left_anti")


def document_benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain or quote benchmark items, with the matched share and place."""
    found = benchmark_overlaps(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        F.col("doc").alias("doc_id"), "item_id", "item_words", "matched_words", F.round(F.col("matched_words") / F.col("item_words"), 4).alias("share"), "first_word", "last_word"
    )
