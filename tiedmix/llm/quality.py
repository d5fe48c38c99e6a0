"""Rule ledger: measure every text once, store which rules fail as bits, and decide by policy later.

The ledger holds one row per input row with its measurements and a bit mask of failed rules. A policy
is a named, versioned set of rules; applying another version or asking what a single rule removes only
combines stored bits and never reads the texts again.

Null and empty texts have no words, so they fail ``few_words``. Repeated rows are measured one by one.
Columns of the input are kept; ledger columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import SPACE, SPACE_PATTERN, stored, table, word_array

SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rule name to the condition under which a text fails it. A rule's bit is its place in this list; append only.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}

#: Versioned policies: the rules whose failure rejects a text.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "mostly_capitals", "long_words", "short_words"),
    "strict": tuple(RULES),
}


def mask_of(rules: tuple[str, ...]) -> int:
    order = list(RULES)
    return sum(1 << order.index(r) for r in rules)


def _windows(words: Column) -> Column:
    """Hash of each window of three words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _ordered_windows(hashes: Column) -> Column:
    """Windows ordered by hash, then position; null where no hash occurs twice."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), ordered)


def with_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements of each text as long columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = df.withColumns({"_words": word_array(F.col(text_col)), "_lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")})
    df = df.withColumn("_hashes", _windows(F.col("_words"))).withColumn("_windows", _ordered_windows(F.col("_hashes")))
    windows = F.col("_windows")
    twice = F.filter(
        windows,
        lambda x, i: ((i > 0) & (F.get(windows, i - 1)["h"] == x["h"])) | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False)),
    )
    df = df.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    starts = F.col("_starts")
    covered = F.aggregate(
        F.transform(starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(3)), F.lit(3))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return df.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, SPACE_PATTERN, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_hashes", "_windows", "_starts")


def rule_ledger(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Measurements of each text and ``failed_rules``, the bits of the rules it fails."""
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return with_measures(df, text_col).withColumn("failed_rules", bits)


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes a policy."""
    failed = F.col("failed_rules") if failed is None else failed
    return failed.bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: rows that fail it, rows only it rejects, and rows kept without it.

    One pass over the stored bits counts each distinct mask; the rules are then compared on those counts.
    """
    masks = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    whole = mask_of(POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    failing = F.col("failed_rules").bitwiseAND(F.lit(whole).cast("long"))
    rows = masks.select("n", failing.alias("failing"), F.explode(rules).alias("r")).select("n", "failing", "r.*")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("failing").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failing") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        F.sum(F.when((F.col("failing") == 0) | (F.col("failing") == F.col("bit")), F.col("n")).otherwise(0)).alias("n_kept_without"),
    )


def filter_by_policy(df: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """Rows whose text passes the policy, with the input's own columns; reads them from a stored ledger."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
    ledger = rule_ledger(df.select(row, F.col(text_col).alias("_text")), "_text")
    ledger = stored(ledger.select("_row", "failed_rules"), "quality-ledger")
    return ledger.filter(passes(policy)).select("_row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    ledger = rule_ledger(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "n_capitals", "n_lines", "failed_rules",
    )
