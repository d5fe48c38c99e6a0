"""Reading delivered text files of points, one ``id | {v1, v2, ...}`` per line.

Parsing is done with Spark's regular-expression and array functions (no Python per row):

* a line is trimmed of ASCII spaces and tabs; empty lines and the end mark ``\\.`` are skipped;
* a good line is an integer id (optional '-', ASCII digits, fits in 64 bits), optional blanks,
  '|', optional blanks, '{', comma-separated tokens, '}';
* tokens are trimmed and must be a decimal number (optional sign, fraction, exponent), NULL
  (a null element), NaN, Infinity or -Infinity (case ignored); ``{}`` is an empty array;
* anything else is rejected with a reason: non-ASCII characters (Unicode minus, no-break space),
  a malformed layout, an id out of range, or a bad or empty token.

A file delivered more than once is read once: only the delivery with the earliest received_at
counts, and of a line repeated within it the one with the lowest line_id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.sources.tables import SMALL_ROWS, committed_children, new_attempt

# Regular expressions of the line format.
LINE_PATTERN = r"^(-?[0-9]+)[ \t]*\|[ \t]*\{(.*)\}\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WORD_PATTERN = r"(?i)^(null|nan|-?infinity)\z"
BLANKS = r"^[ \t]+|[ \t]+\z"

LINES_PER_MAP = 1 << 15  # bits of one of Spark's bit maps

REJECT_REASONS = ("non_ascii", "bad_layout", "bad_id", "bad_token")

POINT_SCHEMA = "file_name string, line_no int, pid bigint, points array<double>"


def _token_value(t: Column) -> Column:
    u = F.upper(t)
    return (
        F.when(u == "NULL", F.lit(None).cast("double"))
        .when(u == "NAN", F.lit(float("nan")))
        .when(u == "INFINITY", F.lit(float("inf")))
        .when(u == "-INFINITY", F.lit(float("-inf")))
        .otherwise(t.cast("double"))
    )


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``pid``, ``points`` and ``reason`` to every line; ``skip`` marks blank and end-mark lines.

    ``reason`` is NULL for a good line.
    """
    text = F.regexp_replace(F.col(line), BLANKS, "")
    inner = F.regexp_extract(text, LINE_PATTERN, 2)
    tokens = F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(inner, ","), lambda t: F.regexp_replace(t, BLANKS, ""))
    )
    token_ok = F.forall(tokens, lambda t: t.rlike(NUMBER_PATTERN) | t.rlike(WORD_PATTERN))
    pid = F.regexp_extract(text, LINE_PATTERN, 1).try_cast("bigint")
    reason = (
        F.when(text.rlike("[^\\x00-\\x7F]"), "non_ascii")
        .when(~text.rlike(LINE_PATTERN), "bad_layout")
        .when(pid.isNull(), "bad_id")
        .when(~token_ok, "bad_token")
    )
    return (
        lines.withColumn("_text", text)
        .withColumn("skip", (F.col("_text") == "") | (F.col("_text") == "\\."))
        .withColumn("reason", F.when(~F.col("skip"), reason))
        .withColumn("pid", F.when(F.col("reason").isNull() & ~F.col("skip"), pid))
        .withColumn("points", F.when(F.col("pid").isNotNull(), F.transform(tokens, _token_value)))
        .drop("_text")
    )


def _unclean_files(lines: DataFrame) -> DataFrame:
    """Files that came more than once or repeat line numbers: their first delivery, and whether that one repeats any.

    Line numbers are counted as bits, so only a bit map per ``LINES_PER_MAP`` lines of a delivery is shuffled.
    """
    number = F.col("line_no").cast("long")
    part = F.floor(number / LINES_PER_MAP)
    maps = lines.groupBy("file_name", "received_at", part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.bitmap_count(F.bitmap_construct_agg(F.pmod(number, F.lit(LINES_PER_MAP)))), F.lit(0)).alias("_different"))
    deliveries = maps.groupBy("file_name", "received_at").agg((F.sum("_n") > F.sum("_different")).alias("_repeats"))
    files = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_deliveries"), F.min(F.struct(F.col("received_at").isNull().alias("late"), "received_at", "_repeats")).alias("_at"))
    return files.where((F.col("_deliveries") > 1) | F.col("_at._repeats")).select(
        F.col("file_name").alias("_file"), F.col("_at.received_at").alias("_first"), F.col("_at._repeats").alias("_repeats"))


def first_delivery(lines: DataFrame) -> DataFrame:
    """Keep only each file's earliest delivery, and of a line repeated within it the lowest line_id.

    Lines that only a later delivery of the file has are left out, whether or not both are in ``lines``.
    One pass finds the files concerned. The lines of all others stay where they are; only those of files
    that repeat line numbers are shuffled.
    """
    unclean = _unclean_files(lines)
    files, repeats = unclean.agg(F.count(F.lit(1)), F.bool_or("_repeats")).first()
    if not files:
        return lines
    marked = lines.join(F.broadcast(unclean) if files <= SMALL_ROWS else unclean, F.col("file_name").eqNullSafe(F.col("_file")), "left")
    marked = marked.where(F.col("_repeats").isNull() | F.col("received_at").eqNullSafe(F.col("_first")))
    kept = marked.where(~F.coalesce("_repeats", F.lit(False))).select(*lines.columns)
    if not repeats:
        return kept
    best = F.min_by(F.struct(*[F.col(c) for c in lines.columns]), F.col("line_id"))
    repeated = marked.where("_repeats").groupBy("file_name", "line_no").agg(best.alias("_r")).select("_r.*")
    return kept.unionByName(repeated)


def good_points(parsed: DataFrame) -> DataFrame:
    """Good lines of ``parse_lines`` output as (file_name, line_no, pid, points)."""
    return parsed.where(~F.col("skip") & F.col("reason").isNull()).select(
        "file_name", F.col("line_no").cast("int"), "pid", "points")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines of ``parse_lines`` output with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", F.col("line_no").cast("int"), "line", "reason")


def read_points(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines as (file_name, line_no, pid, points), and rejected lines with a reason."""
    parsed = parse_lines(first_delivery(lines))
    return good_points(parsed), rejected_lines(parsed)


class PointFileLoader:
    """Loads delivered lines into a point table exactly once and survives restarts.

    Every load writes ``points/``, ``quarantine/`` and, last, ``files/`` (the files it took in)
    under ``root``, each in a folder ``load-<id>.<attempt>`` that is written once and never
    replaced. A load counts once its ``files`` folder is complete; readers take one committed
    attempt per load id. A load's id is derived from the lines it takes in (or given, such as a
    stream's batch id), so a load replayed after a crash either finds itself committed and stops,
    or writes a fresh attempt; later deliveries of files already loaded are skipped, however
    late they come. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self) -> dict[str, str]:
        return committed_children(self.spark, f"{self.root}/files", prefix="load-")

    def committed_loads(self) -> list[str]:
        """Ids of the loads that completed."""
        return sorted(self._committed())

    def _read(self, part: str, schema: str, exclude: str | None = None) -> DataFrame:
        folders = [name for load_id, name in sorted(self._committed().items()) if load_id != exclude]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{part}/{name}" for name in folders])

    def loaded_files(self, exclude: str | None = None) -> DataFrame:
        """Files taken in by committed loads, other than ``exclude`` (a load being replayed)."""
        return self._read("files", "file_name string, received_at timestamp_ntz", exclude)

    def points(self, exclude: str | None = None) -> DataFrame:
        """The point table: pid, points, file_name, line_no, received_at of the first delivery."""
        return self._read("points", "pid bigint, points array<double>, file_name string, line_no int, "
                                    "received_at timestamp_ntz", exclude)

    def quarantine(self, exclude: str | None = None) -> DataFrame:
        """Rejected lines with their reason."""
        return self._read("quarantine", "file_name string, line_no int, line string, reason string, "
                                        "received_at timestamp_ntz", exclude)

    def load(self, lines: DataFrame, load_id: str | None = None) -> str | None:
        """Take in every line of files not loaded before; returns the load id, or None if nothing new."""
        if load_id is not None and load_id in self._committed():
            return load_id
        firsts = first_delivery(lines)
        known = self.loaded_files(exclude=load_id).groupBy("file_name").agg(F.min("received_at").alias("_first"))
        # Lines of a file's first delivery are taken even when they arrive over several loads;
        # lines of any later delivery of a file already loaded are dropped.
        joined = firsts.join(known, "file_name", "left")
        fresh = joined.where(F.col("_first").isNull()).drop("_first")
        more = joined.where(F.col("received_at") == F.col("_first")).drop("_first")
        # A continuing delivery may repeat lines already taken in: drop those by line key, checking
        # only the files concerned.
        taken = (self.points(exclude=load_id).select("file_name", "line_no")
                 .unionByName(self.quarantine(exclude=load_id).select("file_name", "line_no"))
                 .join(more.select("file_name").distinct(), "file_name", "left_semi"))
        new = fresh.unionByName(more.join(taken, ["file_name", "line_no"], "left_anti")).persist()
        try:
            files = new.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
            # Order-free digest of the lines taken in, summed across tasks: nothing is collected.
            digest = new.agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.xxhash64("file_name", "line_no", "received_at").cast("decimal(38,0)")).alias("h")
                             ).first()
            if not digest["n"]:
                return None
            if load_id is None:
                load_id = hashlib.sha256(f"{digest['n']}:{digest['h']}".encode()).hexdigest()[:16]
                if load_id in self._committed():
                    return load_id
            folder = f"load-{load_id}.{new_attempt()}"
            parsed = parse_lines(new)
            parsed.where(~F.col("skip") & F.col("reason").isNull()).select(
                "pid", "points", "file_name", F.col("line_no").cast("int"), F.col("received_at").cast("timestamp_ntz")
            ).write.mode("errorifexists").parquet(f"{self.root}/points/{folder}")
            parsed.where(F.col("reason").isNotNull()).select(
                "file_name", F.col("line_no").cast("int"), "line", "reason", F.col("received_at").cast("timestamp_ntz")
            ).write.mode("errorifexists").parquet(f"{self.root}/quarantine/{folder}")
            files.select("file_name", F.col("received_at").cast("timestamp_ntz")).write.mode("errorifexists").parquet(
                f"{self.root}/files/{folder}")
            return load_id
        finally:
            new.unpersist()


def load_point_files(lines: DataFrame, root: str, batch_by: str | None = "received_at",
                     batches: int = 1) -> PointFileLoader:
    """Load a table of delivered lines into the point table under ``root``, in arrival order.

    With ``batches`` > 1 the deliveries are taken in that many arrival-ordered slices (as they
    would arrive), each an idempotent load; the result is the same either way.
    """
    loader = PointFileLoader(lines.sparkSession, root)
    if batches <= 1 or batch_by is None:
        loader.load(lines)
        return loader
    order = F.unix_micros(F.col(batch_by).cast("timestamp"))
    bounds = lines.select(F.percentile_approx(order, [i / batches for i in range(1, batches)]).alias("q")).first()["q"]
    # Slices compare the column itself with typed literals, so the bounds reach the parquet scan
    # and row groups outside a slice are skipped.
    edges = [F.timestamp_micros(F.lit(int(b))).cast(lines.schema[batch_by].dataType) for b in sorted(set(bounds))]
    lo = None
    for hi in edges + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(batch_by) > lo)
        if hi is not None:
            cond = cond & (F.col(batch_by) <= hi)
        loader.load(lines.where(cond))
        lo = hi
    return loader
