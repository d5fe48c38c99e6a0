"""Helpers that several text operators share."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.session import new_run_dir

#: ASCII white space, which separates words.
SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

#: Rows of a few numbers, about 60 bytes each in memory, up to which a side of a join is sent to every executor.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def word_array(text: Column) -> Column:
    """Words of a text: maximal runs without ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def per_process(name: str, make: Callable[[], Any]) -> Any:
    """A value that each Python worker process makes once and keeps between its tasks."""
    kept = sys.__dict__.setdefault("_tiedmix_per_process", {})
    if name not in kept:
        kept[name] = make()
    return kept[name]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back, so a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """The rows, marked for broadcast if they are few; otherwise Spark shuffles both sides of a join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into record batches bounded in rows and, roughly, in bytes."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) >= size or weight >= max_bytes:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
