"""Small document tables that the tests build: invented words with copies, repeated lines and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def documents(seed: int = 1, size: int = 60) -> list[tuple[int | None, str | None]]:
    draw = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "déjà", "νέος", "the", "of", "Delta.", "x", "omega"]
    shared = [" ".join(draw.choice(words) for _ in range(24)) for _ in range(4)]
    out: list[tuple[int | None, str | None]] = []
    for doc in range(size):
        lines = [" ".join(draw.choice(words) + str(draw.randrange(90)) for _ in range(draw.randrange(1, 40))) for _ in range(draw.randrange(1, 5))]
        if draw.random() < 0.4:
            lines.insert(draw.randrange(len(lines) + 1), f" {draw.choice(shared)}\t")
        text = "\n".join(lines)
        if out and draw.random() < 0.3:
            earlier = draw.choice(out)[1] or ""
            text = earlier if draw.random() < 0.4 else f"{earlier} tail"
        out.append((doc, text))
    out += [(size, None), (size + 1, ""), (size + 2, " \n\t"), (size + 3, "one two"), (size + 4, "z" * 3000)]
    return out


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")
