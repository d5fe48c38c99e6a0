"""Score texts by a log-bilinear language model with word classes.

Words are counted over all training texts. Each of the most frequent words is a class of its own, all
others share one. The model predicts a word's class from the two classes before it: their vectors, scaled
per position, add up to a prediction that is compared with every class's vector. Tasks train on their own
texts by noise-contrastive estimation and their parameters are averaged, in rounds over disjoint parts of
the texts. Batched matrix products then give the exact normaliser of each pair of classes, so probabilities sum
to one. Inside the shared class a word has its smoothed relative frequency.

Words are separated by ASCII white space, A-Z in lower case; an end follows the last word. Null and empty
texts are just an end. Texts whose id has a CRC divisible by ten are held out of training, those without an id too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.llm.common import batches, stored, table

CLASSES = 512
WIDTH = 16
ROUNDS = 2
NOISE = 64
BATCH = 4096
RATE = 0.1
FIRST_SQUARES = 1e-6  # keeps the first steps short
#: Most frequent words whose counts every task holds; counts of the others are joined.
HELD_WORDS = 1 << 17
SMOOTHING = 0.1
END = b""

_COUNTS = pa.schema([("word", pa.binary()), ("n", pa.int64())])
_SCORED = pa.schema([
    ("row", pa.int64()), ("doc", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("n_shared", pa.int64()), ("base", pa.float64()), ("shared", pa.float64()), ("classes", pa.float64()), ("rare", pa.list_(pa.binary())),
])


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        counts: Counter[bytes] = Counter()
        for batch in parts:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                counts.update(_tokens(text))
            if len(counts) > 500_000:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    yield from batches(rows(), _COUNTS, size=20_000)


def _contexts(line: np.ndarray) -> np.ndarray:
    """The two classes before each token; before a text stands the class of its end."""
    padded = np.concatenate([[0, 0], line])
    return np.stack([padded[:-2], padded[1:-1]])


class Model:
    """Vectors that predict (``context``, scaled by ``scale`` per position) and are predicted (``target``, ``bias``)."""

    def __init__(self, context: np.ndarray, target: np.ndarray, bias: np.ndarray, scale: np.ndarray) -> None:
        self.parts = [context, target, bias, scale]

    @classmethod
    def start(cls, counts: np.ndarray) -> Model:
        draw = np.random.default_rng(7)
        vectors = [draw.normal(0, 0.1, (len(counts), WIDTH)).astype(np.float32) for _ in range(2)]
        share = np.log(np.maximum(counts, 0.5) / counts.sum()).astype(np.float32)
        return cls(*vectors, share, np.full((2, WIDTH), 0.7, np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    @classmethod
    def from_flat(cls, values: np.ndarray, classes: int) -> Model:
        ends = np.cumsum([classes * WIDTH, classes * WIDTH, classes])
        context, target, bias, scale = np.split(values.astype(np.float32), ends)
        return cls(context.reshape(-1, WIDTH), target.reshape(-1, WIDTH), bias, scale.reshape(2, WIDTH))

    def log_normalisers(self) -> np.ndarray:
        """Log of the normaliser for every pair of preceding classes."""
        context, target, bias, scale = self.parts
        out = np.empty((len(bias), len(bias)), np.float32)
        for first in range(len(bias)):
            scores = (context[first] * scale[0] + context * scale[1]) @ target.T + bias
            top = scores.max(axis=1, keepdims=True)
            out[first] = np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]
        return out

    def train(self, before: np.ndarray, word: np.ndarray, noise_share: np.ndarray, draw: np.random.Generator, squares: list[np.ndarray]) -> None:
        """One step of noise-contrastive estimation with noise shared by the batch."""
        context, target, bias, scale = self.parts
        noise = draw.choice(len(bias), NOISE, p=noise_share)
        log_noise = np.log(NOISE * noise_share).astype(np.float32)
        vectors = context[before]  # position, token, width
        predicted = np.einsum("ptw,pw->tw", vectors, scale)
        real = 1 / (1 + np.exp((predicted * target[word]).sum(axis=1) + bias[word] - log_noise[word]))
        false = -1 / (1 + np.exp(log_noise[noise] - predicted @ target[noise].T - bias[noise]))

        towards = real[:, None] * target[word] + false @ target[noise]
        rows = np.concatenate([word, noise])
        gradients = [
            _sum_rows(before.ravel(), (towards * scale[:, None]).reshape(-1, WIDTH), len(bias)),
            _sum_rows(rows, np.concatenate([real[:, None] * predicted, false.T @ predicted]), len(bias)),
            np.bincount(rows, np.concatenate([real, false.sum(axis=0)]), len(bias)),
            np.einsum("ptw,tw->pw", vectors, towards),
        ]
        for part, gradient, square in zip(self.parts, gradients, squares, strict=True):
            gradient = gradient / len(word)
            square += gradient**2
            part += (RATE * gradient / np.sqrt(square)).astype(np.float32)


def _sum_rows(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that belong to each place."""
    order = np.argsort(at, kind="stable")
    places, starts = np.unique(at[order], return_index=True)
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[places] = np.add.reduceat(rows[order], starts, axis=0)
    return out


def _train(shared):
    def train(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of, counts, values = shared.value
        model, noise_share, draw = Model.from_flat(values, len(counts)), counts / counts.sum(), np.random.default_rng(3)
        squares, waiting, trained = [np.full(p.shape, FIRST_SQUARES) for p in model.parts], [], 0
        rare = len(counts) - 1

        def step() -> int:
            before, word = (np.concatenate(x, axis=-1) for x in zip(*waiting, strict=True))
            for at in range(0, len(word), BATCH):
                model.train(before[:, at : at + BATCH], word[at : at + BATCH], noise_share, draw, squares)
            waiting.clear()
            return len(word)

        for batch in parts:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                line = np.array([class_of.get(w, rare) for w in _tokens(text)])
                waiting.append((_contexts(line), line))
                if len(waiting) >= 256:
                    trained += step()
        if waiting:
            trained += step()
        if trained:
            flat = model.flat().astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * trained), pa.array(np.full(len(flat), trained))], names=["place", "value", "weight"])

    return train


def _score(shared):
    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, (context, target, bias, scale), normaliser = shared.value
        rare_class = len(bias) - 1

        def rows() -> Iterator[tuple]:
            for batch in parts:
                columns = (batch.column(c).to_pylist() for c in ("row", "doc", "held_out"))
                for row, doc, held_out, text in zip(*columns, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                    words = _tokens(text)
                    found = [held.get(w) for w in words]
                    rare = [w for w, f in zip(words, found, strict=True) if f is None]
                    line = np.array([rare_class if f is None else f[0] for f in found])
                    logs = np.array([0.0 if f is None else f[1] for f in found])
                    before = _contexts(line)
                    total = 0.0
                    for at in range(0, len(line), BATCH):
                        one, two, word = before[0, at : at + BATCH], before[1, at : at + BATCH], line[at : at + BATCH]
                        scores = ((context[one] * scale[0] + context[two] * scale[1]) * target[word]).sum(axis=1) + bias[word]
                        total += float((scores - normaliser[one, two]).sum(dtype=np.float64)) / math.log(10)
                    shared_class = line == rare_class
                    yield row, doc, held_out, len(words), len(words) - len(rare), int(shared_class.sum()), logs.sum(), logs[shared_class].sum(), total, rare

        yield from batches(rows(), _SCORED, size=500)

    return score


def log_probabilities(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, whether held out, token counts, and log10 probability by word frequency and by the model."""
    spark = df.sparkSession
    crc = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary"))
    texts = df.select(F.col(id_col).cast("long").alias("doc"), (crc % 10 == 0).alias("held_out"), crc.alias("crc"), F.col(text_col).alias("text"))
    training = texts.filter(~F.col("held_out"))
    counts = training.select("text").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    n_train, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()]

    own = [(w, n) for w, n in top if w != END][: CLASSES - 2]
    ends = next((n for w, n in top if w == END), 0)
    class_of = {END: 0} | {w: i for i, (w, _) in enumerate(own, 1)}
    rest = n_train - ends - sum(n for _, n in own)
    class_counts = np.array([ends, *(n for _, n in own), rest], np.float64) + SMOOTHING
    values = Model.start(class_counts).flat()
    for part in range(ROUNDS):
        shared = spark.sparkContext.broadcast((class_of, class_counts, values))
        trained = training.filter(F.floor(F.col("crc") / 10) % ROUNDS == part).select("text").mapInArrow(_train(shared), "place long, value double, weight long")
        means = trained.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("mean")).collect()
        if means:
            values = np.zeros(len(values))
            values[[m.place for m in means]] = [m["mean"] for m in means]

    rare_class = len(class_counts) - 1
    held = {w: (class_of.get(w, rare_class), math.log10(n + SMOOTHING)) for w, n in top}
    model = Model.from_flat(values, len(class_counts))
    shared = spark.sparkContext.broadcast((held, model.parts, model.log_normalisers()))
    schema = "row long, doc long, held_out boolean, n_tokens long, n_known long, n_shared long, base double, shared double, classes double, rare array<binary>"
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc", "held_out", "text")
    scored = stored(rows.mapInArrow(_score(shared), schema), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs")
    )
    whole = math.log10(n_train + SMOOTHING * (n_words + 1))
    shared_words = n_words - len(own) - (ends > 0)
    inside = math.log10(rest + SMOOTHING * (shared_words + 1))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * whole).alias("base_score"), (F.col("classes") + F.col("shared") + logs - F.col("n_shared") * inside).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document by word frequency and by the language model."""
    return log_probabilities(table(spark, sf_dir, "documents")).withColumnRenamed("doc", "doc_id")
