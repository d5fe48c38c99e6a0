"""BPE token ids of whole texts, and back, with a tokenizer file of the tokenizers library.

Texts of ordinary length are encoded word by word, each distinct word once per worker while it is in the
cache. A longer text is cut into pieces that Spark encodes in parallel, wherever the cuts fall, even in
the middle of a word that goes on for pages. Neighbouring pieces are then joined as a tree: a window of
text around the cut is encoded anew and widened until its tokens agree with both pieces, token by token
and place by place, left and right of the cut. From there on the pieces hold what encoding the whole text gives.

The tokenizer must treat words between white space one by one, and put a space between them when it decodes. Null and empty texts have no tokens. Every input row
gives one result row, repeated rows included.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tiedmix.llm.common import per_process, table

#: Code points of a piece; longer texts are cut.
PIECE = 1 << 16
CACHED_WORDS = 100_000

_ENCODED = ["row", "ids", "decoded"]


class Piece(NamedTuple):
    """A stretch of text and its tokens, with the code points that each token covers."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def tokens(self, first: int = 0, last: int | None = None, shift: int = 0) -> Piece:
        """Some of the tokens, at places moved by ``shift``."""
        return Piece("", self.ids[first:last], self.starts[first:last] + shift, self.ends[first:last] + shift)


def _load(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    both, a, b = (tokenizer.encode(text, add_special_tokens=False).ids for text in ("a \n b", "a", "b"))
    if both != a + b or tokenizer.decode(both) != f"{tokenizer.decode(a)} {tokenizer.decode(b)}":
        raise ValueError("the tokenizer doesn't treat words one by one")
    return tokenizer


def encode_piece(tokenizer, text: str) -> Piece:
    found = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(found.offsets, np.int64).reshape(-1, 2)
    return Piece(text, np.array(found.ids, np.uint32), spans[:, 0], spans[:, 1])


def _agreement(window: Piece, side: Piece, last: bool) -> tuple[int, int] | None:
    """Where both lists go on after two neighbouring tokens of equal id and place: the first such point, or the last."""
    places = {key: i for i, key in enumerate(zip(*(x.tolist() for x in side[1:]), strict=True))}
    at = [places.get(key) for key in zip(*(x.tolist() for x in window[1:]), strict=True)]
    points = [i for i in range(1, len(at)) if at[i] and at[i - 1] == at[i] - 1]
    if not points:
        return None
    i = points[-1] if last else points[0]
    return i, at[i]


def join_pieces(tokenizer, left: Piece, right: Piece, width: int = 64) -> Piece:
    """The tokens of ``left.text + right.text``."""
    cut, text = len(left.text), left.text + right.text
    while True:
        # Tokens of both sides that the window covers; at the text's own ends it needs no agreement.
        i = int(np.searchsorted(left.starts, cut - width)) if width < cut else 0
        j = int(np.searchsorted(right.ends, width, "right")) if width < len(right.text) else len(right.ids)
        begin = int(left.starts[i]) if 0 < i < len(left.ids) else 0
        end = cut + int(right.ends[j - 1]) if 0 < j < len(right.ids) else len(text)
        window = encode_piece(tokenizer, text[begin:end]).tokens(shift=begin)
        before = _agreement(window, left.tokens(i), last=False) if begin else (0, -i)
        after = _agreement(window, right.tokens(0, j, cut), last=True) if end < len(text) else (len(window.ids), len(right.ids))
        if before and after and before[0] <= after[0]:
            parts = left.tokens(0, i + before[1]), window.tokens(before[0], after[0]), right.tokens(after[1], None, cut)
            return Piece(text, *(np.concatenate(columns) for columns in zip(*(p[1:] for p in parts), strict=True)))
        width *= 2


def join_tree(tokenizer, pieces: list[Piece]) -> Piece:
    while len(pieces) > 1:
        pieces = [join_pieces(tokenizer, *pieces[i : i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
    return pieces[0]


def _encode_words(tokenizer, texts: list[bytes], cache: dict[bytes, tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
    """Ids and decoded text of each text, from those of its words."""
    lines = [text.split() for text in texts]
    missing = list({w for line in lines for w in line if w not in cache})
    for at in range(0, len(missing), 10_000):
        part = missing[at : at + 10_000]
        ids = [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)]
        decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
        cache.update((w, (np.array(i, "<u4").tobytes(), d)) for w, i, d in zip(part, ids, decoded, strict=True))
    for line in lines:
        found = [cache[w] for w in line]
        yield b"".join([i for i, _ in found]), " ".join([d for i, d in found if i])
    if len(cache) > CACHED_WORDS:
        cache.clear()


def _encode(vocabulary):
    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = per_process(f"bpe {hash(vocabulary.value)}", lambda: (_load(vocabulary.value), {}))
        for batch in parts:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, decoded = zip(*_encode_words(tokenizer, part.column("text").cast(pa.binary()).to_pylist(), cache), strict=True)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=_ENCODED)

    return encode


def _encode_pieces(vocabulary):
    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = per_process(f"bpe {hash(vocabulary.value)}", lambda: (_load(vocabulary.value), {}))
        for batch in parts:
            found = [encode_piece(tokenizer, t) for t in batch.column("piece").to_pylist()]
            columns = [pa.array([getattr(f, c).tobytes() for f in found], pa.binary()) for c in ("ids", "starts", "ends")]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["key", "row", "no", "piece", "ids", "starts", "ends"])

    return encode


def _join(vocabulary):
    def join(group: pa.Table) -> pa.Table:
        tokenizer, _ = per_process(f"bpe {hash(vocabulary.value)}", lambda: (_load(vocabulary.value), {}))
        rows = sorted(group.drop_columns(["row"]).to_pylist(), key=lambda r: r["no"])
        pieces = [Piece(r["piece"], np.frombuffer(r["ids"], np.uint32), np.frombuffer(r["starts"], np.int64), np.frombuffer(r["ends"], np.int64)) for r in rows]
        ids = join_tree(tokenizer, pieces).ids
        decoded = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        columns = [group.column("row").slice(0, 1), pa.array([ids.astype("<u4").tobytes()], pa.binary()), pa.array([decoded], pa.string())]
        return pa.Table.from_arrays(columns, names=_ENCODED)

    return join


def encode_texts(df: DataFrame, tokenizer_file: str, text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """Every input row with ``ids``, little-endian unsigned 32-bit token ids, and ``decoded``, the text they decode to.

    Input columns named ``ids`` or ``decoded`` are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())
    carried = [c for c in df.columns if c not in (text_col, "ids", "decoded")]
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carried)], F.lit(None).cast("int").alias("none"))
    texts = df.select(row.alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = StructType([texts.schema["row"], StructField("ids", BinaryType()), StructField("decoded", StringType())])
    with_piece = StructType([StructField("key", LongType()), texts.schema["row"], StructField("no", IntegerType()), StructField("piece", StringType()),
                             *(StructField(c, BinaryType()) for c in ("ids", "starts", "ends"))])
    short = texts.filter(F.length("text") <= piece).mapInArrow(_encode(vocabulary), out)
    cuts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece).cast("int"))
    pieces = (
        texts.filter(F.length("text") > piece)
        .withColumn("key", F.monotonically_increasing_id())
        .select("key", "row", "text", F.posexplode(cuts).alias("no", "_"))
        .select("key", "row", "no", F.substring("text", F.col("no") * piece + 1, F.lit(piece)).alias("piece"))
    )
    pieces = pieces.repartition("key", "no").mapInArrow(_encode_pieces(vocabulary), with_piece)
    whole = short.unionByName(pieces.groupBy("key").applyInArrow(_join(vocabulary), out))
    return whole.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carried)], "ids", "decoded")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_file)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
