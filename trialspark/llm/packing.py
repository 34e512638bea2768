"""Packing documents into training sequences along a space-filling curve."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.tables import map_batches, running_starts, saved, texts
from trialspark.llm.vocabulary import StretchValues

#: Token ids fall into so many buckets, whose counts are projected to so many axes of so many bits.
BUCKETS, AXES, BITS = 1024, 4, 15

_projection = np.random.default_rng(11).standard_normal((BUCKETS, AXES))


class TokenIds(StretchValues):
    """Token ids, as packed numbers, of every space-free stretch of text."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file, b"")
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 65536 else "<u4")
        self._tokenize = self.library.model.tokenize

    def of_word(self, word: str) -> bytes:
        return np.array([t.id for t in self._tokenize(word)], self.kind).tobytes()

    def of_special(self, token_id: int) -> bytes:
        return np.array([token_id], self.kind).tobytes()


_ids: dict[str, TokenIds] = {}


def curve_place(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Each row's distance along a Hilbert curve through a grid of ``2 ** bits`` cells an axis.

    Gray-code steps from the highest bit down turn the axes so that neighbouring places are neighbouring
    cells; the axes' bits are then interleaved.
    """
    x = points.astype(np.int64).T.copy()
    for high in range(bits - 1, 0, -1):
        low = (1 << high) - 1
        for axis in range(len(x)):
            is_set = (x[axis] >> high) & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for high in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> high) & 1 == 1, (1 << high) - 1, 0)
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ turn:
            place = place << 1 | (axis >> bit) & 1
    return place


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Cut documents with ``doc_id`` and ``text`` into pieces that fill sequences of ``size`` tokens.

    Token ids come from the ``tokenizers`` vocabulary at ``tokenizer_file``, without special tokens around
    them; ``end_id`` follows each document.  Counts of hashed ids, projected to four axes, place a document
    on a Hilbert curve.  Documents are joined end to end in this order, so a sequence holds similar texts and
    only the last one has room left.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids`` (binary,
    little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.  A null text is empty and holds
    only ``end_id``.  Rows that repeat in id and text are packed each.  Extra columns are ignored.
    """
    def tokenize(batch: pa.RecordBatch) -> dict:
        if tokenizer_file not in _ids:
            _ids[tokenizer_file] = TokenIds(tokenizer_file)
        words = _ids[tokenizer_file]
        end = np.array([end_id], words.kind).tobytes()
        ids = [b"".join(words.of_text(t)) + end for t in texts(batch)]
        counts = np.stack([np.bincount(np.frombuffer(i, words.kind) % BUCKETS, minlength=BUCKETS) for i in ids])
        weights = np.log1p(counts)
        points = weights @ _projection / np.linalg.norm(weights, axis=1, keepdims=True)
        return {"doc_id": batch.column("doc_id"), "ids": ids,
                "tokens": [len(i) // words.kind.itemsize for i in ids], "width": [words.kind.itemsize] * len(ids),
                **{f"x{a}": points[:, a] for a in range(AXES)}}

    axes = [f"x{a}" for a in range(AXES)]
    tokens = map_batches(docs.select(F.col("doc_id").cast("long"), "text"),
                         "doc_id long, ids binary, tokens long, width int, "
                         + ", ".join(f"{a} double" for a in axes), tokenize)
    tokens = saved(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens")
    spread = tokens.agg(*[f(a).alias(f"{f.__name__}_{a}") for a in axes for f in (F.avg, F.stddev_pop)]).first()
    middle = np.array([spread[f"avg_{a}"] or 0.0 for a in axes])
    width = np.array([spread[f"stddev_pop_{a}"] or 1.0 for a in axes])

    def order(batch: pa.RecordBatch) -> dict:
        x = (np.stack([batch.column(a).to_numpy() for a in axes], axis=1) - middle) / width
        cells = ((1 << BITS) - 1) / (1 + np.exp(-1.7 * x))
        return {"row": batch.column("row"), "tokens": batch.column("tokens"), "place": curve_place(cells)}

    placed = map_batches(tokens.select("row", "tokens", *axes), "row long, tokens long, place long", order)
    starts = running_starts(placed, ["place", "row"], "tokens").select(F.col("row").alias("_row"), "first")

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {n: [] for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        for doc, packed, n, width, first in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "ids", "tokens", "width", "first")]):
            ids = np.frombuffer(packed, f"<u{width}").astype("<u4").tobytes()
            at = 0
            while at < n:
                sequence, offset = divmod(first + at, size)
                length = min(size - offset, n - at)
                for name, value in zip(out, (doc, at, length, ids[4 * at:4 * (at + length)], n, sequence, offset)):
                    out[name].append(value)
                at += length
        return out

    return map_batches(tokens.join(starts, F.col("row") == F.col("_row"))
                       .select("doc_id", "ids", "tokens", "width", "first"),
                       "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long", cut)
