"""Removing passages that repeat anywhere in the corpus, found by difference-cover anchors."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.tables import map_batches, row_key, saved, texts

#: Any two residues modulo PERIOD can be shifted by one amount below PERIOD so that both lie in COVER.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
#: A worker keeps the hashes of so many words, the first it meets.
REMEMBERED = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        found = xxh64_intdigest(word, 1)
        if len(word) <= 64 and len(self) < REMEMBERED:
            self[word] = found
        return found


_hashes = WordHashes()


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and of its inverse, modulo 2 ** 64."""
    global _powers
    if len(_powers[0]) < n:
        bases = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(2 * n, b, np.uint64)]) for b in bases)
    return _powers[0][:n], _powers[1][:n]


def window_hashes(words: list[bytes], widths: tuple[int, ...]) -> list[np.ndarray]:
    """For each width, the hash of every window of so many consecutive words."""
    n = len(words)
    up, down = _powers_up_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.fromiter(map(_hashes.__getitem__, words), np.uint64, n) * up[:n], out=sums[1:])
    out = []
    for width in widths:
        found = (sums[width:] - sums[:-width]) * down[: max(n + 1 - width, 0)] if n >= width else sums[:0]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(_BASE)
        out.append((found ^ (found >> np.uint64(29))).view(np.int64))
    return out


def _to_compare(hashes: list[np.ndarray], keys: list[int]) -> dict:
    """Rows for :func:`_found_again` from the hashes of a batch's documents.

    A hash that the batch holds once has one row, with salt 0.  One that it holds more often has two such
    rows, and its other places get salts of their own: they are repeats already and may go anywhere.
    """
    all_ = np.concatenate(hashes) if hashes else np.zeros(0, np.int64)
    key = np.repeat(np.array(keys, np.int64), [len(h) for h in hashes])
    _, first, times = np.unique(all_, return_index=True, return_counts=True)
    salt = np.arange(1, len(all_) + 1)
    salt[first] = 0
    again = first[times > 1]
    return {"hash": np.r_[all_, all_[again]], "salt": np.r_[salt, np.zeros(len(again), np.int64)],
            "key": np.r_[key, key[again]]}


def _found_again(rows: DataFrame) -> DataFrame:
    """``_key`` and ``again``: the document's hashes that occur more than once in the corpus."""
    times = F.count("*").over(Window.partitionBy("hash", "salt"))
    return (rows.withColumn("times", times).where("salt > 0 or times > 1")
            .groupBy(F.col("key").alias("_key")).agg(F.collect_set("hash").alias("again")))


def _marked(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` places before to ``after`` after any of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.maximum(starts - before, 0), 1)
    np.add.at(steps, np.minimum(starts + after + 1, size), -1)
    return steps.cumsum()[:size] > 0


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; words are separated by ASCII white space.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and ``kept``: that text for
    documents that lost words, null for the others.

    Anchors of ``window`` - 20 words are hashed only at places whose residue modulo 21 lies in a difference
    cover.  Two equal windows always hold an equal anchor at the same distance from their starts, so only windows
    around a repeated anchor are extended: hashed in full and looked up.  Hashes of a
    batch are combined before they are sent, so a passage that every document holds does not
    gather in one task.  Equality is that of 64-bit hashes.

    Windows are judged on the input.  A null text has no words.  Rows that repeat in id and text repeat each other's
    passages and are treated alike.  Extra columns are ignored.
    """
    width = window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)
    docs = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))

    def anchors_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found, = window_hashes(words, (width,))
        places = np.flatnonzero(np.resize(in_cover, len(found))) if len(words) >= window else np.zeros(0, np.int64)
        return places, found[places]

    def anchor_rows(batch: pa.RecordBatch) -> dict:
        return _to_compare([anchors_of(t.encode().split())[1] for t in texts(batch)], batch.column("key").to_pylist())

    def candidates(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {n: [] for n in ("doc_id", "key", "open", "spans", "n_words", "sha")}
        for doc, key, text, again in zip(batch.column("doc_id").to_pylist(), batch.column("key").to_pylist(),
                                         texts(batch), batch.column("again")):
            words, spans = text.encode().split(), np.zeros(0, np.int64)
            if again.is_valid:
                places, found = anchors_of(words)
                places = places[np.isin(found, again.values.to_numpy())]
                marked = _marked(places, PERIOD - 1, 0, len(words) - window + 1)
                spans = np.flatnonzero(np.diff(np.r_[False, marked, False]))
            joined = b" ".join(words)
            out["open"].append(joined.decode() if len(spans) else None)
            for name, value in zip(("doc_id", "key", "spans", "n_words", "sha"),
                                   (doc, key, spans, len(words), None if len(spans) else sha256(joined).hexdigest())):
                out[name].append(value)
        return out

    def starts_and_hashes(text: str, spans: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        words = text.encode().split(b" ")
        starts = np.concatenate([np.arange(a, b) for a, b in spans.reshape(-1, 2)])
        return words, starts, window_hashes(words, (window,))[0][starts]

    def window_rows(batch: pa.RecordBatch) -> dict:
        found = [starts_and_hashes(t, s.values.to_numpy())[2]
                 for t, s in zip(batch.column("open").to_pylist(), batch.column("spans"))]
        return _to_compare(found, batch.column("key").to_pylist())

    def cut(batch: pa.RecordBatch) -> dict:
        removed, shas, kept = [], [], []
        for text, spans, again, sha in zip(batch.column("open").to_pylist(), batch.column("spans"),
                                           batch.column("again"), batch.column("sha").to_pylist()):
            lost = 0
            if text is not None:
                words, starts, found = starts_and_hashes(text, spans.values.to_numpy())
                if again.is_valid:
                    gone = _marked(starts[np.isin(found, again.values.to_numpy())], 0, window - 1, len(words))
                    lost = int(gone.sum())
                    text = b" ".join([words[i] for i in np.flatnonzero(~gone).tolist()]).decode()
                sha = sha256(text.encode()).hexdigest()
            removed.append(lost)
            shas.append(sha)
            kept.append(text if lost else None)
        return {n: batch.column(n) for n in ("doc_id", "n_words")} | {
            "n_removed": removed, "kept_sha256": shas, "kept": kept}

    anchors = _found_again(map_batches(docs.select("key", "text"), "hash long, salt long, key long", anchor_rows))
    kind = docs.schema["doc_id"].dataType.simpleString()
    opened = saved(map_batches(docs.join(anchors, F.col("key") == F.col("_key"), "left").drop("_key"),
                               f"doc_id {kind}, key long, open string, spans array<long>, n_words long, sha string",
                               candidates), "passages")
    windows = _found_again(map_batches(opened.where("open is not null").select("key", "open", "spans"),
                                       "hash long, salt long, key long", window_rows))
    return map_batches(opened.join(windows, F.col("key") == F.col("_key"), "left").drop("_key"),
                       f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept string", cut)
