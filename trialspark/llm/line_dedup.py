"""Near-duplicate lines: MinHash bands find them, exact Jaccard similarity confirms them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.tables import map_batches, row_key, saved, texts
from trialspark.llm.unions import components, link, map_runs, split_large

#: Characters in a shingle; bands, and minima in each.  At similarity 0.8 a pair shares a band with
#: probability 0.998.  A corpus a hundred times larger needs one more minimum to a band.
SHINGLE, BANDS, ROWS = 9, 12, 4
SPACES = " \t\n\v\f\r"
HAS_WORD = r"[^\x20\x09-\x0D]"
#: Characters whose shingles are hashed at once; their hashes fit a core's cache.
CHUNK = 60_000

_random = np.random.default_rng(7)
_TURNS = _random.integers(0, 2 ** 31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2 ** 32, BANDS * ROWS).astype(np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the shingles of all lines, and where each line's own start and end.

    Lines have at least ``SHINGLE`` characters; between two lines lie hashes of shingles that span both.
    """
    points = np.frombuffer("\n".join(lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = (lengths + 1).cumsum() - SHINGLE
    rolled = points
    for width in (1, 2, 4):                       # windows of 2, 4 and 8 characters
        rolled = rolled[:-width] * _MIX ** np.uint64(width) + rolled[width:]
    return rolled[:-1] * _MIX + points[SHINGLE - 1:], ends - lengths - 1 + SHINGLE, ends


def band_keys(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` keys of 48 bits for each line, all of at least ``SHINGLE`` characters."""
    rolled, starts, ends = shingle_hashes(lines)
    rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX
    shingles = np.append((rolled >> np.uint64(32)).astype(np.uint32), np.uint32(0))
    edges = np.stack([starts, ends], axis=1).ravel()
    turned = np.empty_like(shingles)
    keys = np.zeros((len(lines), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band + 1, dtype=np.uint64)
        for i in range(band * ROWS, band * ROWS + ROWS):
            np.multiply(shingles, _TURNS[i], out=turned)
            np.add(turned, _SHIFTS[i], out=turned)
            key = (key ^ np.minimum.reduceat(turned, edges)[::2]) * _MIX
            key ^= key >> np.uint64(32)
        keys[:, band] = key
    return (keys >> np.uint64(16)).view(np.int64)


def _banded(batch: pa.RecordBatch) -> dict:
    from xxhash import xxh64_intdigest

    lines = {line for t in texts(batch) for line in t.split("\n") if len(line) >= SHINGLE and line.strip(SPACES)}
    keys, chunk, size, ids = [], [], 0, []
    for line in lines:
        chunk.append(line)
        size += len(line)
        ids.append(xxh64_intdigest(line.encode(), 42))
        if size > CHUNK:
            keys.append(band_keys(chunk))
            chunk, size = [], 0
    if chunk:
        keys.append(band_keys(chunk))
    bands = np.concatenate(keys).ravel() if keys else np.zeros(0, np.int64)
    return {"band": bands, "line": np.repeat(np.array(ids, dtype=np.uint64).view(np.int64), BANDS)}


def similar_pairs(lines: list[str], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs whose shingle sets have a Jaccard similarity of ``least`` or more.

    Sets become rows of a matrix with a column per shingle that two lines share, so that matrix products
    count what all pairs have in common.  Shingles are told apart by a 64-bit hash.
    """
    hashes, starts, ends = shingle_hashes(lines)
    sets = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        own = np.sort(hashes[start:end])
        sets.append(own[np.append(True, own[1:] != own[:-1])])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    together, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = together.argsort(kind="stable")           # merges sorted runs
    together, rows = together[order], rows[order]
    again = together[1:] == together[:-1]
    shared = np.append(again, False) | np.append(False, again)
    rows = rows[shared]
    columns = np.append(True, ~again)[shared].cumsum() - 1
    width = int(columns[-1]) + 1 if len(columns) else 0
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, width, 2048):
        part = slice(*np.searchsorted(columns, (start, start + 2048)))
        holds = np.zeros((len(sets), min(2048, width - start)), np.float32)
        holds[rows[part], columns[part] - start] = 1
        common += holds @ holds.T
    return np.nonzero(np.triu((common > 0) & (common >= least * (sizes[:, None] + sizes - common)), 1))


def _similar(least: float):
    def compare(rows: pa.Table) -> dict:
        line, groups = rows.column("line").to_numpy(), rows.column("group").to_numpy()
        root = np.arange(len(line))
        edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]).tolist()
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                i, j = similar_pairs(rows.column("words").slice(a, b - a).to_pylist(), least)
                own = np.arange(b - a)
                link(own, i, j)
                root[a:b] = a + own
        linked = np.flatnonzero(root != np.arange(len(root)))
        return {"a": line[linked], "b": line[root[linked]]}

    return compare


def repeated_lines(docs: DataFrame, least: float = 0.8, most: int = 2048) -> DataFrame:
    """``key``, ``doc_id``, ``n_lines``, ``removed``: the line numbers, from 0, that repeat another line, and ``kept``.

    ``kept`` holds, in the order of ``removed``, the ``doc_id`` and ``line`` number of the line that stays for each.

    Lines end at ``\\n``.  Two are linked if they are equal, or if their sets of nine-character shingles have
    a Jaccard similarity of at least ``least``.  Of each group of linked lines the first stays, in the order
    of document id and line number.  Lines that agree on a whole band of MinHash minima
    meet in a bucket, where exact similarity decides which are linked; only these links form groups.  Bands that
    bring the same lines together share one bucket.  Buckets of over ``most`` lines are dealt out in blocks.

    Lines of white space are never removed.  Lines shorter than a shingle have only equal copies.  A null text
    has no lines.  Repeated rows keep the same lines.  Lines are told apart by a 64-bit hash.
    """
    docs = docs.select("doc_id", "text")
    bucket = Window.partitionBy("band")
    members = F.xxhash64(*[end(line).over(bucket) for line in ("line", F.xxhash64("line")) for end in (F.min, F.max)])
    buckets = (map_batches(docs, "line long, band long", _banded)
               .select(F.col("line").alias("node"), members.alias("group"), F.min("line").over(bucket).alias("low"), F.max("line").over(bucket).alias("high"))
               .where("low != high").select("node", "group").distinct())

    lines = (docs.select(row_key("doc_id", "text").alias("key"), "doc_id",
                         F.posexplode(F.split("text", "\n", -1)).alias("number", "words"))
             .where(F.rlike("words", F.lit(HAS_WORD)))
             .withColumn("line", F.xxhash64("words")))
    words = (lines.join(buckets, F.col("line") == F.col("node"))
             .groupBy("line", "group").agg(F.min("words").alias("words")))
    meeting = split_large(saved(words, "lines"), "group", "line", most)
    same = components(map_runs(meeting, "group", "a long, b long", _similar(least)))

    places = saved(lines.select("key", "doc_id", "number", "line").join(same, F.col("line") == F.col("node"), "left")
                   .select("key", "doc_id", "number", F.coalesce("component", "line").alias("group")), "places")
    first = saved(places.groupBy(F.col("group").alias("_group"))
                  .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number", "key")).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("_group", "first"), "first")
    repeats = (places.join(first, F.col("group") == F.col("_group"))
               .where((F.col("key") != F.col("first.key")) | (F.col("number") != F.col("first.number")))
               .groupBy(F.col("key").alias("_key"))
               .agg(F.array_sort(F.collect_set(F.struct("number", F.struct("first.doc_id", F.col("first.number").alias("line"))
                                                        .alias("kept")))).alias("repeats")))
    worded = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda words: F.rlike(words, F.lit(HAS_WORD)))
    sizes = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", F.size(worded).alias("n_lines"))
    none = F.array().cast(repeats.schema["repeats"].dataType)
    return (sizes.join(repeats, F.col("key") == F.col("_key"), "left").withColumn("repeats", F.coalesce("repeats", none))
            .select("key", "doc_id", "n_lines", F.col("repeats.number").alias("removed"), F.col("repeats.kept").alias("kept")))


def without_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents with repeated lines taken out of ``text``; all rows and columns stay."""
    found = repeated_lines(docs, least).where(F.size("removed") > 0).select("key", "removed").distinct()
    kept = F.filter(F.split("doc.text", "\n", -1), lambda line, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    rows = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("_key"))
    return (rows.join(found.select(F.col("key").alias("_found"), F.col("removed").alias("_removed")),
                      F.col("_key") == F.col("_found"), "left")
            .select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))
