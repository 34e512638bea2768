"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.tables import map_batches, row_key, saved, texts
from trialspark.llm.unions import components, link_runs, map_runs, split_large

SEED = 42
#: The lower bit of every two-bit segment of a fingerprint.
LOW = 0x5555555555555555


def fingerprint(text: str, shingle: int = 3) -> int:
    """Bit i is set if it is set in over half of the text's shingle hashes; no words give zero."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = (lengths + 1).cumsum() - 1
    size = min(shingle, len(words))
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def segment_counts(print_: Column) -> Column:
    """How many bits are set in each two-bit segment, written as 00, 01 or 11.

    In this writing the Manhattan distance between two fingerprints' counts is the number of
    differing bits.  It never exceeds the distance between the fingerprints themselves.
    """
    upper = F.shiftright(print_, 1)
    return (print_.bitwiseOR(upper).bitwiseAND(F.lit(LOW))
            .bitwiseOR(F.shiftleft(print_.bitwiseAND(upper).bitwiseAND(F.lit(LOW)), 1)))


def _grid_cells(counts: Column, distance: int) -> Column:
    """Cells in which counts within ``distance`` of each other meet.

    The 32 segments form ``distance`` + 3 axes.  At most ``distance`` of them can change, so any two
    close points agree on three axes, which name the cell.
    """
    axes = [sum(3 << (2 * s) for s in range(32) if s % (distance + 3) == axis) for axis in range(distance + 3)]
    masks = [sum(kept) for kept in combinations(axes, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long, of documents with a ``text``."""
    def make(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, shingle) for t in texts(batch)], dtype=np.uint64)
        return {"doc_id": batch.column("doc_id"), "print": found.view(np.int64)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, print long", make)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, most: int = 4096) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` for documents with ``doc_id`` and ``text``.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest id reachable by links.  Equal fingerprints are one point.  Each
    point's counts of set bits by segment place it in grid cells; points that share a cell and are close
    by the Manhattan distance of their counts are compared bit by bit.  A cell emits a spanning forest of
    its links, not all pairs, and cells of over ``most`` points are dealt out in blocks.

    Null texts count as empty; texts without a word have fingerprint zero and link like any other.  Rows
    with a null id get the component of their fingerprint but never name it.  Repeated rows
    share a component.  Extra columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    points = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "points")
    cells = (points.where("first is not null").withColumn("counts", segment_counts(F.col("print")))
             .withColumn("cell", F.explode(_grid_cells(F.col("counts"), distance))))

    def compare(rows: pa.Table) -> dict:
        cell, bits, counts, first = (rows.column(c).to_numpy() for c in ("cell", "print", "counts", "first"))

        def close(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            near = np.bitwise_count((counts[i] ^ counts[j]).view(np.uint64)) <= distance
            near[near] = np.bitwise_count((bits[i[near]] ^ bits[j[near]]).view(np.uint64)) <= distance
            return near

        root = link_runs(cell, close)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return {"a": first[linked], "b": first[root[linked]]}

    links = map_runs(split_large(cells, "cell", "print", most), "cell", "a long, b long", compare)
    grouped = saved(points.join(components(links), F.col("first") == F.col("node"), "left")
                    .select(F.col("print").alias("_print"),
                            F.coalesce("component", "first").alias("component_id")), "components")
    return (prints.join(grouped, F.col("print") == F.col("_print"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: that with the lowest id, then the lowest key of its contents.

    A null id comes last.  Rows are numbered first, so that repeated rows and rows without an id are told apart.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), row_key(*docs.columns).alias("key"),
                             F.monotonically_increasing_id().alias("row")), "rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle, distance)
    order = F.struct(F.col("id").isNull(), "id", "key", "row")
    stay = (rows.select(F.col("doc.doc_id").alias("id"), "key", "row").join(found, F.col("row") == F.col("doc_id"))
            .groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row")))
    return rows.join(stay, F.col("row") == F.col("_row"), "left_semi").select("doc.*")
