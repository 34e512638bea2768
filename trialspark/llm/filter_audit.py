"""What each of several text filters removes, alone and in every order in which they may run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.tables import map_batches, saved, texts, wide_enough
from trialspark.session import ship_package

#: Stands for a missing id, so that such rows come after all others.
NO_ID = (1 << 63) - 1


class TextTrie:
    """A compressed trie: edges carry pieces of text, and a text's end the smallest id inserted there."""

    __slots__ = ("piece", "below", "least")

    def __init__(self, piece: str = ""):
        self.piece, self.below, self.least = piece, {}, NO_ID

    def insert(self, text: str, doc_id: int) -> TextTrie:
        """The node at which ``text`` ends."""
        node, at = self, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = TextTrie(text[at:])
            elif not text.startswith(child.piece, at):
                shared = _shared_length(child.piece, text, at)
                upper = node.below[text[at]] = TextTrie(child.piece[:shared])
                child.piece = child.piece[shared:]
                upper.below[child.piece[0]] = child
                child = upper
            node, at = child, at + len(child.piece)
        node.least = min(node.least, doc_id)
        return node


def _shared_length(piece: str, text: str, at: int) -> int:
    """How many first characters of ``piece`` stand in ``text`` from ``at`` on; the first does, not all."""
    low, high = 1, len(piece)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if text.startswith(piece[low:middle], at + low) else (low, middle)
    return low


def text_prefixes(rows: DataFrame, parts: int) -> Column:
    """A prefix of ``text``, longer where texts are many, so that none stands for much over 1/``parts`` of all text.

    Prefixes that hold more are lengthened fourfold until none does, or until all its texts have ended.
    """
    size = F.octet_length("text")
    most = (rows.agg(F.sum(size)).first()[0] or 0) / parts
    length, levels, left = 16, [], rows
    while True:
        key = F.xxhash64(F.substring("text", 1, length))
        heavy = [r[0] for r in left.groupBy(key).agg(F.sum(size).alias("size"), F.max(F.char_length("text")).alias("longest"))
                 .where((F.col("size") > most) & (F.col("longest") > length)).collect()]
        if not heavy:
            break
        levels.append((length, key.isin(heavy)))
        left, length = left.where(key.isin(heavy)), 4 * length
    prefix = F.substring("text", 1, length)
    for length, is_heavy in reversed(levels):
        prefix = F.when(is_heavy, prefix).otherwise(F.substring("text", 1, length))
    return prefix


def failed_filters(docs: DataFrame, filters: dict[str, Callable[[bytes, list[bytes]], bool]], copy: str) -> DataFrame:
    """``doc_id``, ``source`` and ``failed`` of documents that also have a ``text``.

    ``filters`` tell by a text's UTF-8 bytes and its words whether it fails.  One more filter, named ``copy``, fails
    each document whose text an earlier one holds, by ``doc_id``.  ``failed`` has a bit for every filter, the first
    being the lowest and ``copy`` the highest.

    Of equal texts in one batch only those with the lowest id can still be first, so only they travel, and a text that
    much of the table shares does not gather in one task.  They are ordered by prefixes of their texts, and each
    partition inserts them in compressed tries, one for a few batches' prefixes at a time.

    Null texts are empty.  Rows that share an id and text are not each other's copies.  Rows without an id come after all
    others.  Long texts travel whole.  Extra columns are ignored, and an empty table gives no rows.
    """
    tests, copy_bit = list(filters.values()), 1 << len(filters)

    def test(batch: pa.RecordBatch) -> dict:
        found = texts(batch)
        ids = [NO_ID if i is None else i for i in batch.column("doc_id").to_pylist()]
        first: dict[str, int] = {}
        failed_by: dict[str, int] = {}
        for text, doc_id in zip(found, ids):
            if first.setdefault(text, doc_id) > doc_id:
                first[text] = doc_id
            if text not in failed_by:
                raw = text.encode()
                words = raw.split()
                failed_by[text] = sum(1 << i for i, fails in enumerate(tests) if fails(raw, words))
        open_ = [first[t] == i for t, i in zip(found, ids)]
        return {"doc_id": batch.column("doc_id"), "source": batch.column("source"),
                "text": [t if o else None for t, o in zip(found, open_)],
                "failed": [failed_by[t] | (0 if o else copy_bit) for t, o in zip(found, open_)]}

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ends, held, last = TextTrie(), [], [], None

        def judged() -> Iterator[pa.RecordBatch]:
            done = 0
            for batch in held:
                own = ends[done:done + batch.num_rows]
                done += batch.num_rows
                failed = [f | copy_bit if (NO_ID if i is None else i) > end.least else f for f, i, end in zip(
                    batch.column("failed").to_pylist(), batch.column("doc_id").to_pylist(), own)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("source"), pa.array(failed, pa.int64())],
                    names=["doc_id", "source", "failed"])

        for batch in batches:
            narrow = batch.select(["doc_id", "source", "failed"])
            start = 0
            for row, (prefix, text, doc_id) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("prefix", "text", "doc_id")))):
                if prefix != last and len(ends) >= 10_000:
                    held.append(narrow.slice(start, row - start))
                    yield from judged()
                    trie, ends, held, start = TextTrie(), [], [], row
                ends.append(trie.insert(text, NO_ID if doc_id is None else doc_id))
                last = prefix
            held.append(narrow.slice(start))
        yield from judged()

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    tested = saved(map_batches(rows, "doc_id long, source string, text string, failed long", test), "tested-texts")
    parts = wide_enough(docs.sparkSession)
    travelling = tested.where("text is not null")
    ranged = (travelling.withColumn("prefix", text_prefixes(travelling, 4 * parts))
              .repartitionByRange(parts, "prefix").sortWithinPartitions("prefix"))
    schema = "doc_id long, source string, failed long"
    return ranged.mapInArrow(insert, schema).union(tested.where("text is null").drop("text"))


def audit_orders(failed: DataFrame, names: str) -> DataFrame:
    """Count, per ``source`` and for every order of the filters, what each step keeps, removes and removes in vain.

    ``names`` has one letter for each bit of ``failed``.  ``good`` and ``toxic`` tell of which rows to count the losses.
    Rows are first counted by what they fail, so that only those counts meet the table of orders, whose size
    depends on the number of filters alone.  ``shapley`` adds up what a filter removes over all orders.
    """
    spark, orders = failed.sparkSession, factorial(len(names))
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, bit in enumerate(order, 1):
            for mask in range(1 << len(names)):
                fails, gone = mask >> bit & 1, bool(mask & before)
                steps.append((mask, "".join(names[i] for i in order), step, int(not fails and not gone),
                              int(fails and not gone), int(fails and gone), int(mask == 1 << bit),
                              orders // mask.bit_count() if fails else 0))
            before |= 1 << bit
    counts = ["kept", "removed", "redundant", "unique_fails", "shapley"]
    columns = ["failed", "filter_order", "step", *counts]
    table = spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*steps))))))
    masks = failed.groupBy("source", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return masks.join(F.broadcast(table), "failed").groupBy("source", "filter_order", F.col("step").cast("int").alias("step")).agg(
        *[F.sum(F.col("n") * F.col(c)).alias(c) for c in counts],
        F.sum(F.col("good") * F.col("removed")).alias("good_lost"),
        F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"))
