"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.tables import row_key, saved

#: Words are separated by ASCII white space only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: A document's place is a 60-bit hash, read ten bits at a time.
LEVELS, BITS = 6, 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                   share: float, most: float) -> dict[str | None, float]:
    """Divide ``share`` times all sizes by weight, no source above ``most`` times its own size.

    What a source can't take is divided again among the others, until none is above its limit.
    """
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else left * weights[s] / total
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def _budget_places(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the place below which its documents' sizes sum to the budget, as near as can be.

    The first pass sums sizes by source and the place's top ten bits.  Each further pass looks only
    into the one bucket in which the budget ends, until that bucket holds a single place.  Raising a
    budget only adds documents.
    """
    spark = sized.sparkSession
    found: dict[str | None, int] = {}
    open_ = {s: (0, b) for s, b in budgets.items() if b > 0}
    found.update({s: 0 for s in budgets if s not in open_})
    for level in range(LEVELS):
        if not open_:
            break
        low = BITS * (LEVELS - 1 - level)
        where = spark.createDataFrame([(s, p, float(b)) for s, (p, b) in open_.items()],
                                      "of string, prefix long, budget double")
        bucket = F.shiftright("place", low)
        sums = (sized.join(F.broadcast(where), F.col("source").eqNullSafe(F.col("of")))
                .where(F.shiftright("place", low + BITS) == F.col("prefix"))
                .groupBy("source", "budget", bucket.alias("bucket"))
                .agg(F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("last")))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        ends = (sums.withColumn("upto", so_far)
                .where(F.col("upto") >= F.col("budget"))
                .groupBy("source").agg(F.min(F.struct("bucket", "upto", "size", "budget", "first", "last")).alias("end")))
        rows = {r["source"]: r["end"] for r in ends.collect()}
        still = {}
        for s, (_, budget) in open_.items():
            end = rows.get(s)
            if end is None:                      # rounding: the budget is all there is
                found[s] = 1 << (BITS * LEVELS)
            elif end["first"] == end["last"]:
                nearer = budget - (end["upto"] - end["size"]) >= end["upto"] - budget
                found[s] = end["first"] + int(nearer)
            else:
                still[s] = (end["bucket"], budget - (end["upto"] - end["size"]))
        open_ = still
    return found


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]],
                share: float = 1.0, most: float = 2.0, seed: int = 42) -> DataFrame:
    """Choose how often each document is taken so that sources reach their target sizes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``weigh`` gives the weight of each source from
    the list of all, by code point with null last.  Sizes are words.  A source's documents are all taken
    as often as its target holds its size in full; the rest of the target goes to the documents with the
    lowest hashes.  Sources are as many as a recipe lists, so their totals and thresholds
    pass through the driver; documents never do.

    Adds ``size``, ``source_size``, ``target`` and ``copies`` to each document, replacing columns of
    these names.  Reruns agree.  A null text has size 0.  A null source is a source of its own.  Rows
    that repeat in id and text are taken together.  An empty table gives an empty result.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key("doc_id", "text")), 64 - BITS * LEVELS)
    sized = saved(docs.select("source", word_count(F.col("text")).alias("size"), place.alias("place")), "sizes")
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = source_targets(totals, weigh(order), share, most)
    whole = {s: int(targets[s] // totals[s]) if totals[s] else 0 for s in order}
    places = _budget_places(sized, {s: targets[s] - whole[s] * totals[s] for s in order})
    recipe = docs.sparkSession.createDataFrame(
        [(s, totals[s], float(targets[s]), whole[s], places[s]) for s in order],
        "_of string, source_size long, target double, _whole int, _below long")
    taken = F.col("_whole") + (F.col("_place") < F.col("_below")).cast("int")
    return (docs.drop("size", "source_size", "target", "copies")
            .withColumns({"size": word_count(F.col("text")), "_place": place})
            .join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("copies", taken).drop("_of", "_whole", "_below", "_place"))


def mixed(docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]],
          share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The mix itself: each document as many times as :func:`mix_sources` takes it, same columns."""
    sized = mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source"), weigh, share, most)
    return (sized.where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*"))


def repeating_weights(pattern: tuple[float, ...]) -> Callable[[list[str | None]], dict[str | None, float]]:
    """Weights that go round ``pattern`` in the order of the sources."""
    return lambda sources: {s: pattern[i % len(pattern)] for i, s in enumerate(sources)}
