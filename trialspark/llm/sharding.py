"""Balanced shards that keep linked documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.tables import running_starts, saved


def linked_groups(rows: DataFrame, most: int) -> DataFrame:
    """``row`` and ``lead``, which rows of equal ``text`` hash share, for all texts that occur more than once.

    Groups of over ``most`` rows, which no shard can hold, are dealt out as groups of that size and a rest.  There are
    fewer of them than shards, and only their rows have to be numbered.
    """
    groups = saved(rows.groupBy("text").count().where("count > 1"), "groups")
    large = F.broadcast(groups.where(F.col("count") > most).select("text"))
    numbered = running_starts(rows.join(large, "text").select("text", "row", F.lit(1).cast("long").alias("one")), ["text", "row"], "one")
    lowest = F.broadcast(numbered.groupBy("text").agg(F.min("first").alias("lowest")))
    part = F.floor((F.col("first") - F.col("lowest")) / most)
    whole = rows.join(groups.where(F.col("count") <= most), "text", "left_semi").select("row", F.col("text").alias("lead"))
    return saved(whole.union(numbered.join(lowest, "text").select("row", F.xxhash64("text", part))), "linked")


def propagate_shards(linked: DataFrame, quotas: list[int], few: int = 64) -> DataFrame:
    """``lead``, ``n`` and ``shard`` of every group after its rows moved towards each other, within the shards' quotas.

    Rows start in shards by hash.  All rows of a group are linked, so they hear the same: how many of them each shard
    holds.  In every round a group that is still apart asks for the shard with most of its rows among those with room
    for all of it.  Each shard takes in groups, the largest first, as far as its room goes; the others ask again, and
    now hear of less room.  Groups of over 1/4, 1/16 and 1 / ``few`` of a shard move before smaller ones, which fit
    in anywhere.  It ends when no group can move: those left, fewer than shards, fit nowhere as a whole and go
    where most room is.
    """
    shards, room = len(quotas), list(quotas)
    home = F.pmod(F.xxhash64("row"), F.lit(shards))
    state = saved(linked.groupBy("lead").agg(
        F.count("*").alias("n"), F.array(*[F.count_if(home == s) for s in range(shards)]).alias("heard"))
        .withColumn("shard", F.lit(None).cast("int")), "groups-apart")
    for least in (*(min(quotas) // part for part in (4, 16, few)), 0):
        while True:
            options = F.transform(F.array(*[F.lit(r).cast("long") for r in room]), lambda free, s: F.when(
                free >= F.col("n"), F.struct(F.get("heard", s).alias("links"), F.xxhash64("lead", s).alias("lot"), s.alias("shard"))))
            apart = F.col("shard").isNull() & (F.col("n") > least)
            asking = state.withColumn("wish", F.when(apart, F.array_max(options)["shard"]))
            asked = {r["wish"]: r["n"] for r in asking.where("wish is not null").groupBy("wish").agg(F.sum("n").alias("n")).collect()}
            if not asked:
                break
            before = [sum(asked.get(s, 0) for s in range(shard)) for shard in range(shards)]
            lined = running_starts(asking.where("wish is not null").withColumn("order", -F.col("n")), ["wish", "order", "lead"], "n")
            fits = F.col("first") - _at(before, F.col("wish")) + F.col("n") <= _at(room, F.col("wish"))
            state = saved(asking.where("wish is null").drop("wish").union(
                lined.select("lead", "n", "heard", F.when(fits, F.col("wish")).alias("shard"))), "groups-apart")
            held = {r["shard"]: r["n"] for r in state.where("shard is not null").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
            room = [q - held.get(s, 0) for s, q in enumerate(quotas)]
    left = []
    for r in state.where("shard is null").select("lead", "n").orderBy(F.desc("n"), "lead").collect():
        left.append((r["lead"], room.index(max(room))))
        room[left[-1][1]] -= r["n"]
    last = F.broadcast(state.sparkSession.createDataFrame(left, "lead long, last int"))
    return state.join(last, "lead", "left").select("lead", "n", F.coalesce("shard", "last").alias("shard"))


def _at(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), (index + 1).cast("int"))


def even_shards(rows: DataFrame, places: DataFrame, quotas: list[int]) -> DataFrame:
    """``row``, ``shard`` and ``slot`` with ``quotas`` rows in each shard, moving as few linked rows as can be.

    Shards over their size give up rows from the end of their order, in which rows without links come last; these
    fill the shards below their size.
    """
    shards = len(quotas)
    placed = saved(rows.select("row").join(places.withColumnRenamed("row", "_row"), F.col("row") == F.col("_row"), "left")
                   .select("row", F.lit(1).cast("long").alias("one"), F.col("lead").isNull().alias("free"),
                           F.coalesce("lead", "row").alias("lead"),
                           F.coalesce("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).alias("shard")), "placed")
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    counts = [held.get(s, 0) for s in range(shards)]
    starts, spare, room = ([sum(v[:s]) for s in range(shards)] for v in (
        counts, [max(c - q, 0) for c, q in zip(counts, quotas)], [max(q - c, 0) for c, q in zip(counts, quotas)]))
    rank = F.col("first") - _at(starts, F.col("shard"))
    moved = rank - _at(quotas, F.col("shard")) + _at(spare, F.col("shard"))
    target = F.size(F.filter(F.array(*[F.lit(r).cast("long") for r in room]), lambda r: r <= F.col("_moved"))) - 1
    # Shards without room share their start with the next one, which the count passes over.
    return (running_starts(placed, ["shard", "free", "lead", "row"], "one")
            .withColumn("_rank", rank).withColumn("_stays", F.col("_rank") < _at(quotas, F.col("shard")))
            .withColumn("_moved", moved).withColumn("_target", target)
            .select("row", F.when(F.col("_stays"), F.col("shard")).otherwise(F.col("_target")).cast("int").alias("shard"),
                    F.when(F.col("_stays"), F.col("_rank")).otherwise(
                        F.col("_moved") - _at(room, F.col("_target")) + _at(counts, F.col("_target"))).alias("slot")))


def shard_documents(docs: DataFrame, shards: int, few: int = 64) -> DataFrame:
    """Give every document a ``shard`` and a ``slot`` in it, with equal texts together where sizes allow.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``size`` (bytes of the text, and 8 for the id),
    ``text_crc32``, ``shard`` and ``slot``.  Shards hold equally many rows, or one more.  Documents with equal texts are
    linked and moved together by balanced label propagation (see ``propagate_shards``, also for ``few``).  A null text is like
    an empty one, but is linked with null texts only.  Repeated rows are rows of their own.  Texts of any length are only
    hashed and measured.  Extra columns are ignored, and an empty table gives no rows.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = saved(docs.select("doc_id", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                             F.xxhash64("text", F.length("text")).alias("text"), F.monotonically_increasing_id().alias("row")), "rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    linked = linked_groups(rows, max(min(quotas), 1))
    places = linked.join(propagate_shards(linked, quotas, few), "lead").select("row", "lead", "shard")
    found = even_shards(rows, places, quotas).withColumnRenamed("row", "_row")
    return rows.join(found, F.col("row") == F.col("_row")).select("doc_id", "size", "text_crc32", "shard", "slot")
