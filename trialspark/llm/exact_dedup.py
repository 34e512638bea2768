"""Exact duplicates of whole texts, found by a stream that remembers every text it has met."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.tables import saved
from trialspark.streaming.incremental import ROCKSDB, run_available

#: The memory lies on disk; its caches share a fixed part of an executor's memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Every partition's store would otherwise set megabytes of disk aside that it may never fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stored_texts(spark: SparkSession, path: str, stream: bool = False, files_per_batch: int = 10_000) -> DataFrame:
    """``doc_id``, ``text`` and ``place`` (file and row) of a stored Parquet table, at once or as a stream."""
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if stream else spark.read
    # Streams take a table that is one file only by a pattern.
    rows = reader.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
    return rows.select("doc_id", "text", F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))


def normal_text(text: Column) -> Column:
    """The text with A-Z in lower case; null is the empty text."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.coalesce(F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)),
                      F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember_texts(docs: DataFrame, home: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take in what has arrived of the stream ``docs``; returns all groups of equal digests met so far.

    For every digest the state holds the number of its documents and, of the one with the largest id, that id and
    the place of its content.  It never expires, and counts are added up before they are shuffled.  State and groups lie
    under ``home``, so a later run goes on where this one ended.
    """
    spark = docs.sparkSession
    met = (docs.select(digest(normal_text(F.col("text"))).alias("digest"), F.struct("doc_id", "place").alias("last"))
           .groupBy("digest").agg(F.max("last").alias("last"), F.count("*").alias("group_size")))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    # A batch that runs again after a failure repeats its rows, which the largest size and id make up for.
    run_available(met, f"{home}/checkpoint", output_mode="update", handler=lambda batch, _: (
        batch.where("group_size > 1").write.mode("append").parquet(f"{home}/groups")))
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return (spark.read.schema(met.schema).parquet(f"{home}/groups")
            .groupBy("digest").agg(F.max("last").alias("last"), F.max("group_size").alias("group_size")))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Every row with its group's columns, or nulls.

    Groups of more than a thousandth of all grouped rows are at most a thousand, so they are broadcast, and no
    key of the shuffled join holds many rows.
    """
    groups = saved(groups, "groups").withColumnRenamed("key", "_key")
    limit = (groups.agg(F.sum("group_size")).first()[0] or 0) / 1000
    hot = groups.where(F.col("group_size") > limit)
    rest = groups.where(F.col("group_size") <= limit).toDF("_key", "_last", "_size").hint("merge")
    found = rows.join(F.broadcast(hot), F.col("key") == F.col("_key"), "left").drop("_key")
    own = F.concat(F.lit("found "), F.col("place.row_index").cast("string"))
    return (found.withColumn("_at", F.when(F.col("last").isNull(), F.col("key")).otherwise(own))
            .join(rest, F.col("_at") == F.col("_key"), "left")
            .withColumn("last", F.coalesce("last", "_last"))
            .withColumn("group_size", F.coalesce("group_size", "_size")).drop("_at", "_key", "_last", "_size"))


def exact_duplicates(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of documents that the memory has taken in.

    Texts are equal if they are identical once A-Z are in lower case; null counts as empty.  Of equal texts the row
    with the largest id stays; among rows that share it, the last by place.  A row without an id stays only if no row
    of its group has one.

    Wherever the memory met a digest again, the whole texts are compared.  Texts that differ though they share a digest are
    grouped anew by the texts themselves.  Texts of any length are only compared and hashed.  An empty table gives no rows.
    """
    rows = (docs.withColumn("text", normal_text(F.col("text"))).withColumn("digest", digest(F.col("text")))
            .withColumn("key", F.col("digest")))
    groups = groups.withColumnRenamed("digest", "key")
    clashing = saved(_with_groups(rows, groups).where("last is not null").groupBy("key")
                     .agg((F.min("text") != F.max("text")).alias("differ")).where("differ"), "clashing-digests")
    if not clashing.isEmpty():
        rows = (rows.join(clashing, "key", "left")
                .withColumn("key", F.when(F.col("differ"), F.concat("key", F.lit(" "), "text")).otherwise(F.col("key"))))
        by_text = (rows.where("differ").groupBy("key")
                   .agg(F.max(F.struct("doc_id", "place")).alias("last"), F.count("*").alias("group_size")))
        groups = groups.join(clashing, "key", "left_anti").union(by_text.where("group_size > 1"))
    return _with_groups(rows.select("doc_id", "place", "digest", "key"), groups).select(
        "doc_id", F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("place") == F.col("last.place"), F.lit(True)).alias("kept"), "digest")
