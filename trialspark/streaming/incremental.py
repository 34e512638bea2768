"""Structured Streaming jobs that keep the study tables current as run files arrive.

Every job reads trial lines as a stream and removes repeated deliveries with a state-backed
``dropDuplicates`` on the line id, so a line that is delivered again, even months later, is
processed once.  Results go to log-structured tables: each micro-batch writes its rows into its
own ``batch_id=<n>`` folder with an overwrite, so a batch that is retried after a failure
replaces its own output instead of adding to it, and the stream's checkpoint (in the shared
folder) lets a stopped job resume from the last committed batch.  Tables keyed by file or by
subject are read "latest batch wins" per key, which makes every batch an upsert that costs only
the batch's own rows.

The jobs run with ``availableNow`` triggers: they consume what has arrived and stop, which is how
a scheduler drives them; a continuous deployment swaps in a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.columns import utc_date
from trialspark.plans import marker, stroop
from trialspark.sources.bucketed import bucket_of, merge_rows, read_buckets, touched_buckets
from trialspark.sources.versioned import publish_version, read_current

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: State of a stream lies in at least so many partitions, unless the session shuffles to fewer.
LEAST_STATE_PARTITIONS = 8


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first, a few files per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB, which spills to disk instead of holding the heap.

    A batch commits only what it changed; whole snapshots follow in the background.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a new stream's state: one for each core, and no more than the session shuffles to.

    Every batch opens and commits a store for each partition and operator, even where it has no rows, so more of them
    than cores only add to each batch's time.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")),
               max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to the table's own folder for that batch (idempotent)."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows from the newest batch that wrote each key (an upsert, resolved on read)."""
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def log_lines(batch: DataFrame, keys: Sequence[str], log_dir: str, batch_id: int) -> DataFrame:
    """Add a batch to a log in buckets by key; returns all lines so far in the buckets that it touches."""
    logged = batch.withColumn("bucket", bucket_of(keys)).repartition("bucket")
    logged.write.mode("overwrite").partitionBy("bucket").parquet(f"{log_dir}/batch_id={batch_id}")
    log = batch.sparkSession.read.schema(f"{_ddl(batch)}, batch_id int, bucket int").parquet(log_dir)
    only = touched_buckets(batch.select(*keys))
    return log.filter(F.col("bucket").isin(only) & (F.col("batch_id") <= batch_id)).drop("batch_id", "bucket")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything that has arrived, batch by batch, then stop.

    A stream keeps the number of state partitions that it first started with.
    """
    spark = stream.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions(spark))
    try:  # the stream takes a copy of the session's settings when it starts
        query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------------------------
# Ingest with quarantine
# --------------------------------------------------------------------------------------------

def ingest_marker_lines(lines: DataFrame, out_dir: str,
                        design: marker.MarkerDesign = marker.DEFAULT_DESIGN) -> DataFrame:
    """Label body-map lines as they arrive; clean trials and unlabelled lines go to two tables.

    The participant comes from the file's first line, which arrives with its file.  Returns the
    clean trial table.
    """
    spark = lines.sparkSession
    _use_rocksdb(spark)
    distinct = lines.dropDuplicates(["row_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(marker.harmonize_marker_lines(batch, design), f"{out_dir}/trials", batch_id)
        n = marker.count_filled(design.marker_columns)
        bad = batch.select("row_id", "source_file", "row_pos", n.cast("int").alias("n_markers"))
        write_batch(bad.filter(F.col("n_markers") != 1), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_available(distinct, f"{out_dir}/_checkpoint", handle)
    return spark.read.parquet(f"{out_dir}/trials").drop("batch_id")


def ingest_session_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Tag Stroop lines with subject and session as they arrive; badly named files go aside."""
    spark = lines.sparkSession
    _use_rocksdb(spark)
    distinct = lines.dropDuplicates(["row_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(stroop.tag_trials(batch), f"{out_dir}/trials", batch_id)
        write_batch(batch.filter(stroop.subject_of(F.col("file_name")).isNull()),
                    f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_available(distinct, f"{out_dir}/_checkpoint", handle)
    return spark.read.parquet(f"{out_dir}/trials").drop("batch_id").select(*stroop.TRIAL_COLUMNS)


# --------------------------------------------------------------------------------------------
# Arrival counts
# --------------------------------------------------------------------------------------------

def daily_arrivals(lines: DataFrame, out_dir: str) -> DataFrame:
    """New files per study and UTC day of first arrival, from a stream of (study, file, line).

    ``lines`` has ``study``, ``file``, ``row_id`` and ``received_at``.  A streaming aggregate
    keeps each file's first arrival and distinct line count in state; every batch writes the
    files it changed, and the day counts are taken over the newest row of each file.
    """
    spark = lines.sparkSession
    _use_rocksdb(spark)
    per_file = (lines.dropDuplicates(["study", "row_id"])
                .groupBy("study", "file")
                .agg(F.min("received_at").alias("first_seen"), F.count(F.lit(1)).alias("n_lines")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/files", batch_id)

    run_available(per_file, f"{out_dir}/_checkpoint", handle, output_mode="update")
    log = spark.read.parquet(f"{out_dir}/files")
    files = latest_per_key(log, ["study", "file"])
    return (files.groupBy("study", utc_date(F.col("first_seen")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines")))


# --------------------------------------------------------------------------------------------
# Incremental scores
# --------------------------------------------------------------------------------------------

def incremental_effects(lines: DataFrame, out_dir: str) -> DataFrame:
    """Stroop effects per subject and session, restated whenever new lines for them arrive.

    The state of the streaming aggregate holds, per subject and session, the trial and RT counts
    and RT sums of both conditions; each batch emits the keys it changed and the target reads
    the newest row per key, so repeated lines (dropped upstream) never move a score.
    """
    spark = lines.sparkSession
    _use_rocksdb(spark)
    trials = stroop.tag_trials(lines.dropDuplicates(["row_id"]))
    c, rt = F.col("condition"), F.col("rt")
    parts = []
    for code in (stroop.CONGRUENT, stroop.INCONGRUENT):
        on = c == F.lit(code)
        parts += [F.count(F.when(on, F.lit(1))).alias(f"n{code}"),
                  F.count(F.when(on, rt)).alias(f"k{code}"),
                  F.sum(F.when(on, rt)).alias(f"s{code}")]
    state = trials.groupBy("subject", "session").agg(*parts)

    def mean(code: int):
        n, k, s = F.col(f"n{code}"), F.col(f"k{code}"), F.col(f"s{code}")
        return F.when((n > 0) & (k == n), s / n)

    def handle(batch: DataFrame, batch_id: int) -> None:
        effects = batch.select("subject", "session",
                               (mean(stroop.INCONGRUENT) - mean(stroop.CONGRUENT)).alias("effect"))
        write_batch(effects, f"{out_dir}/effects", batch_id)

    run_available(state, f"{out_dir}/_checkpoint", handle, output_mode="update")
    log = spark.read.parquet(f"{out_dir}/effects")
    return latest_per_key(log, ["subject", "session"])


def incremental_marker_scores(lines: DataFrame, out_dir: str,
                              design: marker.MarkerDesign = marker.DEFAULT_DESIGN) -> DataFrame:
    """Body-map scores kept current per file: each batch rescores the files it touched.

    New lines are appended to a line log in buckets by file.  The touched files are rescored from all
    of their lines, for which only their buckets are read, and replace their rows in the stored
    scores table.  Every processed file is recorded with its arrival time.
    """
    spark = lines.sparkSession
    _use_rocksdb(spark)
    distinct = lines.dropDuplicates(["row_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = log_lines(batch, ["source_file"], f"{out_dir}/lines", batch_id)
        touched = batch.groupBy("source_file").agg(F.min("received_at").alias("received_at"),
                                                   F.max("received_at").alias("last_received_at")).persist()
        marker.merge_scores(lines.join(touched, "source_file", "left_semi"), touched, f"{out_dir}/scores", design)
        write_batch(touched, f"{out_dir}/processed_files", batch_id)
        touched.unpersist()
        batch.unpersist()

    run_available(distinct, f"{out_dir}/_checkpoint", handle)
    return read_buckets(spark, f"{out_dir}/scores", marker.SCORE_SCHEMA)


def refreshing_retest_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """The test-retest report, recomputed and replaced atomically after every batch of lines.

    Lines are logged in buckets by subject, so a batch reads again only those of its own subjects and replaces their
    effects in a stored table, from which the report is made.  A refresh publishes a new version of the report; readers
    always see a complete one.  Batches with no new lines change nothing and publish nothing.
    """
    spark = lines.sparkSession
    _use_rocksdb(spark)
    distinct = stroop.tag_trials(lines.dropDuplicates(["row_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        trials = log_lines(batch, ["subject"], f"{out_dir}/lines", batch_id)
        touched = batch.select("subject").distinct()
        merge_rows(stroop.effect_scores(trials.join(touched, "subject", "left_semi")), touched, f"{out_dir}/effects")
        effects = read_buckets(spark, f"{out_dir}/effects", "subject string, session int, effect double")
        publish_version(stroop.report_of(effects), f"{out_dir}/report")
        batch.unpersist()

    run_available(distinct, f"{out_dir}/_checkpoint", handle)
    return read_current(spark, f"{out_dir}/report")
