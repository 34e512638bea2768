"""Partitions of per-file steps and of stream state."""

import glob

import pytest

from trialspark.session import new_run_dir
from trialspark.plans import marker
from trialspark.sources import tables
from trialspark.sources.tables import distinct_lines
from trialspark.streaming import incremental


RECEIVED = "timestamp_seconds(1700000000 + id) received_at"
ARRIVALS = ["'study' study", "concat('f', id % 9) file", "id row_id", RECEIVED]
MARKER_LINES = ["id row_id", "concat('f', id % 9) source_file", "cast(id as int) row_pos", "'p' participant", RECEIVED,
                *[f"'none' `{c}`" if c in marker.DEFAULT_DESIGN.factors else f"cast(id % 7 as double) `{c}`"
                  for c in marker.DEFAULT_DESIGN.raw_columns]]
SESSION_LINES = ["id row_id", "concat('stroop_S', id % 9, '_', id % 2 + 1, '.csv') file_name", "1 Block", "cast(id as int) Trial", "0 Unused",
                 "cast(id % 3 as int) Condition", "1 Correct", "id / 100.0D RT", RECEIVED]

STREAMS = [
    (ARRIVALS, incremental.daily_arrivals),
    (MARKER_LINES, incremental.incremental_marker_scores),
    (MARKER_LINES, incremental.ingest_marker_lines),
    (SESSION_LINES, incremental.refreshing_retest_report),
    (SESSION_LINES, incremental.ingest_session_lines),
    (SESSION_LINES, incremental.incremental_effects),
]


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield 40
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_lines_of_files_stay_in_small_partitions(spark, many_partitions):
    lines = distinct_lines(spark.range(500).selectExpr("id row_id", "concat('f', id) source_file"), unit="source_file")
    assert lines.rdd.getNumPartitions() == many_partitions


def test_partitions_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_PARTITION", 25, raising=False)
    lines = distinct_lines(spark.range(500).selectExpr("id row_id", "concat('f', id) source_file"), unit="source_file")
    assert lines.rdd.getNumPartitions() == 20


def test_tasks_read_small_parts_of_a_table(spark, monkeypatch):
    home, setting = new_run_dir(spark, "split-test"), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.range(20_000).selectExpr("id row_id", "uuid() source_file").coalesce(1).write.parquet(f"{home}/lines.parquet")
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 50_000, raising=False)
    try:
        assert tables.read_table(spark, home, "lines").rdd.getNumPartitions() > 10
    finally:
        spark.conf.set(setting, before)


def test_wide_tables_are_made_in_even_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_PARTITION", 25)
    scores = spark.range(500).selectExpr("concat('f', id) source_file", "'p' participant", "'OBW - none' cell_key", "'Mean RT' measure",
                                         "cast(id as double) value", "1 half")
    assert marker.widen_scores(scores).rdd.getNumPartitions() == 20
    people = scores.select("source_file", "participant")
    assert marker.widen_split_scores(scores.drop("participant"), people).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("columns,job", STREAMS, ids=[job.__name__ for _, job in STREAMS])
def test_stream_state_has_no_more_partitions_than_cores(spark, many_partitions, columns, job):
    lines, out = spark.range(300).selectExpr(*columns), new_run_dir(spark, "state-test")
    lines.coalesce(1).write.parquet(f"{out}/in")
    job(incremental.read_stream(spark, f"{out}/in", lines.schema), f"{out}/out")
    stores = glob.glob(f"{out.removeprefix('file:')}/out/_checkpoint/state/0/[0-9]*")
    assert 0 < len(stores) <= max(incremental.LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(many_partitions)
