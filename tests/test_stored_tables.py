"""Tables in buckets, and streams that stop and go on, against the same work done at once."""

import glob

import pytest
from pyspark.sql import functions as F

import oracle
from trialspark.plans import marker, stroop
from trialspark.session import new_run_dir
from trialspark.sources.bucketed import bucket_folders, bucket_of, merge_rows, read_buckets
from trialspark.sources.tables import read_table
from trialspark.streaming import incremental

SCHEMA = "file string, part int, value double"


def test_a_merge_leaves_other_buckets_alone(spark):
    home = new_run_dir(spark, "bucket-test")
    rows = [(f"f{i}", part, i + part / 10) for i in range(60) for part in range(3)]
    first = spark.createDataFrame(rows, SCHEMA)
    merge_rows(first, first.select("file").distinct(), home, buckets=16)
    before = bucket_folders(spark, home)
    update, touched = [("f3", 0, -1.0), ("new", 0, -2.0)], [("f3",), ("f4",), ("new",)]
    for _ in range(2):
        merge_rows(spark.createDataFrame(update, SCHEMA), spark.createDataFrame(touched, "file string"), home, buckets=16)
    keys = {k for k, in touched}
    want = {r for r in rows if r[0] not in keys} | set(update)
    assert {tuple(r) for r in read_buckets(spark, home, SCHEMA).collect()} == want
    changed = {r[0] for r in spark.createDataFrame(touched, "file string").select(bucket_of(["file"], 16)).collect()}
    after = bucket_folders(spark, home)
    assert {b for b in before if after[b] != before[b]} == changed & set(before) and len(changed) < len(before)


def test_nothing_touched_changes_nothing(spark):
    home, none = new_run_dir(spark, "bucket-test"), spark.createDataFrame([], SCHEMA)
    merge_rows(none, none.select("file"), home)
    assert read_buckets(spark, home, SCHEMA).count() == 0


def test_late_files_replace_their_scores(spark, odd_dir):
    got = marker.marker_reprocess_late_files(spark, odd_dir).toPandas()
    want = marker.marker_participant_scores(spark, odd_dir).toPandas()
    assert oracle.diff_frames(got, want, 1e-12) is None


STREAMS = [
    ("marker_trials", incremental.ingest_marker_lines, marker.marker_harmonized_trials),
    ("marker_trials", incremental.incremental_marker_scores, marker.marker_participant_scores),
    ("session_trials", incremental.incremental_effects, stroop.stroop_effect_scores),
    ("session_trials", incremental.refreshing_retest_report, stroop.retest_report),
]


@pytest.mark.parametrize("table,job,at_once", STREAMS)
def test_a_stopped_stream_loses_and_doubles_nothing(spark, small_dir, monkeypatch, table, job, at_once):
    """The job fails after its second batch has been written but not committed, and then goes on with more files."""
    lines, home = read_table(spark, small_dir, table), new_run_dir(spark, "stream-test")
    file = "source_file" if table == "marker_trials" else "file_name"
    parts = [lines.where(F.pmod(F.crc32(file), F.lit(4)) == i) for i in range(4)]
    land = lambda part: part.coalesce(1).write.mode("append").parquet(f"{home}/landing")
    for part in (*parts[:3], parts[0]):
        land(part)
    run = incremental.run_available

    def stops(stream, checkpoint, handler, output_mode="append"):
        def handle(batch, batch_id):
            handler(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

        run(stream, checkpoint, handle, output_mode)

    monkeypatch.setattr(incremental, "run_available", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        job(incremental.read_stream(spark, f"{home}/landing", lines.schema), f"{home}/out")
    monkeypatch.undo()
    land(parts[3])
    got = job(incremental.read_stream(spark, f"{home}/landing", lines.schema), f"{home}/out").toPandas()
    assert len(glob.glob(f"{home.removeprefix('file:')}/out/_checkpoint/commits/[0-9]*")) >= 5
    assert oracle.diff_frames(got, at_once(spark, small_dir).toPandas()[list(got.columns)], 1e-9) is None
