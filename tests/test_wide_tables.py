"""Published wide body-map tables against widening the same scores in memory.

The writers score once into the shared folder and widen from that copy; the published table
must hold exactly the rows and columns that widening the scores directly gives, and a rerun
must publish a newer version without touching the older one.
"""

import tempfile

import oracle
from trialspark.plans import marker
from trialspark.sources.versioned import list_versions, read_current


def test_wide_scores_round_trip(spark, odd_dir):
    table_dir = tempfile.mkdtemp(prefix="wide-scores-")
    first = marker.write_wide_scores(spark, odd_dir, table_dir)
    got = spark.read.parquet(first)
    want = marker.widen_scores(marker.marker_participant_scores(spark, odd_dir))
    assert got.columns == want.columns
    assert got.columns[:2] == ["participant", "source_file"]
    assert oracle.diff_frames(got.toPandas(), want.toPandas(), 1e-12) is None

    second = marker.write_wide_scores(spark, odd_dir, table_dir)
    names = [v.rstrip("/").rsplit("/", 1)[1] for v in list_versions(spark, table_dir)]
    assert names[-2:] == [first.rsplit("/", 1)[1], second.rsplit("/", 1)[1]]
    assert read_current(spark, table_dir).count() == got.count()


def test_wide_split_scores_order(spark, small_dir):
    table_dir = tempfile.mkdtemp(prefix="wide-split-")
    got = spark.read.parquet(marker.write_wide_split_scores(spark, small_dir, table_dir))
    score_cols = got.columns[2:]
    halves = [c.rsplit(" ", 1)[1] for c in score_cols]
    assert score_cols and set(halves) == {"s1", "s2"}
    assert halves == sorted(halves), "every s1 column comes before every s2 column"
    files = marker.read_marker_lines(spark, small_dir).select("source_file").distinct().count()
    assert got.count() <= files


def test_registered_wide_tables(spark, small_dir):
    wide = marker.marker_scores_wide(spark, small_dir)
    scored = marker.marker_participant_scores(spark, small_dir).select("source_file").distinct()
    assert wide.columns[:2] == ["participant", "source_file"]
    assert wide.count() == scored.count()
    split = marker.marker_split_scores_wide(spark, small_dir)
    assert split.columns[:2] == ["participant", "source_file"]
    assert all(c.endswith((" s1", " s2")) for c in split.columns[2:])
