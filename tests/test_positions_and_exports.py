"""Positions over a whole table, single-file exports and wide tables that refuse repeated names."""

import os

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import oracle
from trialspark.operators.reshape import to_wide
from trialspark.operators.sampling import number_all
from trialspark.plans import marker, positional, stroop
from trialspark.session import shared_dir
from trialspark.sources.versioned import current_version


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_positions_do_not_depend_on_partitions(spark, partitions):
    rows = spark.range(1000).select(F.pmod(F.xxhash64("id"), F.lit(400)).alias("key"), "id").repartition(partitions)
    got = number_all(rows, ["key", "id"], "place").toPandas().sort_values("place")
    assert list(got["place"]) == list(range(1, 1001))
    assert got[["key", "id"]].apply(tuple, axis=1).is_monotonic_increasing
    assert number_all(rows.limit(0), ["key", "id"], "place").count() == 0


def test_pair_row_numbers(spark, odd_dir):
    got = stroop.stroop_pair_row_numbers(spark, odd_dir).toPandas()
    pairs = stroop.stroop_trial_pairs(spark, odd_dir).select("subject", "session", "k").toPandas()
    want = pairs.sort_values(["subject", "session", "k"]).reset_index(drop=True)
    want.insert(0, "rowid", range(1, len(want) + 1))
    subjects = sorted({r["subject"] for r in stroop.session_trials(spark, odd_dir).select("subject").distinct().collect()})
    want.insert(1, "subj_num", want["subject"].map({s: i for i, s in enumerate(subjects, 1)}))
    assert oracle.diff_frames(got, want, 0) is None


def test_a_repeated_name_fails_the_wide_table(spark):
    rows = [("f1", "a", 1.0), ("f1", "b", None), ("f2", "a", 2.0)]
    schema = "unit string, name string, value double"
    wide = to_wide(spark.createDataFrame(rows, schema), ["unit"], "name", "value", ["b", "a"])
    assert {tuple(r) for r in wide.collect()} == {("f1", None, 1.0), ("f2", None, 2.0)}
    with pytest.raises(PySparkException, match="two values of a"):
        to_wide(spark.createDataFrame([*rows, ("f2", "a", None)], schema), ["unit"], "name", "value", ["b", "a"]).collect()


def test_marker_scores_csv_export(spark, odd_dir):
    got = marker.marker_scores_csv_export(spark, odd_dir).toPandas()
    folder = current_version(spark, f"{shared_dir(spark)}/trialspark/tables/marker_scores_csv").removeprefix("file:")
    for name, table in (("Everything.csv", marker.marker_scores_wide), ("Split.csv", marker.marker_split_scores_wide)):
        wide = table(spark, odd_dir).toPandas().sort_values("source_file").drop(columns="source_file").reset_index(drop=True)
        read = pd.read_csv(os.path.join(folder, name), dtype={"participant": str})
        assert list(read.columns) == list(wide.columns) and read.columns[0] == "participant"
        none = lambda df: df.astype(object).where(df.notna(), None)
        pd.testing.assert_frame_equal(none(read), none(wide))
        wide.insert(0, "line", range(1, len(wide) + 1))
        long = wide.melt(id_vars=["line", "participant"], var_name="column_name")
        long["column_no"] = long["column_name"].map({c: i for i, c in enumerate(read.columns, 1)})
        part = got[got["csv_file"] == name].drop(columns="csv_file")
        assert oracle.diff_frames(part, long[list(part.columns)], 0) is None


def test_a_second_export_replaces_the_first(spark, small_dir):
    folder = f"{shared_dir(spark)}/trialspark/tables/positional_scores_csv"
    written = [positional.scores_csv_export(spark, small_dir).count() for _ in range(2)]
    assert written[0] == written[1] == positional.positional_scores(spark, small_dir).count()
    lines = pd.read_csv(current_version(spark, folder).removeprefix("file:") + "/Everything.csv")
    assert list(lines.columns) == ["Filename", *positional.SCORE_COLUMNS]
    assert len(lines) == written[0] and lines["Filename"].is_monotonic_increasing
