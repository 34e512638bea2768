"""Jobs that answer questions about the studies, against NumPy and pandas on the same tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialspark.operators import bootstrap
from trialspark.plans import marker, stroop, studies


def test_cleaning_sensitivity(spark, odd_dir):
    got = marker.marker_cleaning_sensitivity(spark, odd_dir).toPandas().set_index(["rule", "cell_key", "measure"]).sort_index()
    assert got.index.is_unique
    none, standard, every = (got.loc[rule] for rule in ("none", "standard", "all_tasks"))
    assert none.index.equals(standard.index) and none.index.equals(every.index)
    assert (standard["n_rows"] <= none["n_rows"]).all() and (every["n_rows"] <= none["n_rows"]).all()

    scores = marker.participant_scores(spark, odd_dir).toPandas()
    want = scores.groupby(["cell_key", "measure"])["value"].agg(["count", "mean", "std"]).reindex(standard.index)
    assert (standard["n_files"] == want["count"].fillna(0)).all()
    np.testing.assert_allclose(standard["mean_value"].astype(float), want["mean"], rtol=1e-9)
    np.testing.assert_allclose(standard["sd_value"].astype(float), want["std"], rtol=1e-7, atol=1e-9)

    # The strictest rule, worked out from the published flags.
    flags = marker.marker_outlier_flags(spark, odd_dir).where("not (coalesce(flag_rt, false) or coalesce(flag_overestimation, false) "
                                                              "or coalesce(flag_error_degrees, false))").select("row_id")
    kept = marker.harmonized_trials(spark, odd_dir).join(flags, "row_id", "left_semi")
    per_file = marker.cells_to_scores(marker.summarize_marker_cells(kept), count_col="n_rows").toPandas()
    rows = per_file.groupby(["cell_key", "measure"])["n_rows"].sum().reindex(every.index).fillna(0)
    assert (every["n_rows"] == rows).all()
    both = per_file.merge(scores, on=["source_file", "cell_key", "measure"]).dropna(subset=["value_x", "value_y"])
    for key, group in both.groupby(["cell_key", "measure"]):
        r = every.loc[key, "r_standard"]
        if len(group) < 3 or np.ptp(group["value_x"]) < 1e-9 or np.ptp(group["value_y"]) < 1e-9:
            assert pd.isna(r)
        else:
            assert r == pytest.approx(np.corrcoef(group["value_x"], group["value_y"])[0, 1], abs=1e-7)


def test_score_percentiles(spark, odd_dir):
    got = studies.participant_score_percentiles(spark, odd_dir).toPandas()
    assert not got.duplicated(["participant", "study", "score"]).any()
    assert len(got) == studies.scores_of_participants(spark, odd_dir).count() > 0
    for _, group in got.groupby(["study", "score"]):
        near = group["value"].round(9)
        assert (group["n"] == len(group)).all()
        np.testing.assert_allclose(group["percentile"], 100 * (near.rank() - 0.5) / len(group), atol=1e-9)
        if near.nunique() > 1:
            np.testing.assert_allclose(group["z"].astype(float), (group["value"] - group["value"].mean()) / group["value"].std(), rtol=1e-6, atol=1e-9)
        else:
            assert group["z"].isna().all()


def _agreement(x, y):
    """The average-measure agreement coefficient from its mean squares."""
    table = np.stack([x, y], axis=1)
    n, grand = len(x), table.mean()
    units = 2 * ((table.mean(axis=1) - grand) ** 2).sum() / (n - 1)
    occasions = n * ((table.mean(axis=0) - grand) ** 2).sum()
    errors = (((table - grand) ** 2).sum() - units * (n - 1) - occasions) / (n - 1)
    return (units - errors) / (units + (occasions - errors) / n)


@pytest.mark.parametrize("part_units", [20_000, 12])
def test_bootstrap_intervals(spark, monkeypatch, part_units):
    monkeypatch.setattr(bootstrap, "PART_UNITS", part_units)
    random = np.random.default_rng(4)
    x = random.normal(100, 20, 60)
    y = 0.7 * x + random.normal(35, 12, 60)
    rows = [(f"s{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))] + [("alone", 1.0, None), (None, None, 2.0)]
    pairs = spark.createDataFrame(rows, "subject string, a double, b double")
    got = {r["statistic"]: r for r in bootstrap.bootstrap_agreement(pairs, "subject", "a", "b").collect()}
    again = {r["statistic"]: r for r in bootstrap.bootstrap_agreement(pairs.repartition(3), "subject", "a", "b").collect()}
    draws = random.integers(0, 60, (20_000, 60))
    for name, statistic in (("icc", _agreement), ("pearson", lambda a, b: np.corrcoef(a, b)[0, 1])):
        row, values = got[name], np.array([statistic(x[d], y[d]) for d in draws])
        assert row["n"] == 60 and row["estimate"] == pytest.approx(statistic(x, y), abs=1e-9)
        assert np.quantile(values, 0.015) <= row["conf_low"] <= np.quantile(values, 0.035)
        assert np.quantile(values, 0.965) <= row["conf_high"] <= np.quantile(values, 0.985)
        assert again[name]["conf_low"] == pytest.approx(row["conf_low"], abs=1e-9)


def test_bootstrap_without_enough_pairs(spark):
    for rows in ([], [("a", 1.0, 2.0), ("b", 2.0, 1.0)], [(c, 1.0, 1.0) for c in "abcd"]):
        got = bootstrap.bootstrap_agreement(spark.createDataFrame(rows, "subject string, a double, b double"), "subject", "a", "b").collect()
        assert sorted(r["statistic"] for r in got) == ["icc", "pearson"]
        assert all(r["n"] == len(rows) and r["estimate"] is None and r["conf_low"] is None for r in got)


def test_bootstrap_estimates_are_those_of_the_report(spark, small_dir):
    got = {r["statistic"]: r for r in stroop.retest_bootstrap(spark, small_dir, resamples=200).collect()}
    assert got["icc"]["estimate"] == pytest.approx(stroop.retest_icc(spark, small_dir).first()["value"], abs=1e-9)
    assert got["pearson"]["estimate"] == pytest.approx(stroop.retest_correlation_test(spark, small_dir).first()["estimate"], abs=1e-9)


def test_reliability_by_length(spark, small_dir):
    got = stroop.stroop_reliability_by_length(spark, small_dir, permutations=1000).toPandas()
    trials = stroop.session_trials(spark, small_dir).where(F.col("rt").isNotNull() & F.col("condition").isin(0, 2)).toPandas()
    assert len(got) == 4 * stroop.session_trials(spark, small_dir).select("session").distinct().count()
    random = np.random.default_rng(2)
    for (session, length), row in got.set_index(["session", "trials_per_condition"]).iterrows():
        people = [[g.loc[g["condition"] == c, "rt"].to_numpy() for c in (0, 2)]
                  for _, g in trials[trials["session"] == session].groupby("subject")]
        people = [p for p in people if min(map(len, p)) >= 40]
        assert row["n"] == len(people)
        if len(people) < 3:
            assert pd.isna(row["reliability"])
            continue
        found = []
        for _ in range(1000):
            halves = [[random.permutation(c)[:2 * length].reshape(2, length).mean(axis=1) for c in p] for p in people]
            one, two = np.array([b - a for a, b in halves]).T
            found.append(np.corrcoef(one, two)[0, 1])
        assert row["reliability"] == pytest.approx(np.mean(found), abs=0.05)
