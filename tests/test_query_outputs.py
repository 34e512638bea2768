"""Jobs whose results plain SQL does not state, checked against an independent answer.

Wide tables against their long form, approximate statistics against exact ones, sampled halves
against the exact sizes the design asks for, and the export against what it wrote.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from trialspark.functions.columns import utc_month
from trialspark.plans import marker, positional, stroop, studies
from trialspark.session import shared_dir
from trialspark.sources.tables import read_table
from trialspark.sources.versioned import read_current


def test_positional_long_is_the_wide_table_melted(spark, odd_dir):
    wide = positional.positional_scores(spark, odd_dir).toPandas()
    long = positional.positional_scores_long(spark, odd_dir).toPandas()
    melted = wide.melt(id_vars=["Filename"], var_name="score", value_name="value")
    assert len(melted) == len(long)
    assert oracle.diff_frames(long, melted[list(long.columns)], 1e-12) is None


def test_scores_csv_export_writes_every_file_once(spark, small_dir):
    written = positional.scores_csv_export(spark, small_dir).toPandas()
    files = positional.positional_scores(spark, small_dir).select("Filename").toPandas()
    assert sorted(written["Filename"]) == sorted(files["Filename"])
    assert (written["rows_written"] == 1).all()


def test_study_stack_holds_both_studies_whole(spark, odd_dir):
    stack = studies.study_scores_stack(spark, odd_dir)
    counts = {r["study"]: r["count"] for r in stack.groupBy("study").count().collect()}
    assert counts["bodymap"] == marker.marker_participant_scores(spark, odd_dir).count()
    assert counts["insight"] == positional.positional_scores_long(spark, odd_dir).count()


def test_approx_rt_quantiles_within_rank_error(spark, small_dir):
    got = marker.approx_rt_quantiles(spark, small_dir).toPandas()
    trials = (marker.marker_harmonized_trials(spark, small_dir)
              .filter(F.col("rt").isNotNull()).select("task", "rt").toPandas())
    for _, row in got.iterrows():
        values = np.sort(trials.loc[trials["task"] == row["task"], "rt"].to_numpy())
        n = len(values)
        assert row["n"] == n
        slack = int(np.ceil(n / 10_000)) + 1
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert row[col] in set(values)
            rank = np.searchsorted(values, row[col], side="right")
            assert abs(rank - np.ceil(p * n)) <= slack, (row["task"], col, rank, p * n)


def test_approx_distinct_participants_within_two_percent(spark, odd_dir):
    got = studies.approx_distinct_participants(spark, odd_dir).toPandas()
    exact = []
    for study, table in (("bodymap", "marker_trials"), ("insight", "positional_trials")):
        lines = read_table(spark, odd_dir, table, ["participant", "received_at"])
        code = marker.trim_code(F.col("participant"))
        exact.append(lines.select(F.lit(study).alias("study"),
                                  utc_month(F.col("received_at")).alias("month"),
                                  code.alias("code"))
                     .filter(F.col("code").isNotNull() & (F.col("code") != ""))
                     .groupBy("study", "month").agg(F.countDistinct("code").alias("exact"))
                     .toPandas())
    both = got.merge(pd.concat(exact), on=["study", "month"], how="outer")
    assert both["n_codes"].notna().all() and both["exact"].notna().all()
    assert ((both["n_codes"] - both["exact"]).abs() <= 0.02 * both["exact"] + 1e-9).all()


def test_marker_split_halves_have_exact_sizes(spark, odd_dir):
    split = marker.marker_split_scores(spark, odd_dir).toPandas()
    cells = marker.marker_cell_summary(spark, odd_dir).toPandas()
    cells = cells[cells["cell_key"].notna()][["source_file", "cell_key", "n_rows"]]
    sizes = (split.groupby(["source_file", "cell_key", "half"])["n_trials"].first()
             .unstack("half").fillna(0).reset_index())
    both = sizes.merge(cells, on=["source_file", "cell_key"], how="inner")
    assert len(both) == len(sizes)
    first = np.round(both["n_rows"] / 2.0)   # NumPy rounds halves to even, as the design asks
    assert (both[1] == first).all()
    assert (both[1] + both[2] == both["n_rows"]).all()


def test_stratified_half_sample_sizes(spark, odd_dir):
    sample = stroop.stratified_half_sample(spark, odd_dir).toPandas()
    keys = ["subject", "session", "condition"]
    per = sample.groupby(keys).agg(m=("row_id", "size"), size=("stratum_size", "first"),
                                   first=("half", lambda h: int((h == 1).sum())))
    assert (per["m"] == per["size"]).all()
    assert (per["first"] == np.round(per["size"] / 2.0)).all()
    assert sample["row_id"].is_unique
    trials = stroop.session_trials(spark, odd_dir).count()
    assert len(sample) == trials


def _effects(spark, base):
    return stroop.stroop_effect_scores(spark, base).toPandas()


def test_effect_t_test_against_numpy(spark, small_dir):
    got = stroop.effect_t_test(spark, small_dir).toPandas().set_index("session")
    effects = _effects(spark, small_dir)
    for session, grp in effects.groupby("session"):
        x = grp["effect"].dropna().to_numpy()
        n, mean, sd = len(x), x.mean(), x.std(ddof=1)
        row = got.loc[session]
        assert np.isclose(row["estimate"], mean, rtol=1e-9)
        assert np.isclose(row["statistic"], mean / (sd / np.sqrt(n)), rtol=1e-9)
        assert row["df"] == n - 1
        assert row["conf_low"] < mean < row["conf_high"]
        assert np.isclose(row["conf_high"] - mean, mean - row["conf_low"], rtol=1e-9)
        assert (row["p_value"] < 0.05) == (row["conf_low"] > 0 or row["conf_high"] < 0)


def test_retest_correlation_against_numpy(spark, small_dir):
    row = stroop.retest_correlation_test(spark, small_dir).first().asDict()
    wide = _effects(spark, small_dir).pivot(index="subject", columns="session",
                                            values="effect").dropna()
    x, y = wide[1].to_numpy(), wide[2].to_numpy()
    n = len(x)
    r = np.corrcoef(x, y)[0, 1]
    assert np.isclose(row["estimate"], r, rtol=1e-9)
    assert row["df"] == n - 2
    assert np.isclose(row["statistic"], r * np.sqrt((n - 2) / (1 - r * r)), rtol=1e-9)
    half = 1.959963984540054 / np.sqrt(n - 3)   # standard normal 97.5% point
    assert np.isclose(row["conf_low"], np.tanh(np.arctanh(r) - half), rtol=1e-7)
    assert np.isclose(row["conf_high"], np.tanh(np.arctanh(r) + half), rtol=1e-7)


def test_condition_effects_against_numpy(spark, odd_dir):
    got = marker.marker_condition_effects(spark, odd_dir).toPandas().set_index(["contrast", "measure"])
    assert len(got) == 6
    wide = marker.marker_scores_by_participant(spark, odd_dir).toPandas().pivot(
        index=["participant", "measure"], columns="cell_key", values="mean_value").reset_index("measure")
    levels = {(c, r): wide[f"Navon - {c}-{r}"] for c in ("conflicting", "consistent") for r in ("big", "small")}
    effects = {
        "congruence": (levels["conflicting", "big"] + levels["conflicting", "small"]
                       - levels["consistent", "big"] - levels["consistent", "small"]) / 2,
        "report": (levels["conflicting", "small"] + levels["consistent", "small"]
                   - levels["conflicting", "big"] - levels["consistent", "big"]) / 2,
        "subcond": wide["OBW - object"] - wide["OBW - none"]}
    for (contrast, measure), row in got.iterrows():
        x = effects[contrast][wide["measure"] == measure].dropna().to_numpy()
        assert row["n"] == len(x) > 2
        assert np.isclose(row["estimate"], x.mean()) and np.isclose(row["sd"], x.std(ddof=1))
        assert np.isclose(row["statistic"], x.mean() / (x.std(ddof=1) / np.sqrt(len(x))))


def test_score_correlations_against_pandas(spark, odd_dir):
    got = studies.study_score_correlations(spark, odd_dir).toPandas()
    stack = studies.study_scores_stack(spark, odd_dir).toPandas().dropna(subset=["participant", "value"])
    stack["participant"] = stack["participant"].str.strip()
    wide = stack[stack["participant"] != ""].pivot_table(
        index="participant", columns=["study", "score"], values="value", aggfunc="mean")
    scores = sorted(wide.columns)
    assert len(got) == len(scores) * (len(scores) - 1) // 2
    for row in got.itertuples():
        a, b = (row.study_a, row.score_a), (row.study_b, row.score_b)
        assert a < b
        both = wide[[a, b]].dropna()
        assert row.n == len(both)
        if len(both) < 3 or (both.max() - both.min()).min() < 1e-9:
            assert np.isnan(row.r)
        else:
            assert np.isclose(row.r, np.corrcoef(both[a], both[b])[0, 1], atol=1e-9)


def test_strict_scores_publish_all_files_or_none(spark, small_dir, tmp_path):
    missing = positional.positional_missing_cells(spark, small_dir).toPandas()
    report = positional.positional_scores_strict(spark, small_dir).toPandas()
    listed = {f: sorted(c) for f, c in missing.groupby("source_file")["cell_key"]}
    assert {r.source_file: list(r.missing_cells) for r in report.itertuples() if len(r.missing_cells)} == listed
    assert (report["published"] == (not listed)).all()

    lines = read_table(spark, small_dir, "positional_trials")
    lines.filter(~F.col("source_file").isin(list(listed))).write.parquet(str(tmp_path / "positional_trials.parquet"))
    whole = positional.positional_scores_strict(spark, str(tmp_path)).toPandas()
    assert whole["published"].all() and len(whole) == len(report) - len(listed)
    table = read_current(spark, f"{shared_dir(spark)}/trialspark/tables/positional_scores")
    assert sorted(r["Filename"] for r in table.collect()) == sorted(whole["source_file"])


@pytest.mark.parametrize("scale", ["odd_dir", "small_dir"])
def test_conflict_adaptation_against_plain_python(spark, request, scale):
    base = request.getfixturevalue(scale)
    trials = [r for r in stroop.session_trials(spark, base).collect() if r.trial is not None]
    runs, adapted = {}, {}
    for r in sorted(trials, key=lambda r: (r.trial, r.row_id)):
        runs.setdefault((r.session, r.subject), []).append(r)
    for (session, _), run in runs.items():
        rts = {}
        for last, now in zip(run, run[1:]):
            if (now.rt is not None and now.block is not None and last.block == now.block and last.trial == now.trial - 1
                    and {last.condition, now.condition} <= {0, 2}):
                rts.setdefault((last.condition, now.condition), []).append(now.rt)
        if len(rts) == 4:
            m = {k: np.mean(v) for k, v in rts.items()}
            adapted.setdefault(session, []).append((m[0, 2] - m[0, 0], m[2, 2] - m[2, 0]))
    got = {r.session: r for r in stroop.stroop_conflict_adaptation(spark, base).collect()}
    assert set(got) == set(adapted) and got
    for session, effects in adapted.items():
        x, r = np.array(effects), got[session]
        change = x[:, 0] - x[:, 1]
        assert r.n == len(x) and r.df == len(x) - 1
        want = [*x.mean(axis=0), change.mean(), change.std(ddof=1), change.mean() / change.std(ddof=1) * len(x) ** 0.5]
        assert np.allclose([r.after_congruent, r.after_incongruent, r.estimate, r.sd, r.statistic], want)
        assert r.conf_low < r.estimate < r.conf_high
