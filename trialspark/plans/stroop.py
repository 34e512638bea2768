"""Stroop test-retest study: ingest, effect scores and the test-retest report.

Each subject did the Stroop task twice, about three weeks apart; every session is one headerless
file named ``stroop_<subject>_<session>.csv``.  The jobs tag every trial with subject and session
from the file name, compute each subject's interference effect (incongruent minus congruent mean
reaction time) per session, and then describe, test and correlate those effects across sessions.

All work is keyed by subject (and session): the effect scores are one hash aggregate, and every
test is a further aggregate over the scores, so no stage holds more than one subject's trials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialspark.functions.columns import round_even
from trialspark.operators.bootstrap import bootstrap_agreement
from trialspark.operators.inference import (ICC_COLUMNS, correlation_test, icc_agreement,
                                            t_test)
from trialspark.operators.pooled import fit_pooled
from trialspark.operators.sampling import exact_half_label, number_all, pair_by_ordinal, seeded_key
from trialspark.operators.splithalf import SplitHalfSpec, split_half
from trialspark.operators.summarize import condition_contrast, describe_scores, pearson
from trialspark.session import new_run_dir, shared_dir
from trialspark.sources.csv_io import list_run_files, scan_headerless_csv
from trialspark.sources.tables import SESSION_TRIALS, distinct_lines, read_table
from trialspark.sources.versioned import publish_version

# Congruent, neutral and incongruent condition codes.
CONGRUENT, NEUTRAL, INCONGRUENT = 0, 1, 2
# File base name: subject code between 'stroop_' and the last '_', then the session digit.
FILE_PATTERN = r"^stroop_(.+)_([12])\.csv$"
HALF_SEED = 1234

_RAW = ["row_id", "file_name", "Block", "Trial", "Condition", "Correct", "RT"]
#: The fields of a session file, which has no header.
SESSION_FILE_SCHEMA = "Block int, Trial int, Unused string, Condition int, Correct int, RT double"
TRIAL_COLUMNS = ["row_id", "subject", "session", "block", "trial", "condition", "correct", "rt"]


def base_name(path: Column) -> Column:
    """The last path component of a file name."""
    return F.substring_index(path, "/", -1)


def _fits(name: Column) -> Column:
    return name.rlike(FILE_PATTERN)


def subject_of(path: Column) -> Column:
    """Subject code from a session file name; null when the name does not fit the pattern.

    A fitting name is ``stroop_`` + subject + ``_<digit>.csv``, so once the pattern is checked
    the subject is plain substring arithmetic (one regular expression per line, not three).
    """
    name = base_name(path)
    return F.when(_fits(name), name.substr(F.lit(8), F.length(name) - F.lit(13)))


def session_of(path: Column) -> Column:
    """Session number (1 or 2) from a session file name; null when the name does not fit."""
    name = base_name(path)
    return F.when(_fits(name), name.substr(F.length(name) - F.lit(4), F.lit(1)).cast("int"))


def read_session_lines(spark: SparkSession, base_dir: str, extra: list[str] | None = None
                       ) -> DataFrame:
    """Distinct session lines (one per row_id) with the columns the analyses read."""
    cols = _RAW + [c for c in (extra or []) if c not in _RAW]
    return distinct_lines(read_table(spark, base_dir, SESSION_TRIALS, cols), unit="file_name")


def tag_trials(lines: DataFrame) -> DataFrame:
    """Trials of well-named files with subject and session; other columns renamed to lower case."""
    fname = F.col("file_name")
    return (lines.withColumn("subject", subject_of(fname))
            .withColumn("session", session_of(fname))
            .filter(F.col("subject").isNotNull())
            .select("row_id", "subject", "session",
                    F.col("Block").alias("block"), F.col("Trial").alias("trial"),
                    F.col("Condition").alias("condition"), F.col("Correct").alias("correct"),
                    F.col("RT").alias("rt")))


def session_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean trial table: one row per distinct line of a well-named session file.

    Lines are tagged first and de-duplicated while shuffled by subject, so every later step
    keyed by subject (effects per subject and session, cell summaries, subject windows, model
    sums) finds its rows in place and the trial table crosses the network once.  A subject has
    at most two files of a few hundred lines, so the partitions stay even.
    """
    raw = read_table(spark, base_dir, SESSION_TRIALS, _RAW)
    return distinct_lines(tag_trials(raw), unit="subject")


def badly_named_files(lines: DataFrame) -> DataFrame:
    """Files whose name yields no subject or session, with their line counts."""
    return (lines.filter(subject_of(F.col("file_name")).isNull())
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")))


def session_file_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subject's session-1 and session-2 file and its line count; null where absent."""
    trials = read_session_lines(spark, base_dir).withColumn(
        "subject", subject_of(F.col("file_name"))).withColumn(
        "session", session_of(F.col("file_name"))).filter(F.col("subject").isNotNull())
    s1, s2 = F.col("session") == 1, F.col("session") == 2
    return trials.groupBy("subject").agg(
        F.max(F.when(s1, F.col("file_name"))).alias("file_t1"),
        F.max(F.when(s2, F.col("file_name"))).alias("file_t2"),
        F.count(F.when(s1, F.lit(1))).alias("n_t1"),
        F.count(F.when(s2, F.lit(1))).alias("n_t2"))


def subjects_missing_session(pairs: DataFrame) -> DataFrame:
    """Subjects with only one of the two sessions."""
    return pairs.filter(F.col("file_t1").isNull() | F.col("file_t2").isNull())


def session_trials_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, tag and publish the trial table, quarantine badly named files, report lone sessions.

    The three outputs are written as fresh versions under the shared folder; the returned table
    is the published trial table read back.
    """
    lines = read_session_lines(spark, base_dir)
    run = new_run_dir(spark, "session_trials_ingest")
    trial_path = publish_version(tag_trials(lines), f"{run}/trials")
    publish_version(badly_named_files(lines), f"{run}/quarantine")
    publish_version(subjects_missing_session(session_file_pairs(spark, base_dir)),
                    f"{run}/missing_session")
    return spark.read.parquet(trial_path).select(*TRIAL_COLUMNS)


def stroop_condition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subject, session and condition: trials, correct trials, missing RTs and mean RT."""
    trials = session_trials(spark, base_dir)
    return trials.groupBy("subject", "session", "condition").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count(F.when(F.col("correct") == 1, F.lit(1))).alias("n_correct"),
        F.count(F.when(F.col("rt").isNull(), F.lit(1))).alias("n_missing_rt"),
        F.avg("rt").alias("mean_rt"))


def trial_sequence_check(lines: DataFrame) -> DataFrame:
    """Per file: trial count, largest trial number, repeated, missing and null trial numbers.

    Two aggregates: lines per (file, trial number), then per file.  Numbers 1..max that no line
    holds are the max minus the distinct numbers at or above 1 (all are at most the max).
    """
    per_number = lines.groupBy("file_name", "Trial").agg(F.count(F.lit(1)).alias("_c"))
    trial, c = F.col("Trial"), F.col("_c")
    out = per_number.groupBy("file_name").agg(
        F.sum(c).alias("n_trials"),
        F.max(trial).alias("max_trial"),
        F.count(F.when(trial.isNotNull() & (c > 1), F.lit(1))).alias("repeated_trials"),
        F.count(F.when(trial >= 1, F.lit(1))).alias("_present"),
        F.coalesce(F.sum(F.when(trial.isNull(), c)), F.lit(0)).alias("null_trials"))
    missing = F.when(F.col("max_trial") >= 1, F.col("max_trial") - F.col("_present")).otherwise(0)
    out = out.withColumn("missing_trials", missing.cast("long"))
    valid = ((F.col("repeated_trials") == 0) & (F.col("missing_trials") == 0)
             & (F.col("null_trials") == 0))
    return out.select("file_name", F.col("n_trials").cast("long"), "max_trial",
                      "repeated_trials", "missing_trials",
                      F.col("null_trials").cast("long"), valid.alias("valid"))


def session_trial_sequence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every file's trial numbering and quarantine the files that fail.

    The failing files are written to a fresh quarantine folder under the shared folder.
    """
    checks = trial_sequence_check(read_session_lines(spark, base_dir))
    path = publish_version(checks, new_run_dir(spark, "session_trial_sequence_check") + "/all")
    checked = spark.read.parquet(path)
    publish_version(checked.filter(~F.col("valid")),
                    new_run_dir(spark, "session_trial_sequence_check") + "/quarantine")
    return checked


# --------------------------------------------------------------------------------------------
# Effect scores and the test-retest analyses
# --------------------------------------------------------------------------------------------

def effect_scores(trials: DataFrame) -> DataFrame:
    """Incongruent minus congruent mean RT per subject and session, errors included.

    A missing RT in either condition, or a condition with no trials, makes the effect missing.
    """
    return condition_contrast(trials, ["subject", "session"], "condition", "rt",
                              INCONGRUENT, CONGRUENT, name="effect", skip_nulls=False)


def stroop_effect_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subject's Stroop effect in every session present."""
    return effect_scores(session_trials(spark, base_dir))


def effects_of_session_files(spark: SparkSession, folder: str) -> DataFrame:
    """The effects from a folder of raw session files: headerless CSVs named by subject and session.

    Files whose name yields no subject or session are listed in a quarantine table under the shared folder.
    """
    files = list_run_files(spark, folder)
    publish_version(files.filter(subject_of(F.col("file_name")).isNull()),
                    f"{shared_dir(spark)}/trialspark/tables/badly_named_session_files")
    lines = scan_headerless_csv(spark, folder, schema=SESSION_FILE_SCHEMA)
    return effect_scores(tag_trials(lines.withColumn("row_id", F.col("row_pos").cast("long"))))


def effect_descriptives_of(effects: DataFrame) -> DataFrame:
    return describe_scores(effects, ["session"], "effect", skip_nulls=False)


def effect_descriptives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: subjects, mean and sample SD of the effects (missing if any effect is)."""
    return effect_descriptives_of(stroop_effect_scores(spark, base_dir))


def effect_descriptives_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """The descriptives rounded to three decimals, halves to even, for display only."""
    d = effect_descriptives(spark, base_dir)
    return d.select("session", "n", round_even(F.col("mean"), 3).alias("mean"),
                    round_even(F.col("sd"), 3).alias("sd"))


def effect_t_test_of(effects: DataFrame) -> DataFrame:
    return t_test(effects, "effect", by=["session"])


def effect_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session, a two-sided one-sample t-test of the effects against zero."""
    return effect_t_test_of(stroop_effect_scores(spark, base_dir))


def retest_wide_of(effects: DataFrame) -> DataFrame:
    """One row per subject with its session-1 and session-2 effects side by side."""
    wide = effects.groupBy("subject").agg(
        F.max(F.when(F.col("session") == 1, F.col("effect"))).alias("Stroop_T1"),
        F.max(F.when(F.col("session") == 2, F.col("effect"))).alias("Stroop_T2"))
    return wide.select("subject", F.lit("No").alias("pooled"),
                       F.lit("Sample Mean").alias("Replication"), "Stroop_T1", "Stroop_T2")


def retest_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effects spread to a column per session, tagged as unpooled sample means."""
    return retest_wide_of(stroop_effect_scores(spark, base_dir))


def effects_with_noise(trials: DataFrame) -> DataFrame:
    """Each subject's effects ``y1`` and ``y2`` in both sessions and the variance of their trial noise, ``v1`` and ``v2``.

    An effect is left out if it is missing, rests on fewer than two trials of a condition, or has no noise.
    """
    noise = F.lit(0.0)
    for code in (CONGRUENT, INCONGRUENT):
        rt = F.when(F.col("condition") == code, F.col("rt"))
        noise = noise + F.when(F.count(rt) > 1, F.var_samp(rt) / F.count(rt))
    per_session = (effect_scores(trials).join(trials.groupBy("subject", "session").agg(noise.alias("noise")), ["subject", "session"])
                   .where("effect is not null and noise > 0"))
    one, two = F.col("session") == 1, F.col("session") == 2
    return per_session.groupBy("subject").agg(
        F.max(F.when(one, F.col("effect"))).alias("y1"), F.max(F.when(one, F.col("noise"))).alias("v1"),
        F.max(F.when(two, F.col("effect"))).alias("y2"), F.max(F.when(two, F.col("noise"))).alias("v2"))


def retest_pooled_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly true effects correlate between sessions once trial noise is taken out.

    Each subject's expected true effects, in the columns of :func:`retest_wide` and tagged as pooled, are
    published as a table under the shared folder.
    """
    fit, expected = fit_pooled(effects_with_noise(session_trials(spark, base_dir)))
    publish_version(expected.select("subject", F.lit("Yes").alias("pooled"), F.lit("Expected True Effect").alias("Replication"),
                                    F.col("true1").alias("Stroop_T1"), F.col("true2").alias("Stroop_T2")),
                    f"{shared_dir(spark)}/trialspark/tables/retest_pooled")
    return spark.createDataFrame(
        [(fit.n_units, *fit.means, *fit.spreads, fit.correlation, fit.log_likelihood)],
        "n_subjects bigint, mean_t1 double, mean_t2 double, sd_t1 double, sd_t2 double, correlation double, log_likelihood double")


def retest_correlation_of(effects: DataFrame) -> DataFrame:
    return correlation_test(retest_wide_of(effects), "Stroop_T1", "Stroop_T2")


def retest_correlation_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson test of session-1 against session-2 effects over complete subjects."""
    return retest_correlation_of(stroop_effect_scores(spark, base_dir))


def retest_icc_of(effects: DataFrame, ci_basis: str = "single") -> DataFrame:
    return icc_agreement(effects, "subject", "session", "effect", ci_basis=ci_basis)


def retest_icc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average-measure agreement ICC of the effects across the two sessions."""
    return retest_icc_of(stroop_effect_scores(spark, base_dir))


def retest_icc_average_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same ICC with its interval built from the average-measure coefficient itself."""
    icc = retest_icc_of(stroop_effect_scores(spark, base_dir), ci_basis="average")
    return icc.drop("r0")


def retest_bootstrap(spark: SparkSession, base_dir: str, resamples: int = 5000, seed: int = HALF_SEED) -> DataFrame:
    """Agreement and correlation of the two sessions' effects, with intervals from resampled subjects.

    The intervals assume no normal distribution.  ``icc`` is the coefficient of :func:`retest_icc`, ``pearson`` that of
    :func:`retest_correlation_test`.
    """
    return bootstrap_agreement(retest_wide(spark, base_dir), "subject", "Stroop_T1", "Stroop_T2", resamples, seed)


def _long(df: DataFrame, analysis: str, session: Column, statistics: list[str]) -> DataFrame:
    stacked = df.select(session.cast("int").alias("session"),
                        *[F.col(s).cast("double").alias(s) for s in statistics])
    return stacked.unpivot(["session"], statistics, "statistic", "value").select(
        F.lit(analysis).alias("analysis"), "session", "statistic", "value")


def report_of(effects: DataFrame) -> DataFrame:
    """The four analyses of one effect table as ``(analysis, session, statistic, value)``."""
    nothing = F.lit(None)
    parts = [
        _long(effect_descriptives_of(effects), "describe", F.col("session"), ["n", "mean", "sd"]),
        _long(effect_t_test_of(effects), "t_test", F.col("session"),
              ["estimate", "statistic", "p_value", "df", "conf_low", "conf_high"]),
        _long(retest_icc_of(effects), "icc", nothing, ICC_COLUMNS),
        _long(retest_correlation_of(effects), "pearson", nothing,
              ["estimate", "statistic", "p_value", "df", "conf_low", "conf_high"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole test-retest report as one long table, published under the shared folder.

    The effect scores are computed once and written, and the four analyses read that copy, so
    the trial scan and the subject shuffle happen once whatever the report's size.
    """
    run = new_run_dir(spark, "retest_report")
    effects_path = publish_version(stroop_effect_scores(spark, base_dir), f"{run}/effects")
    effects = spark.read.parquet(effects_path)
    report_path = publish_version(report_of(effects), f"{run}/report")
    return spark.read.parquet(report_path)


def first_effect_scores(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """The first ``k`` effect scores in (subject, session) order, with their rank.

    A top-k: each partition keeps its first ``k`` rows before the final merge.
    """
    first = stroop_effect_scores(spark, base_dir).orderBy("subject", "session").limit(k)
    w = Window.orderBy("subject", "session")
    return first.select(F.row_number().over(w).cast("int").alias("rank"),
                        "subject", "session", "effect")


def effect_coded_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-neutral trials with congruent coded -1 and incongruent +1, the model input."""
    trials = session_trials(spark, base_dir).filter(
        F.col("condition").isin(CONGRUENT, INCONGRUENT))
    code = F.when(F.col("condition") == CONGRUENT, F.lit(-1)).otherwise(F.lit(1))
    return trials.select("row_id", "subject", "session", "trial", code.alias("code"), "rt")


# --------------------------------------------------------------------------------------------
# Trial pairing and single random splits
# --------------------------------------------------------------------------------------------

def trial_pairs(trials: DataFrame) -> DataFrame:
    """The k-th congruent trial beside the k-th incongruent one, per subject and session."""
    pairs = pair_by_ordinal(trials, ["subject", "session"], "condition", CONGRUENT, INCONGRUENT,
                            "rt", ["trial", "row_id"], k="k")
    return pairs.select("subject", "session", "k", F.col("_va").alias("rt0"),
                        F.col("_vb").alias("rt2"), (F.col("_vb") - F.col("_va")).alias("rt_diff"))


def stroop_trial_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired congruent and incongruent RTs and their difference; leftovers dropped."""
    return trial_pairs(session_trials(spark, base_dir))


def stroop_conflict_adaptation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session, whether the Stroop effect is smaller right after an incongruent trial than after a congruent one.

    A trial counts if it has a reaction time and directly follows another of its block, both congruent or incongruent.  A
    subject needs such trials of both kinds after both kinds; its adaptation is its effect after congruent trials minus that
    after incongruent ones.
    """
    order = Window.partitionBy("subject", "session").orderBy("trial", "row_id")
    both = [CONGRUENT, INCONGRUENT]
    trials = (session_trials(spark, base_dir).filter(F.col("trial").isNotNull())
              .withColumns({f"last_{c}": F.lag(c).over(order) for c in ("block", "trial", "condition")})
              .filter((F.col("last_block") == F.col("block")) & (F.col("last_trial") == F.col("trial") - 1)
                      & F.col("condition").isin(both) & F.col("last_condition").isin(both)))
    mean = {(last, now): F.avg(F.when((F.col("last_condition") == last) & (F.col("condition") == now), F.col("rt")))
            for last in both for now in both}
    after = {last: mean[last, INCONGRUENT] - mean[last, CONGRUENT] for last in both}
    effects = (trials.groupBy("subject", "session")
               .agg(after[CONGRUENT].alias("after_congruent"), after[INCONGRUENT].alias("after_incongruent"))
               .withColumn("adaptation", F.col("after_congruent") - F.col("after_incongruent"))
               .filter(F.col("adaptation").isNotNull()))
    means = effects.groupBy("session").agg(F.count(F.lit(1)).alias("n"), F.avg("after_congruent").alias("after_congruent"),
                                           F.avg("after_incongruent").alias("after_incongruent"),
                                           F.avg("adaptation").alias("estimate"), F.stddev_samp("adaptation").alias("sd"))
    tests = t_test(effects, "adaptation", by=["session"])
    return means.join(tests.drop("estimate", "method", "alternative"), "session", "left").select(
        "session", "n", "after_congruent", "after_incongruent", "estimate", "sd",
        "statistic", "df", "p_value", "conf_low", "conf_high")


def stroop_pair_row_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All paired trials of the study in one running order, by subject, session and pair.

    Subjects are numbered too, in the same order; one without pairs still uses up a number.
    """
    trials = session_trials(spark, base_dir)
    subjects = number_all(trials.select("subject").distinct(), ["subject"], "subj_num")
    pairs = number_all(trial_pairs(trials).select("subject", "session", "k"), ["subject", "session", "k"], "rowid")
    return pairs.join(subjects, "subject").select("rowid", "subj_num", "subject", "session", "k")


def stratified_half_sample(spark: SparkSession, base_dir: str, seed: int = HALF_SEED
                           ) -> DataFrame:
    """Exact seeded half of every subject x session x condition stratum, as a label per trial."""
    trials = session_trials(spark, base_dir)
    halves = exact_half_label(trials, ["subject", "session", "condition"], "row_id", seed,
                              half="half", size="stratum_size")
    return halves.select("row_id", "subject", "session", "condition",
                         F.col("stratum_size").cast("long"), "half")


def paired_split_correlation(spark: SparkSession, base_dir: str, seed: int = HALF_SEED
                             ) -> DataFrame:
    """One seeded random split of each subject's paired differences, correlated across couples.

    Half 1 takes round-half-even(m/2) of a subject's m pairs; the j-th pair of each half (in
    session and k order) form a couple and leftovers are dropped.  The correlation is over all
    couples of all subjects, and is missing if any difference is missing.
    """
    pairs = trial_pairs(session_trials(spark, base_dir)).withColumn(
        "_pair_id", F.concat_ws(":", "subject", "session", "k"))
    m = F.count(F.lit(1)).over(Window.partitionBy("subject"))
    rank = F.row_number().over(Window.partitionBy("subject").orderBy(
        seeded_key(seed, "_pair_id"), "session", "k"))
    labelled = pairs.withColumn("_m", m).withColumn(
        "half", F.when(rank <= F.bround(F.col("_m") * 0.5, 0), 1).otherwise(2))
    j = F.row_number().over(Window.partitionBy("subject", "half").orderBy("session", "k"))
    numbered = labelled.withColumn("j", j)
    one = numbered.filter(F.col("half") == 1).select("subject", "j", F.col("rt_diff").alias("x"))
    two = numbered.filter(F.col("half") == 2).select("subject", "j", F.col("rt_diff").alias("y"))
    couples = one.join(two, ["subject", "j"], "inner")
    complete = F.count(F.lit(1)) == F.count(F.col("x") + F.col("y"))
    return couples.agg(F.count(F.lit(1)).alias("n_aligned"),
                       F.when(complete, pearson(F.col("x"), F.col("y"))).alias("r"))


# --------------------------------------------------------------------------------------------
# Permutation split-half reliability
# --------------------------------------------------------------------------------------------

PERMUTATIONS = 5000


def _rt_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_trials(spark, base_dir).filter(F.col("rt").isNotNull())


def split_half_difference(spark: SparkSession, base_dir: str,
                          permutations: int = PERMUTATIONS, seed: int = HALF_SEED) -> DataFrame:
    """Split-half reliability of each subject's Stroop effect, both sessions pooled."""
    spec = SplitHalfSpec(score="difference", a=CONGRUENT, b=INCONGRUENT,
                         strata_levels=(CONGRUENT, INCONGRUENT), permutations=permutations,
                         seed=seed)
    return split_half(_rt_trials(spark, base_dir), ["subject"], "condition", "rt", "row_id",
                      spec)


def split_half_by_session(spark: SparkSession, base_dir: str,
                          permutations: int = PERMUTATIONS, seed: int = HALF_SEED) -> DataFrame:
    """Split-half reliability of the Stroop effect within each session, in one job."""
    spec = SplitHalfSpec(score="difference", a=CONGRUENT, b=INCONGRUENT,
                         strata_levels=(CONGRUENT, INCONGRUENT), permutations=permutations,
                         seed=seed)
    return split_half(_rt_trials(spark, base_dir), ["subject"], "condition", "rt", "row_id",
                      spec, groups=["session"])


def stroop_reliability_by_length(spark: SparkSession, base_dir: str, lengths: tuple[int, ...] = (5, 10, 15, 20),
                                 permutations: int = PERMUTATIONS, seed: int = HALF_SEED) -> DataFrame:
    """How well two short tests of the same people agree, by session and trials per condition.

    Only subjects with enough trials for two tests of the greatest length take part, so that all lengths compare
    the same people.  Each round deals every subject two sets without a common trial and correlates their effects.
    """
    trials = _rt_trials(spark, base_dir)
    sessions = trials.select("session").distinct()
    found = None
    for length in lengths:
        spec = SplitHalfSpec(score="difference", a=CONGRUENT, b=INCONGRUENT, strata_levels=(CONGRUENT, INCONGRUENT),
                             permutations=permutations, seed=seed, min_per_stratum=2 * max(lengths), take=length)
        agreement = split_half(trials, ["subject"], "condition", "rt", "row_id", spec, groups=["session"], quantiles=False)
        rows = sessions.join(agreement, "session", "left").select(
            "session", F.lit(length).alias("trials_per_condition"), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.when(F.col("n") >= 3, F.col("splithalf")).alias("reliability"))
        found = rows if found is None else found.unionByName(rows)
    return found


def split_half_average(spark: SparkSession, base_dir: str,
                       permutations: int = PERMUTATIONS, seed: int = HALF_SEED) -> DataFrame:
    """Split-half reliability of each subject's plain mean RT, per session."""
    spec = SplitHalfSpec(score="average", strata_levels=(CONGRUENT, NEUTRAL, INCONGRUENT),
                         permutations=permutations, seed=seed)
    return split_half(_rt_trials(spark, base_dir), ["subject"], "condition", "rt", "row_id",
                      spec, groups=["session"])


def split_half_difference_seeded(spark: SparkSession, base_dir: str, permutations: int = 20,
                                 seed: int = HALF_SEED) -> DataFrame:
    """The pooled effect's split-half reliability over hash-defined permutations.

    Permutation ``p`` orders a stratum by the MD5 of ``'<seed>:<p>:<row_id>'``, so the result
    is exactly reproducible anywhere; it checks the permutation job against a plain statement.
    """
    spec = SplitHalfSpec(score="difference", a=CONGRUENT, b=INCONGRUENT,
                         strata_levels=(CONGRUENT, INCONGRUENT), permutations=permutations,
                         seed=seed, order="md5")
    return split_half(_rt_trials(spark, base_dir), ["subject"], "condition", "rt", "row_id",
                      spec)
