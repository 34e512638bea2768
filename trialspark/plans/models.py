"""Stroop mixed models and generalised least squares, with their summaries.

Three REML mixed models describe reaction time across subjects and sessions:

* ``mixed_intercept``: RT with a random intercept per subject (non-neutral trials);
* ``mixed_slope``: RT on the effect code (-1 congruent, +1 incongruent) and session, with a
  correlated random intercept and code slope per subject;
* ``mixed_trial_slope``: congruent-trial RT on session, with a random intercept and trial-number
  slope per subject and no fixed trial term.

``gls_retest`` fits the per-session Stroop effects with a free correlation between a subject's
two sessions.  Every fit reduces the trials to per-subject (or per-pattern) sums in Spark and
optimises on those sums; see :mod:`trialspark.operators.mixed`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.operators.mixed import (MixedFit, MixedSpec, fit_gls, fit_gls_exchangeable,
                                        fit_mixed, gls_terms, mixed_terms, scaled_residuals,
                                        subject_effects, variance_shares)
from trialspark.operators.quantiles import exact_quantiles
from trialspark.plans.stroop import (CONGRUENT, INCONGRUENT, session_trials,
                                     stroop_effect_scores)

TERM_SCHEMA = ("term string, estimate double, std_error double, t_value double, "
               "converged boolean, singular boolean")
GLS_SCHEMA = "term string, estimate double, std_error double, t_value double"
# The trial number is divided by this inside the optimiser; results are in trial units.
TRIAL_SCALE = 100.0

MODELS = {
    "mixed_intercept": (MixedSpec("rt", "subject", fixed=("1",), random=("1",)),
                        ["intercept"]),
    "mixed_slope": (MixedSpec("rt", "subject", fixed=("1", "code", "session"),
                              random=("1", "code")), ["intercept", "code"]),
    "mixed_trial_slope": (MixedSpec("rt", "subject", fixed=("1", "session"),
                                    random=("1", "trial"), scale={"trial": TRIAL_SCALE}),
                          ["intercept", "trial"]),
}


def model_trials(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """The rows a model uses: non-neutral trials (congruent only for the trial-slope model).

    Rows that lack any of the model's columns are left out here, once for the fit, the subject
    effects, the residuals and the variance shares.
    """
    spec, _ = MODELS[model]
    trials = session_trials(spark, base_dir).filter(F.col("rt").isNotNull())
    if "trial" in (*spec.fixed, *spec.random):
        trials = trials.filter(F.col("trial").isNotNull())
    if model == "mixed_trial_slope":
        trials = trials.filter(F.col("condition") == CONGRUENT)
    else:
        trials = trials.filter(F.col("condition").isin(CONGRUENT, INCONGRUENT))
    code = F.when(F.col("condition") == CONGRUENT, F.lit(-1)).otherwise(F.lit(1))
    return trials.select("row_id", "subject", F.col("session").cast("double").alias("session"),
                         F.col("trial").cast("double").alias("trial"),
                         code.cast("double").alias("code"), "rt")


def fit_model(spark: SparkSession, base_dir: str, model: str) -> tuple[MixedFit, DataFrame]:
    spec, _ = MODELS[model]
    rows = model_trials(spark, base_dir, model)
    return fit_mixed(rows, spec), rows


def _terms(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    fit, _ = fit_model(spark, base_dir, model)
    return spark.createDataFrame(mixed_terms(fit, MODELS[model][1]), TERM_SCHEMA)


def mixed_intercept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-intercept model of non-neutral RT: fixed intercept, variances, REML criterion."""
    return _terms(spark, base_dir, "mixed_intercept")


def mixed_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """RT on effect code and session with a correlated random intercept and code slope."""
    return _terms(spark, base_dir, "mixed_slope")


def mixed_trial_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congruent RT on session with a random intercept and trial slope per subject."""
    return _terms(spark, base_dir, "mixed_trial_slope")


def mixed_subject_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subject's predicted random intercept and slope under each of the three models."""
    out = None
    for model in MODELS:
        fit, _ = fit_model(spark, base_dir, model)
        eff = subject_effects(fit)
        slope = F.col("b1") if fit.q > 1 else F.lit(None).cast("double")
        part = eff.select(F.lit(model).alias("model"), F.col("group").alias("subject"),
                          "n_trials", F.col("b0").alias("intercept_effect"),
                          slope.alias("slope_effect"))
        out = part if out is None else out.unionByName(part)
    return out


def model_residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of each model's scaled residuals (exact order statistics)."""
    out = None
    for model in MODELS:
        fit, rows = fit_model(spark, base_dir, model)
        q = exact_quantiles(scaled_residuals(rows, fit), "residual", [0.0, 0.25, 0.5, 0.75, 1.0])
        part = spark.createDataFrame(
            pd.DataFrame([[model] + [float(v) for v in q]],
                         columns=["model", "min", "q1", "median", "q3", "max"]),
            "model string, min double, q1 double, median double, q3 double, max double")
        out = part if out is None else out.unionByName(part)
    return out


def variance_icc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of RT variance due to subjects for the intercept and trial-slope models."""
    out = None
    for model in ("mixed_intercept", "mixed_trial_slope"):
        fit, rows = fit_model(spark, base_dir, model)
        part = variance_shares(rows, fit).select(F.lit(model).alias("model"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def gls_retest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect on session with a free correlation between a subject's two session errors."""
    effects = stroop_effect_scores(spark, base_dir).filter(F.col("effect").isNotNull())
    effects = effects.withColumn("session_x", F.col("session").cast("double"))
    fit = fit_gls(effects, "subject", "session", [1, 2], "effect", ["1", "session_x"])
    terms = gls_terms(fit, ["1", "session"])
    return spark.createDataFrame(terms, GLS_SCHEMA)


def gls_by_trial_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """RT on session with errors correlated among trials that share a trial number.

    The literal model statement groups the correlation by trial number, so its correlation
    block spans every subject-session and grows with the data; a free matrix of that size is
    not estimable.  This fits its estimable form: one common correlation inside each
    trial-number block, over all trials with a reaction time.
    """
    trials = session_trials(spark, base_dir).filter(F.col("rt").isNotNull()).withColumn(
        "session_x", F.col("session").cast("double"))
    fit = fit_gls_exchangeable(trials, "trial", "rt", ["1", "session_x"])
    return spark.createDataFrame(gls_terms(fit, ["1", "session"]), GLS_SCHEMA)
