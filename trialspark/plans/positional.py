"""Insight study: trials whose task is known only by their line position in the run file.

Lines 1-71 are Cue, 72-121 CRA, 122-188 Navon, 189-218 Faces and 219-314 OBW.  The jobs label
lines by position, harmonise the task columns into shared measures, drop missing or outlying
RTs (OBW is exempt), summarise cells and produce the fixed 24-column score row per file.

Positions come from the stored ``row_pos``, so labelling is a narrow expression and needs no
ordering job.  Per-file statistics are grouped aggregates joined back to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.columns import by_position, key_from_template, nan_to_null, qcol, recode
from trialspark.functions.columns import relative_error
from trialspark.operators.outliers import outlier_flag, with_group_moments
from trialspark.operators.reshape import to_long
from trialspark.operators.summarize import summarize_cells
from trialspark.plans.marker import file_first_values, gated
from trialspark.session import new_run_dir, shared_dir
from trialspark.sources.csv_io import EXPORT_FORMAT, parsed_once, read_scores_csv, scan_trial_csv
from trialspark.sources.tables import POSITIONAL_TRIALS, distinct_lines, read_table
from trialspark.sources.versioned import publish_ordered_files, publish_version


@dataclass(frozen=True)
class PositionalDesign:
    """Position ranges, measure sources, recodes, exclusion and keys of the insight study."""

    # Inclusive line ranges of each task.
    ranges: tuple = (("Cue", 1, 71), ("CRA", 72, 121), ("Navon", 122, 188),
                     ("Faces", 189, 218), ("OBW", 219, 314))
    rt: dict = field(default_factory=lambda: {
        "Cue": "cueTaskResponseKey_rt", "CRA": "CRApresentationResponseKey_rt",
        "Navon": "resp_rt", "Faces": "facesResponseKey_rt", "OBW": 0.0})
    accuracy: dict = field(default_factory=lambda: {
        "Cue": "cueTaskResponseKey_corr", "CRA": "answerKey_corr", "Navon": "resp_corr"})
    response: dict = field(default_factory=lambda: {
        "CRA": "insightReportKey_keys", "Faces": "facesRatingKey_keys"})
    # Cue condition codes 0 and 3 are one level, 1 and 2 the other; focus big/small is 0/1.
    cue_condition_codes: dict = field(default_factory=lambda: {0: 0, 3: 0, 1: 1, 2: 1})
    cue_focus_codes: dict = field(default_factory=lambda: {"big": 0, "small": 1})
    # Tasks whose missing or outlying RTs are kept.
    exempt: tuple = ("OBW",)
    k_sd: float = 3.0

    @property
    def tasks(self) -> list[str]:
        return [t for t, _, _ in self.ranges]


DEFAULT_DESIGN = PositionalDesign()
LEVELS = ["cue_condition", "cue_focus", "congruence", "report", "subcond"]
RAW_COLUMNS = ["row_id", "source_file", "row_pos", "cueTaskResponseKey_rt",
               "cueTaskResponseKey_corr", "cueCondition", "cueFocus",
               "CRApresentationResponseKey_rt", "insightReportKey_keys", "answerKey_corr",
               "resp_rt", "resp_corr", "congruence", "report", "facesResponseKey_rt",
               "facesRatingKey_keys", "curSep", "spacing", "subcond"]
#: The columns of raw run files and their types.
RUN_FILE_COLUMNS = {c: {"cueCondition": "bigint", "cueFocus": "string", "congruence": "string", "report": "string",
                        "subcond": "string"}.get(c, "double") for c in RAW_COLUMNS[3:]}

# The 23 reported scores, in output order, after the ``Filename`` column.
SCORE_COLUMNS = (
    "CRA - Mean RT", "CRA - Mean Accuracy", "CRA - Mean Response",
    "Cue - 0 - Focus 0 - Mean RT", "Cue - 0 - Focus 0 - Mean Accuracy",
    "Cue - 0 - Focus 1 - Mean RT", "Cue - 0 - Focus 1 - Mean Accuracy",
    "Cue - 1 - Focus 0 - Mean RT", "Cue - 1 - Focus 0 - Mean Accuracy",
    "Cue - 1 - Focus 1 - Mean RT", "Cue - 1 - Focus 1 - Mean Accuracy",
    "Faces - Mean RT", "Faces - Mean Response",
    "Navon - consistent-small - Mean RT", "Navon - consistent-big - Mean RT",
    "Navon - conflicting-small - Mean RT", "Navon - conflicting-big - Mean RT",
    "Navon - consistent-small - Mean Accuracy", "Navon - consistent-big - Mean Accuracy",
    "Navon - conflicting-small - Mean Accuracy", "Navon - conflicting-big - Mean Accuracy",
    "OBW - none - Mean Overestimation", "OBW - object - Mean Overestimation",
)
# Required cells: every score's key.
REQUIRED_CELLS = tuple(dict.fromkeys(c.rsplit(" - ", 1)[0] for c in SCORE_COLUMNS))
MEASURE_COLUMN = {"Mean RT": "mean_rt", "Mean Accuracy": "mean_accuracy",
                  "Mean Response": "mean_response", "Mean Overestimation": "mean_overestimation"}
MEASURE_SOURCE = {"Mean RT": "rt", "Mean Accuracy": "accuracy", "Mean Response": "response",
                  "Mean Overestimation": "overestimation"}


def read_positional_lines(spark: SparkSession, base_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    return read_table(spark, base_dir, POSITIONAL_TRIALS, dict.fromkeys([*RAW_COLUMNS, *extra]))


def _clean(name: str) -> Column:
    return nan_to_null(qcol(name))


def _measure(task: Column, sources: dict, name: str) -> Column:
    resolved = {t: (_clean(s) if isinstance(s, str) else F.lit(s)) for t, s in sources.items()}
    return gated(task, resolved, name)


def label_positional_lines(lines: DataFrame, design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Task by position, shared measures (NaN read as missing) and recoded levels."""
    task = by_position(F.col("row_pos"), design.ranges)
    df = lines.withColumn("task", task)
    t = F.col("task")
    overestimation = F.when(t == F.lit("OBW"), relative_error(_clean("curSep"), _clean("spacing")))
    cue_condition = F.when(t == F.lit("Cue"), recode(qcol("cueCondition"), design.cue_condition_codes))
    cue_focus = recode(qcol("cueFocus"), design.cue_focus_codes)
    return df.select(
        "row_id", "source_file", "row_pos", "task",
        _measure(t, design.rt, "rt"), _measure(t, design.accuracy, "accuracy"),
        _measure(t, design.response, "response"), overestimation.cast("double").alias("overestimation"),
        cue_condition.cast("int").alias("cue_condition"), cue_focus.cast("int").alias("cue_focus"),
        F.when(t == F.lit("Navon"), qcol("congruence")).alias("congruence"),
        F.when(t == F.lit("Navon"), qcol("report")).alias("report"),
        F.when(t == F.lit("OBW"), qcol("subcond")).alias("subcond"))


def positional_trials(lines: DataFrame, design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Distinct labelled lines (those inside a task range)."""
    return label_positional_lines(distinct_lines(lines, unit="source_file"), design).filter(
        F.col("task").isNotNull())


def flag_positional_trials(trials: DataFrame, design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """RT moments per file and task, the outlier flag and the exclusion decision."""
    flagged = with_group_moments(trials, ["source_file", "task"], ["rt"], small_groups=True)
    flagged = flagged.withColumnRenamed("rt_mean", "task_mean").withColumnRenamed("rt_sd", "task_sd")
    outlier = outlier_flag(F.col("rt"), F.col("task_mean"), F.col("task_sd"), design.k_sd)
    bad = F.col("rt").isNull() | outlier
    deleted = F.coalesce(bad & ~F.col("task").isin(*design.exempt), F.lit(False))
    return flagged.withColumn("outlier", outlier).withColumn("deleted", deleted)


def kept_positional_trials(spark: SparkSession, base_dir: str,
                           design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    trials = positional_trials(read_positional_lines(spark, base_dir), design)
    return flag_positional_trials(trials, design).filter(~F.col("deleted"))


def positional_cell_key() -> Column:
    t = F.col("task")
    return (F.when(t == F.lit("Navon"), key_from_template(["Navon - ", F.col("congruence"), "-", F.col("report")]))
            .when(t == F.lit("Cue"), key_from_template(["Cue - ", F.col("cue_condition"), " - Focus ",
                                                         F.col("cue_focus")]))
            .when(t == F.lit("OBW"), key_from_template(["OBW - ", F.col("subcond")]))
            .when(t == F.lit("Faces"), F.lit("Faces"))
            .when(t == F.lit("CRA"), F.lit("CRA"))
            .otherwise(F.lit(None).cast("string")))


_MEANS = {"mean_rt": "rt", "mean_accuracy": "accuracy", "mean_response": "response",
          "mean_overestimation": "overestimation"}


# --------------------------------------------------------------------------------------------
# Queries
# --------------------------------------------------------------------------------------------

def positional_harmonized_trials(spark: SparkSession, base_dir: str,
                                 design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """One labelled trial per distinct line inside a task range, with shared measures."""
    return positional_trials(read_positional_lines(spark, base_dir), design)


def positional_outlier_flags(spark: SparkSession, base_dir: str,
                             design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Each labelled line's task RT moments, outlier flag and whether cleaning deletes it."""
    trials = positional_trials(read_positional_lines(spark, base_dir), design)
    return flag_positional_trials(trials, design).select(
        "row_id", "source_file", "task", "task_mean", "task_sd", "outlier", "deleted")


def positional_cell_summary(spark: SparkSession, base_dir: str,
                            design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Kept rows per file, task and levels: count, the four means and the cell key."""
    kept = kept_positional_trials(spark, base_dir, design)
    cells = summarize_cells(kept, ["source_file", "task", *LEVELS], _MEANS)
    return cells.withColumn("cell_key", positional_cell_key()).select(
        "source_file", "task", *LEVELS, "cell_key", "n_rows", *_MEANS)


def positional_scores(spark: SparkSession, base_dir: str,
                      design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """The 24-column score row per file: ``Filename`` and the 23 named scores.

    Means are taken per file and cell key over kept rows.  A cell a file does not fill is null
    (see :func:`positional_missing_cells` for the strict check).  A stray Cue focus on lines of
    another task does not split that task's cell.
    """
    return wide_scores(read_positional_lines(spark, base_dir), design)


def flagged_lines(lines: DataFrame, design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """All distinct lines with their cell key, which is null where cleaning drops them or no task holds them."""
    labelled = label_positional_lines(distinct_lines(lines, unit="source_file"), design)
    flagged = flag_positional_trials(labelled, design)
    return flagged.withColumn("cell_key", F.when(~F.col("deleted"), positional_cell_key()))


def wide_scores(lines: DataFrame, design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """The score row of every file that has a line, in one pass over the lines and one shuffle by file."""
    means = []
    for name in SCORE_COLUMNS:
        cell, measure = name.rsplit(" - ", 1)
        means.append(F.avg(F.when(F.col("cell_key") == cell, F.col(MEASURE_SOURCE[measure]))).alias(name))
    return flagged_lines(lines, design).groupBy(F.col("source_file").alias("Filename")).agg(*means)


def scores_of_run_files(spark: SparkSession, folder: str, design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """The scores, one per row, from a folder of raw run files: one headed CSV per run.

    A line's place in its file tells its task.  ``Filename`` is the path below the folder.
    """
    columns = [f"`{c}` {kind}" for c, kind in RUN_FILE_COLUMNS.items()]
    lines = parsed_once(scan_trial_csv(spark, folder, ", ".join(columns))).withColumn("row_id", F.col("row_pos").cast("long"))
    return to_long(wide_scores(lines, design), ["Filename"], SCORE_COLUMNS, "score", "value")


def positional_scores_long(spark: SparkSession, base_dir: str,
                           design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """The wide scores melted to (Filename, score, value), missing values kept."""
    return to_long(positional_scores(spark, base_dir, design), ["Filename"], SCORE_COLUMNS,
                   "score", "value")


def positional_missing_cells(spark: SparkSession, base_dir: str,
                             design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Required cells that a file has no kept row for.

    Each file's present keys are a bounded set (at most the design's cells), so the check is an
    array difference per file rather than a join against every (file, cell) pair.
    """
    lacking = _lacking_cells(spark, base_dir, design)
    return lacking.select("source_file", F.explode("missing_cells").alias("cell_key"))


def _lacking_cells(spark: SparkSession, base_dir: str, design: PositionalDesign) -> DataFrame:
    """Every file with the array of required cells that no kept row of it falls in."""
    lines = flagged_lines(read_positional_lines(spark, base_dir), design)
    required = F.array(*[F.lit(c) for c in REQUIRED_CELLS])
    missing = F.array_except(required, F.collect_set("cell_key"))
    return lines.groupBy("source_file").agg(F.array_sort(missing).alias("missing_cells"))


def positional_scores_strict(spark: SparkSession, base_dir: str,
                             design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Publish the score table only if every file has all required cells; report what is missing.

    All files are validated before anything is written.  If one lacks a cell, nothing is
    published and an earlier table stays current.  Returns every file with its missing cells and
    whether the table was published.
    """
    report = spark.read.parquet(publish_version(
        _lacking_cells(spark, base_dir, design), f"{new_run_dir(spark, 'validation')}/cells"))
    complete = report.filter(F.size("missing_cells") > 0).isEmpty()
    if complete:
        publish_version(positional_scores(spark, base_dir, design),
                        f"{shared_dir(spark)}/trialspark/tables/positional_scores")
    return report.withColumn("published", F.lit(complete))


def positional_correct_rt_scores(spark: SparkSession, base_dir: str,
                                 design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Cue and Navon mean RT over correct trials only, with correct and error counts."""
    kept = kept_positional_trials(spark, base_dir, design).filter(F.col("task").isin("Cue", "Navon"))
    kept = kept.withColumn("cell_key", positional_cell_key())
    error = F.col("accuracy") == F.lit(0.0)
    rt_correct = F.when(F.coalesce(error, F.lit(False)), F.lit(None)).otherwise(F.col("rt"))
    return kept.groupBy("source_file", "cell_key").agg(
        F.avg(rt_correct).alias("mean_rt_correct"), F.count(rt_correct).alias("n_correct"),
        F.sum(F.coalesce(error, F.lit(False)).cast("long")).alias("n_errors"))


def positional_file_quality(spark: SparkSession, base_dir: str, last_task_line: int = 314) -> DataFrame:
    """Each file's shape: rows, distinct lines, last position, completeness, trailing lines."""
    lines = read_positional_lines(spark, base_dir, extra=["participant", "received_at"])
    first = file_first_values(lines, ["participant"])
    raw = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.min("received_at").alias("first_received"))
    distinct = distinct_lines(lines, unit="source_file").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("row_pos").alias("max_pos"),
        F.sum((F.col("row_pos") > last_task_line).cast("long")).alias("trailing"))
    out = raw.join(distinct, "source_file").join(first, "source_file")
    return out.select("source_file", "participant", "n_rows", "n_lines",
                      F.col("max_pos").cast("int").alias("max_pos"),
                      (F.col("max_pos") >= last_task_line).alias("complete"), "trailing",
                      "first_received")


def obw_relative_error(spark: SparkSession, base_dir: str,
                       design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Signed relative error of chosen against true separation on every OBW line (a fraction)."""
    columns = ["row_id", "source_file", "row_pos", "curSep", "spacing", "subcond"]
    lines = distinct_lines(read_table(spark, base_dir, POSITIONAL_TRIALS, columns), unit="source_file")
    lo, hi = next((lo, hi) for t, lo, hi in design.ranges if t == "OBW")
    return lines.filter(F.col("row_pos").between(lo, hi)).select(
        "row_id", "source_file", "subcond",
        relative_error(_clean("curSep"), _clean("spacing")).alias("rel_error"))


def scores_csv_export(spark: SparkSession, base_dir: str,
                      design: PositionalDesign = DEFAULT_DESIGN) -> DataFrame:
    """Export the wide scores as one headed CSV, ``Everything.csv``, and report the rows written per file.

    Every run publishes a new version of the export folder, with ``NA`` for missing scores;
    the counts come from reading the file back, so they confirm what was actually written.
    """
    version = publish_ordered_files({"Everything.csv": positional_scores(spark, base_dir, design)},
                                    f"{shared_dir(spark)}/trialspark/tables/positional_scores_csv",
                                    order=["Filename"], **EXPORT_FORMAT)
    back = read_scores_csv(spark, f"{version}/Everything.csv")
    return back.groupBy("Filename").agg(F.count(F.lit(1)).alias("rows_written"))


def positional_split_half_reliability(spark: SparkSession, base_dir: str,
                                      design: PositionalDesign = DEFAULT_DESIGN,
                                      permutations: int = 5000, seed: int = 1234) -> DataFrame:
    """Across-file reliability of each of the 23 scores from permutation split halves.

    Within every file and cell the non-missing values of a score's measure are split at random;
    half means are correlated across files, per score, and averaged over permutations together
    with their Spearman-Brown correction.
    """
    from trialspark.operators.splithalf import SplitHalfSpec, split_half

    kept = kept_positional_trials(spark, base_dir, design).withColumn(
        "cell_key", positional_cell_key())
    per_measure = kept.select("row_id", "source_file", "cell_key", F.explode(F.array(*[
        F.struct(F.concat(F.col("cell_key"), F.lit(" - " + m)).alias("score"),
                 F.col(src).cast("double").alias("value")) for m, src in MEASURE_SOURCE.items()
    ])).alias("_s")).select("row_id", "source_file", "_s.score", "_s.value")
    values = per_measure.filter(F.col("score").isin(*SCORE_COLUMNS) & F.col("value").isNotNull())
    spec = SplitHalfSpec(score="average", strata_levels=(0,), permutations=permutations,
                         seed=seed)
    rel = split_half(values.withColumn("_cell", F.lit(0)), ["source_file"], "_cell", "value",
                     "row_id", spec, groups=["score"], quantiles=False)
    return rel.select("score", F.col("n").alias("n_files"), "splithalf", "spearman_brown")
