"""Body-map study: trials whose task is known only by which marker column is filled.

Each run file holds instruction lines and four task blocks (Navon, OBW, Orientation, Size).  The
jobs here label every line, flag outliers per file and task, summarise each condition cell and
reshape the cells into one score row per file, for the whole file and for two random halves.

Plan shape: lines are de-duplicated by ``row_id`` once (a hash aggregate), labelled with narrow
column expressions, and every per-file statistic is a grouped aggregate that is joined back.  No
step collects a file, a participant or a task into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialspark.functions.columns import count_filled, first_filled, key_from_template, qcol
from trialspark.operators.inference import t_test
from trialspark.operators.outliers import flag_outliers
from trialspark.operators.reshape import drop_empty_columns, to_wide
from trialspark.operators.sampling import exact_half_label
from trialspark.operators.summarize import describe_scores, pearson, summarize_cells
from trialspark.session import new_run_dir, shared_dir
from trialspark.sources.bucketed import merge_rows, read_buckets
from trialspark.sources.csv_io import EXPORT_FORMAT, parsed_once, read_scores_csv, scan_trial_csv
from trialspark.sources.tables import MARKER_TRIALS, distinct_lines, in_even_partitions, read_table
from trialspark.sources.versioned import publish_ordered_files, publish_version


@dataclass(frozen=True)
class MarkerDesign:
    """How raw body-map columns map to tasks, shared measures, factors, rules and keys."""

    # Marker column of each task, in the order that decides a line with several markers.
    markers: tuple = (("Navon", "Navon_corr"), ("OBW", "OBW_overestimation_percent"),
                      ("Orientation", "orientation_response"), ("Size", "size_error_percent"))
    # Shared measure -> {task: source column}; a task that is not listed gets null.
    measures: dict = field(default_factory=lambda: {
        "rt": {"Navon": "Navon_rt", "OBW": "OBWtrialKey_rt"},
        "accuracy": {"Navon": "Navon_corr"},
        "overestimation": {"OBW": "OBW_overestimation_percent", "Size": "size_error_percent"},
        "error_degrees": {"Orientation": "orientation_error"},
    })
    # Condition column -> the task whose lines keep it.
    factors: dict = field(default_factory=lambda: {
        "congruence": "Navon", "report": "Navon", "subcond": "OBW"})
    # Ordered (task, measure whose outlier flag deletes the line); the first match wins.
    rules: tuple = (("Navon", "rt"), ("OBW", "accuracy"), ("OBW", "rt"),
                    ("Orientation", "overestimation"), ("Size", "error_degrees"))
    # Cell key templates per task: literal text and factor names; tasks without one get no key.
    keys: dict = field(default_factory=lambda: {
        "Navon": ("Navon - ", "congruence", "-", "report"),
        "OBW": ("OBW - ", "subcond"),
        "Orientation": ("Orientation",),
    })
    # Reported score per task: (display name, measure), in output order.
    scores: dict = field(default_factory=lambda: {
        "Navon": (("Mean RT", "rt"), ("Mean Accuracy", "accuracy")),
        "OBW": (("Mean RT", "rt"), ("Mean Overestimation", "overestimation")),
        "Orientation": (("Mean Error Degrees", "error_degrees"),),
    })
    k_sd: float = 3.0

    @property
    def marker_columns(self) -> list[str]:
        return [c for _, c in self.markers]

    @property
    def measure_names(self) -> list[str]:
        return list(self.measures)

    @property
    def factor_names(self) -> list[str]:
        return list(self.factors)

    @property
    def raw_columns(self) -> list[str]:
        cols = set(self.marker_columns) | set(self.factors)
        for per_task in self.measures.values():
            cols |= set(per_task.values())
        return sorted(cols)

    @property
    def measure_order(self) -> list[str]:
        seen: list[str] = []
        for per_task in self.scores.values():
            for display, _ in per_task:
                if display not in seen:
                    seen.append(display)
        return seen


DEFAULT_DESIGN = MarkerDesign()
CELL_KEYS = ["source_file", "task", "congruence", "report", "subcond"]
HALF_SEED = 1234


# --------------------------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------------------------

def read_marker_lines(spark: SparkSession, base_dir: str, design: MarkerDesign = DEFAULT_DESIGN,
                      extra: Sequence[str] = ()) -> DataFrame:
    """The raw body-map lines, pruned to the columns the design reads."""
    cols = ["row_id", "source_file", "row_pos", "participant", *design.raw_columns, *extra]
    return read_table(spark, base_dir, MARKER_TRIALS, dict.fromkeys(cols))


def file_first_values(lines: DataFrame, values: Sequence[str], unit: str = "source_file",
                      order: Sequence[str] = ("row_pos", "row_id")) -> DataFrame:
    """Each file's values on its first line (smallest position), kept as stored, even if null.

    A ``min`` over a struct is an ordinary partial aggregate, so repeated lines and large files
    cost nothing extra.
    """
    first = F.min(F.struct(*[qcol(o) for o in order], *[qcol(v) for v in values])).alias("_first")
    return lines.groupBy(qcol(unit)).agg(first).select(
        qcol(unit), *[F.col("_first").getField(v).alias(v) for v in values])


def with_first_participant(lines: DataFrame) -> DataFrame:
    """Every line with the participant of its file's first line, as stored, even if null.

    Lines that are already partitioned by file stay where they are.
    """
    by_position = Window.partitionBy("source_file").orderBy("row_pos", "row_id")
    return lines.withColumn("participant", F.first("participant").over(by_position))


def gated(task: Column, tasks: dict, column: str) -> Column:
    """A task-specific column as a shared measure: the task's source column on its rows."""
    expr = None
    for t, src in tasks.items():
        cond = task == F.lit(t)
        value = qcol(src) if isinstance(src, str) else src
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.cast("double").alias(column)


def label_marker_lines(lines: DataFrame, design: MarkerDesign = DEFAULT_DESIGN,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Add ``task``, ``markers``, the shared measures and the task-gated condition levels.

    Raw columns other than the identifiers and ``extra`` are replaced by the harmonised ones.  Lines with no
    marker keep a null task.
    """
    task = first_filled(design.markers)
    df = lines.withColumn("task", task).withColumn("markers", count_filled(design.marker_columns))
    t = F.col("task")
    keep = ["row_id", "source_file", "row_pos", "task", *extra]
    measures = [gated(t, per_task, m) for m, per_task in design.measures.items()]
    factors = [F.when(t == F.lit(owner), qcol(f)).alias(f) for f, owner in design.factors.items()]
    return df.select(*keep, *measures, *factors, "markers")


def marker_harmonized_trials(spark: SparkSession, base_dir: str,
                             design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """One labelled trial per distinct line with a task, with the file's participant.

    Columns: row_id, source_file, row_pos, participant, task, rt, accuracy, overestimation,
    error_degrees, congruence, report, subcond, markers.  The trials are published as a table under the
    shared folder, and lines without one clear marker as its quarantine.
    """
    tables = f"{shared_dir(spark)}/trialspark/tables"
    publish_version(marker_unlabelled_rows(spark, base_dir, design), f"{tables}/marker_quarantine")
    return spark.read.parquet(publish_version(harmonized_trials(spark, base_dir, design), f"{tables}/marker_labelled_trials"))


def harmonized_trials(spark: SparkSession, base_dir: str, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """The trials of :func:`marker_harmonized_trials`, with nothing written."""
    return harmonize_marker_lines(read_marker_lines(spark, base_dir, design), design)


def harmonize_marker_lines(lines: DataFrame, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    whole = with_first_participant(distinct_lines(lines, unit="source_file"))
    out = label_marker_lines(whole, design, ["participant"]).filter(F.col("task").isNotNull())
    return out.select("row_id", "source_file", "row_pos", "participant", "task",
                      *design.measure_names, *design.factor_names,
                      F.col("markers").cast("int").alias("markers"))


def deleted_by_rules(design: MarkerDesign) -> Column:
    """The governing flag of each task's first matching rule; lines of other tasks stay."""
    expr = None
    for task, measure in design.rules:
        cond = F.col("task") == F.lit(task)
        flag = F.col(f"flag_{measure}")
        expr = F.when(cond, flag) if expr is None else expr.when(cond, flag)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def flag_marker_trials(trials: DataFrame, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Per-measure outlier flags from file-and-task moments, plus the rule's ``deleted`` flag."""
    flagged = flag_outliers(trials, ["source_file", "task"], design.measure_names, design.k_sd,
                            small_groups=True)
    return flagged.withColumn("deleted", deleted_by_rules(design))


def kept_marker_trials(spark: SparkSession, base_dir: str,
                       design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Labelled trials that the task rules keep (no participant attached)."""
    lines = read_marker_lines(spark, base_dir, design)
    return kept_from_lines(lines, design)


def kept_from_lines(lines: DataFrame, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    labelled = label_marker_lines(distinct_lines(lines, unit="source_file"), design).filter(
        F.col("task").isNotNull())
    return flag_marker_trials(labelled, design).filter(~F.col("deleted"))


def cell_key(design: MarkerDesign = DEFAULT_DESIGN) -> Column:
    """Key text per task from its template; a task without a template has a null key."""
    expr = None
    for task, template in design.keys.items():
        parts = [p if p not in design.factors else F.col(p) for p in template]
        cond = F.col("task") == F.lit(task)
        value = key_from_template(parts)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("string"))


def summarize_marker_cells(kept: DataFrame, design: MarkerDesign = DEFAULT_DESIGN,
                           extra_keys: Sequence[str] = ()) -> DataFrame:
    """Row count and mean of every measure per file, task and gated levels, with the cell key."""
    keys = ["source_file", *extra_keys, "task", *design.factor_names]
    measures = {f"mean_{m}": m for m in design.measure_names}
    cells = summarize_cells(kept, keys, measures)
    return cells.withColumn("cell_key", cell_key(design))


def cells_to_scores(cells: DataFrame, design: MarkerDesign = DEFAULT_DESIGN,
                    extra_keys: Sequence[str] = (), count_col: str | None = None) -> DataFrame:
    """One row per file, cell key and reported measure: ``measure`` and ``value``."""
    choice = None
    for task, scores in design.scores.items():
        items = [F.struct(F.lit(display).alias("measure"), F.col(f"mean_{m}").alias("value"))
                 for display, m in scores]
        cond = F.col("task") == F.lit(task)
        choice = F.when(cond, F.array(*items)) if choice is None else choice.when(cond, F.array(*items))
    with_keys = cells.filter(F.col("cell_key").isNotNull()).withColumn("_s", F.explode(choice))
    cols = ["source_file", *extra_keys, "cell_key", F.col("_s.measure").alias("measure")]
    if count_col:
        cols.append(F.col("n_rows").alias(count_col))
    cols.append(F.col("_s.value").alias("value"))
    return with_keys.select(*cols)


def scores_from_lines(lines: DataFrame, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Long scores (source_file, participant, cell_key, measure, value) from raw lines."""
    whole = with_first_participant(distinct_lines(lines, unit="source_file"))
    labelled = label_marker_lines(whole, design, ["participant"]).filter(F.col("task").isNotNull())
    kept = flag_marker_trials(labelled, design).filter(~F.col("deleted"))
    cells = summarize_marker_cells(kept, design, extra_keys=["participant"])
    return cells_to_scores(cells, design, extra_keys=["participant"])


# --------------------------------------------------------------------------------------------
# Queries
# --------------------------------------------------------------------------------------------

def marker_participant_scores(spark: SparkSession, base_dir: str,
                              design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Every run file's score per condition cell and measure, after the task outlier rules.

    Columns: source_file, participant, cell_key, measure, value.  The table with one row per file is published too.
    """
    scores = _written(spark, participant_scores(spark, base_dir, design), "scores")
    publish_version(widen_scores(scores, design), f"{shared_dir(spark)}/trialspark/tables/marker_scores_wide")
    return scores


def participant_scores(spark: SparkSession, base_dir: str, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """The scores of :func:`marker_participant_scores`, with nothing written."""
    return scores_from_lines(read_marker_lines(spark, base_dir, design), design)


def scores_of_run_files(spark: SparkSession, folder: str, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """The same scores from a folder of raw run files, as the lab delivers them: one headed CSV per run.

    Files may order their columns differently and lack some.  ``source_file`` is the path below the folder.
    """
    kinds = {c: "string" if c in design.factors else "double" for c in design.raw_columns}
    schema = ", ".join(["participant string", *[f"`{c}` {kind}" for c, kind in kinds.items()]])
    lines = parsed_once(scan_trial_csv(spark, folder, schema)).withColumn("row_id", F.col("row_pos").cast("long"))
    return scores_from_lines(lines, design)


def marker_cell_summary(spark: SparkSession, base_dir: str,
                        design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Every file's cells, including those with no key (Size), before any reshaping."""
    cells = summarize_marker_cells(kept_marker_trials(spark, base_dir, design), design)
    return cells.select("source_file", "task", *design.factor_names, "cell_key", "n_rows",
                        F.col("mean_rt"), F.col("mean_accuracy"), F.col("mean_overestimation"),
                        F.col("mean_error_degrees"))


def marker_unlabelled_rows(spark: SparkSession, base_dir: str,
                           design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Lines with no task marker or with several, for quarantine, with the reason."""
    lines = distinct_lines(read_marker_lines(spark, base_dir, design), unit="source_file")
    n = count_filled(design.marker_columns)
    return (lines.select("row_id", "source_file", "row_pos", n.cast("int").alias("n_markers"))
            .filter(F.col("n_markers") != 1)
            .withColumn("reason", F.when(F.col("n_markers") == 0, F.lit("no_marker"))
                        .otherwise(F.lit("multiple_markers"))))


def marker_outlier_flags(spark: SparkSession, base_dir: str,
                         design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Each labelled line's outlier flag on every measure and whether its task rule deletes it."""
    lines = read_marker_lines(spark, base_dir, design)
    labelled = label_marker_lines(distinct_lines(lines, unit="source_file"), design).filter(
        F.col("task").isNotNull())
    flagged = flag_marker_trials(labelled, design)
    return flagged.select("row_id", "source_file", "task",
                          *[f"flag_{m}" for m in design.measure_names], "deleted")


def marker_cleaning_sensitivity(spark: SparkSession, base_dir: str, design: MarkerDesign = DEFAULT_DESIGN,
                                cleaned: Sequence[str] = ("rt", "overestimation", "error_degrees")) -> DataFrame:
    """How far each score depends on outlier removal: ``none``, the ``standard`` task rules, or every task (``all_tasks``).

    ``all_tasks`` removes a trial that is an outlier on any of the ``cleaned`` measures.  Flags are set once, before any
    removal.  ``r_standard`` correlates a score with itself under the standard rules, across run files.
    """
    labelled = label_marker_lines(distinct_lines(read_marker_lines(spark, base_dir, design), unit="source_file"), design)
    flagged = flag_marker_trials(labelled.filter(F.col("task").isNotNull()), design)
    outlier = F.greatest(*[F.coalesce(F.col(f"flag_{m}"), F.lit(False)) for m in cleaned])
    removed = {"none": F.lit(False), "standard": F.col("deleted"), "all_tasks": outlier}
    rules = F.array_compact(F.array(*[F.when(~gone, F.lit(rule)) for rule, gone in removed.items()]))
    cells = summarize_marker_cells(flagged.withColumn("rule", F.explode(rules)), design, extra_keys=["rule"])
    scores = cells_to_scores(cells, design, extra_keys=["rule"], count_col="n_rows")

    def under(rule: str, column: str) -> Column:
        return F.max(F.when(F.col("rule") == rule, F.col(column)))

    per_file = scores.groupBy("source_file", "cell_key", "measure").agg(
        under("standard", "value").alias("y"),
        F.array(*[F.struct(F.lit(rule).alias("rule"), under(rule, "n_rows").alias("n_rows"), under(rule, "value").alias("value"))
                  for rule in removed]).alias("_rules"))
    values = (per_file.select("cell_key", "measure", "y", F.inline("_rules"))
              .withColumns({"x": F.when(F.col("y").isNotNull(), F.col("value")), "y": F.when(F.col("value").isNotNull(), F.col("y"))}))
    varies = [F.max(c) - F.min(c) >= 1e-9 for c in ("x", "y")]
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson(F.col("x"), F.col("y"))))
    return values.groupBy("rule", "cell_key", "measure").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"), F.count("value").alias("n_files"),
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("sd_value"),
        F.when((F.count("x") >= 3) & varies[0] & varies[1], r).alias("r_standard"))


def marker_file_participant(spark: SparkSession, base_dir: str,
                            design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Each file's participant (first line, as stored and trimmed) and a profile of its lines."""
    lines = read_marker_lines(spark, base_dir, design, extra=["received_at"])
    first = file_first_values(lines, ["participant"])
    received = lines.groupBy("source_file").agg(F.min("received_at").alias("first_received"))
    labelled = label_marker_lines(distinct_lines(lines, unit="source_file"), design)
    counts = labelled.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.sum((F.col("task") == F.lit(task)).cast("long")).alias(f"n_{task.lower()}")
          for task, _ in design.markers])
    out = counts.join(first, "source_file").join(received, "source_file")
    return out.select("source_file", "participant",
                      trim_code(F.col("participant")).alias("participant_trimmed"), "n_lines",
                      *[F.coalesce(F.col(f"n_{t.lower()}"), F.lit(0)).alias(f"n_{t.lower()}")
                        for t, _ in design.markers],
                      "first_received")


def trim_code(c: Column) -> Column:
    """A participant code without surrounding white space; case is kept."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def marker_duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files with a line that occurs more than once, before repeats are dropped."""
    lines = read_table(spark, base_dir, MARKER_TRIALS, ["source_file", "row_id"])
    per_line = lines.groupBy("source_file", "row_id").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("source_file").agg(F.sum("copies").alias("n_rows"),
                                                   F.count(F.lit(1)).alias("n_distinct"))
    return (per_file.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
            .filter(F.col("n_repeated") > 0))


def participant_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes held by two or more files (after trimming), with spellings and arrival span."""
    lines = read_table(spark, base_dir, MARKER_TRIALS,
                       ["source_file", "row_pos", "row_id", "participant", "received_at"])
    first = file_first_values(lines, ["participant"])
    span = lines.groupBy("source_file").agg(F.min("received_at").alias("first_received"),
                                            F.max("received_at").alias("last_received"))
    files = (first.filter(F.col("participant").isNotNull()).join(span, "source_file")
             .withColumn("code", trim_code(F.col("participant"))))
    audit = files.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("participant").alias("n_spellings"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"))
    return (audit.filter(F.col("n_files") >= 2)
            .select(F.col("code").alias("participant"), "n_files", "n_spellings",
                    "first_received", "last_received"))


def marker_score_columns(spark: SparkSession, base_dir: str,
                         design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """The wide score columns that at least one file fills, with how many files fill them."""
    scores = participant_scores(spark, base_dir, design)
    named = scores.withColumn("column_name", F.concat_ws(" - ", "cell_key", "measure"))
    return (named.groupBy("column_name").agg(F.count("value").alias("n_filled"))
            .filter(F.col("n_filled") > 0))


def marker_scores_by_participant(spark: SparkSession, base_dir: str,
                                 design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Each score averaged over all files of a participant code (trimmed, non-empty)."""
    scores = participant_scores(spark, base_dir, design)
    coded = scores.withColumn("participant", trim_code(F.col("participant"))).filter(
        F.col("participant").isNotNull() & (F.col("participant") != ""))
    return coded.groupBy("participant", "cell_key", "measure").agg(
        F.count("value").alias("n_files"), F.avg("value").alias("mean_value"))


#: Differences between condition levels: (contrast, cells added, cells taken off, measures).
CONTRASTS = (
    ("congruence", ("Navon - conflicting-big", "Navon - conflicting-small"),
     ("Navon - consistent-big", "Navon - consistent-small"), ("Mean RT", "Mean Accuracy")),
    ("report", ("Navon - conflicting-small", "Navon - consistent-small"),
     ("Navon - conflicting-big", "Navon - consistent-big"), ("Mean RT", "Mean Accuracy")),
    ("subcond", ("OBW - object",), ("OBW - none",), ("Mean RT", "Mean Overestimation")),
)


def marker_condition_effects(spark: SparkSession, base_dir: str,
                             design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Mean difference between condition levels across participants, with a t-test against zero.

    A participant counts only where every cell of the contrast has a score.  Each contrast and
    measure has a row, even if nobody counts.
    """
    scores = marker_scores_by_participant(spark, base_dir, design)

    def mean_of(cells):
        values = [F.max(F.when(F.col("cell_key") == c, F.col("mean_value"))) for c in cells]
        return sum(values[1:], values[0]) / F.lit(float(len(cells)))

    effects = (scores.groupBy("participant", "measure")
               .agg(*[(mean_of(more) - mean_of(less)).alias(name) for name, more, less, _ in CONTRASTS])
               .unpivot(["measure"], [name for name, *_ in CONTRASTS], "contrast", "effect")
               .filter(F.col("effect").isNotNull()))
    by = ["contrast", "measure"]
    wanted = spark.createDataFrame([(name, m) for name, _, _, measures in CONTRASTS for m in measures],
                                   "contrast string, measure string")
    tests = t_test(effects, "effect", by).drop("estimate", "method", "alternative")
    described = describe_scores(effects, by, "effect").withColumnRenamed("mean", "estimate")
    return (wanted.join(described, by, "left").join(tests, by, "left")
            .select(*by, F.coalesce("n", F.lit(0)).alias("n"), "estimate", "sd", "statistic", "df",
                    "p_value", "conf_low", "conf_high"))


def marker_trial_positions(spark: SparkSession, base_dir: str,
                           design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Each line's rank in its file as loaded, and among the file's kept trials."""
    lines = distinct_lines(read_marker_lines(spark, base_dir, design), unit="source_file")
    labelled = label_marker_lines(lines, design)
    flagged = flag_outliers(labelled, ["source_file", "task"], design.measure_names, design.k_sd,
                            small_groups=True)
    kept = F.col("task").isNotNull() & ~deleted_by_rules(design)
    marked = flagged.withColumn("_kept", kept)
    order = [F.col("row_pos"), F.col("row_id")]
    raw_w = Window.partitionBy("source_file").orderBy(*order)
    kept_w = Window.partitionBy("source_file", "_kept").orderBy(*order)
    return marked.select(
        "row_id", "source_file",
        F.row_number().over(raw_w).cast("long").alias("pos_raw"),
        F.when(F.col("_kept"), F.row_number().over(kept_w)).cast("long").alias("pos_kept"))


def with_half_labels(kept: DataFrame, design: MarkerDesign = DEFAULT_DESIGN,
                     seed: int = HALF_SEED) -> DataFrame:
    """Label each kept trial half 1 or 2; half 1 holds round-half-even(n/2) of its group."""
    groups = ["source_file", "task", *design.factor_names]
    return exact_half_label(kept, groups, "row_id", seed)


def marker_cell_half_sizes(spark: SparkSession, base_dir: str,
                           design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Per file and sampling group: n, the unrounded half size and both exact half sizes."""
    kept = kept_marker_trials(spark, base_dir, design)
    sizes = kept.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n"))
    first = F.bround(F.col("n") / F.lit(2.0), 0).cast("long")
    return sizes.select(*CELL_KEYS, "n", (F.col("n") / F.lit(2.0)).alias("half_size"),
                        first.alias("first_half"), (F.col("n") - first).alias("second_half"))


def marker_split_scores(spark: SparkSession, base_dir: str,
                        design: MarkerDesign = DEFAULT_DESIGN, seed: int = HALF_SEED) -> DataFrame:
    """Scores of two seeded random halves of every file, split within each condition cell.

    The table with one row per file, all first halves before all second ones, is published too.
    """
    scores = _written(spark, split_scores(spark, base_dir, design, seed), "split_scores")
    table_dir = f"{shared_dir(spark)}/trialspark/tables/marker_split_scores_wide"
    write_wide_split_scores(spark, base_dir, table_dir, design, seed, scores)
    return scores


def split_scores(spark: SparkSession, base_dir: str, design: MarkerDesign = DEFAULT_DESIGN,
                 seed: int = HALF_SEED) -> DataFrame:
    """The scores of :func:`marker_split_scores`, with nothing written."""
    halves = with_half_labels(kept_marker_trials(spark, base_dir, design), design, seed)
    cells = summarize_marker_cells(halves, design, extra_keys=["half"])
    return cells_to_scores(cells, design, extra_keys=["half"], count_col="n_trials").select(
        "source_file", F.col("half").cast("int").alias("half"), "cell_key", "measure",
        "n_trials", "value")


def marker_half_complement(spark: SparkSession, base_dir: str,
                           design: MarkerDesign = DEFAULT_DESIGN, seed: int = HALF_SEED) -> DataFrame:
    """Kept trials whose id is not in a sample that holds an exact half of every group.

    A group is a file's kept trials of one task and its levels.  The sample takes the first
    round-half-even(n / 2) of them by the MD5 digest of ``<seed>:<row_id>``.
    """
    kept = kept_marker_trials(spark, base_dir, design)
    group = Window.partitionBy("source_file", "task", *design.factor_names)
    drawn = F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string")).cast("binary"))
    return (kept.withColumn("_place", F.row_number().over(group.orderBy(drawn, "row_id")))
            .withColumn("_size", F.count(F.lit(1)).over(group))
            .filter(F.col("_place") > F.bround(F.col("_size") / 2.0, 0)).select("row_id", "source_file", "task"))


def complement(rows: DataFrame, sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not in the sample; a null key in the sample removes nothing."""
    cond = [rows[k].eqNullSafe(sample[k]) for k in keys]
    return rows.join(sample, cond, "left_anti")


def approx_rt_quantiles(spark: SparkSession, base_dir: str,
                        design: MarkerDesign = DEFAULT_DESIGN, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of RT per task, within 1/accuracy of the rank.

    ``percentile_approx`` keeps a bounded summary per task and merges summaries across tasks,
    so memory does not grow with the number of trials.
    """
    labelled = label_marker_lines(read_marker_lines(spark, base_dir, design), design).filter(
        F.col("task").isNotNull() & F.col("rt").isNotNull())
    trials = distinct_lines(labelled.select("row_id", "source_file", "task", "rt"), unit="source_file")
    q = F.percentile_approx("rt", [0.5, 0.9, 0.99], accuracy)
    return trials.groupBy("task").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "task", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"))


SCORE_SCHEMA = "source_file string, participant string, cell_key string, measure string, value double"


def merge_scores(lines: DataFrame, touched: DataFrame, table_dir: str, design: MarkerDesign = DEFAULT_DESIGN) -> None:
    """Score the ``touched`` files from all their ``lines`` and put the scores in place of their old ones.

    The stored table is in buckets by file, so a merge reads and rewrites only those of the touched files.
    """
    merge_rows(scores_from_lines(lines, design), touched.select("source_file"), table_dir)


def rescore_late_files(spark: SparkSession, base_dir: str, table_dir: str, cutoff: Column,
                       design: MarkerDesign = DEFAULT_DESIGN) -> None:
    """Bring a stored scores table up to date with the files that have any line received at or after ``cutoff``."""
    lines = read_marker_lines(spark, base_dir, design, extra=["received_at"])
    late = lines.filter(F.col("received_at") >= cutoff).select("source_file").distinct()
    merge_scores(lines.join(late, "source_file", "left_semi"), late, table_dir, design)


def marker_reprocess_late_files(spark: SparkSession, base_dir: str,
                                cutoff: str = "2026-01-01 00:00:00",
                                design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Rescore files that have any line at or after ``cutoff`` (UTC) and merge them into a stored table.

    The table first holds the scores of lines received before the cutoff.  Files with later lines are rescored from all
    their lines and replace their old rows; other files are kept as they were.
    """
    table_dir, cut = new_run_dir(spark, "marker_scores"), F.to_timestamp(F.lit(cutoff.replace(" ", "T") + "Z"))
    early = read_marker_lines(spark, base_dir, design, extra=["received_at"]).filter(F.col("received_at") < cut)
    merge_scores(early, early.select("source_file").distinct(), table_dir, design)
    rescore_late_files(spark, base_dir, table_dir, cut, design)
    return read_buckets(spark, table_dir, SCORE_SCHEMA)


# --------------------------------------------------------------------------------------------
# Wide output
# --------------------------------------------------------------------------------------------

def _level_sort(value):
    return (value is None, value or "")


def wide_names(scores: DataFrame, design: MarkerDesign = DEFAULT_DESIGN,
               suffixes: Sequence[str] = ("",)) -> list[str]:
    """Ordered wide column names: by task, levels (missing last), measure, then suffix.

    The distinct (task, key) pairs are bounded by the design's level combinations, not by the
    data, so collecting them is a small fixed-size job.
    """
    task_order = {t: i for i, t in enumerate(sorted(design.scores))}
    measure_order = {m: i for i, m in enumerate(design.measure_order)}
    pairs = scores.select("cell_key", "measure").distinct().collect()

    def sort_key(row):
        key = row["cell_key"]
        task = key.split(" - ")[0]
        rest = key[len(task) + 3:] if " - " in key else ""
        return (task_order.get(task, 99), rest == "NA" or rest.startswith("NA-"), rest,
                measure_order.get(row["measure"], 99))

    ordered = sorted(pairs, key=sort_key)
    return [f"{r['cell_key']} - {r['measure']}{s}" for s in suffixes for r in ordered]


def widen_scores(scores: DataFrame, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """One row per file: participant, then a ``<cell_key> - <measure>`` column per pair."""
    named = scores.withColumn("name", F.concat_ws(" - ", "cell_key", "measure"))
    names = wide_names(scores, design)
    wide = to_wide(in_even_partitions(named, "source_file"), ["source_file", "participant"], "name", "value", names)
    return drop_empty_columns(wide.select("participant", "source_file", *[qcol(n) for n in names]),
                              keep=["participant", "source_file"])


def widen_split_scores(split: DataFrame, participants: DataFrame,
                       design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """One row per file with every `` s1`` column before every `` s2`` column."""
    named = split.withColumn("name", F.concat(F.col("cell_key"), F.lit(" - "), F.col("measure"),
                                              F.lit(" s"), F.col("half").cast("string")))
    names = wide_names(split, design, suffixes=(" s1", " s2"))
    wide = to_wide(in_even_partitions(named, "source_file").join(participants, "source_file", "left"),
                   ["source_file", "participant"], "name", "value", names)
    return drop_empty_columns(wide.select("participant", "source_file", *[qcol(n) for n in names]),
                              keep=["participant", "source_file"])


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh run folder under the shared folder and read back."""
    return spark.read.parquet(publish_version(df, f"{new_run_dir(spark, 'wide')}/{name}"))


def write_wide_scores(spark: SparkSession, base_dir: str, table_dir: str,
                      design: MarkerDesign = DEFAULT_DESIGN) -> str:
    """Score every file and publish the wide table as a new version of ``table_dir``; returns its folder.

    The long scores are written first, as the column list, the check for empty columns and the pivot all read them.
    """
    scores = _written(spark, participant_scores(spark, base_dir, design), "scores")
    return publish_version(widen_scores(scores, design), table_dir)


def write_wide_split_scores(spark: SparkSession, base_dir: str, table_dir: str, design: MarkerDesign = DEFAULT_DESIGN,
                            seed: int = HALF_SEED, scores: DataFrame | None = None) -> str:
    """Publish the wide split-half table (all `` s1`` columns first), from written ``scores`` if they are at hand."""
    if scores is None:
        scores = _written(spark, split_scores(spark, base_dir, design, seed), "split_scores")
    participants = file_first_values(read_marker_lines(spark, base_dir, design), ["participant"])
    return publish_version(widen_split_scores(scores, participants, design), table_dir)


def marker_scores_wide(spark: SparkSession, base_dir: str,
                       design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """The body-map score table as published: one row per run file with its participant and a
    ``<cell> - <measure>`` column for every score some file fills, in task and level order.

    The table has one folder under the shared folder; every run publishes a new version in it.
    """
    table_dir = f"{shared_dir(spark)}/trialspark/tables/marker_scores_wide"
    return spark.read.parquet(write_wide_scores(spark, base_dir, table_dir, design))


def marker_split_scores_wide(spark: SparkSession, base_dir: str,
                             design: MarkerDesign = DEFAULT_DESIGN,
                             seed: int = HALF_SEED) -> DataFrame:
    """The split-half score table as published: one row per run file, every `` s1`` column
    before every `` s2`` column, published as a new version of one table in the shared folder."""
    table_dir = f"{shared_dir(spark)}/trialspark/tables/marker_split_scores_wide"
    return spark.read.parquet(write_wide_split_scores(spark, base_dir, table_dir, design, seed))


def marker_scores_csv_export(spark: SparkSession, base_dir: str, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Export both wide tables as ``Everything.csv`` and ``Split.csv`` and return what the files hold.

    Both files appear together in a new version of one export folder, their lines in the order of the run files' paths,
    with ``NA`` for missing scores.  Returns every line's scores: file, line, participant and the score's column.
    """
    tables = {"Everything.csv": marker_scores_wide(spark, base_dir, design),
              "Split.csv": marker_split_scores_wide(spark, base_dir, design)}
    version = publish_ordered_files(tables, f"{shared_dir(spark)}/trialspark/tables/marker_scores_csv",
                                    order=["source_file"], without=["source_file"], **EXPORT_FORMAT)
    return exported_scores(spark, version, "Everything.csv").unionByName(exported_scores(spark, version, "Split.csv"))


def exported_scores(spark: SparkSession, export_dir: str, csv_file: str) -> DataFrame:
    """An exported table melted to a row per line and score column, as read from its file.

    A quoted field may hold line breaks, so one task streams the file, and its row ids are the lines' order.
    """
    back = read_scores_csv(spark, f"{export_dir}/{csv_file}")
    names = back.columns[1:]
    scores = F.array(*[F.struct(F.lit(i).alias("column_no"), F.lit(n).alias("column_name"),
                                qcol(n).cast("double").alias("value")) for i, n in enumerate(names, 2)])
    lines = back.select((F.monotonically_increasing_id() + 1).alias("line"),
                        F.nullif("participant", F.lit("")).alias("participant"), scores.alias("scores"))
    return lines.select(F.lit(csv_file).alias("csv_file"), "line", "participant", F.inline("scores"))


def marker_measure_rows(kept: DataFrame, design: MarkerDesign = DEFAULT_DESIGN) -> DataFrame:
    """Each kept trial once per reported measure of its task: file, cell key, measure, value."""
    choice = None
    for task, scores in design.scores.items():
        items = [F.struct(F.lit(display).alias("measure"), F.col(m).cast("double").alias("value"))
                 for display, m in scores]
        cond = F.col("task") == F.lit(task)
        choice = (F.when(cond, F.array(*items)) if choice is None
                  else choice.when(cond, F.array(*items)))
    keyed = kept.withColumn("cell_key", cell_key(design)).filter(F.col("cell_key").isNotNull())
    return keyed.select("row_id", "source_file", "cell_key", F.explode(choice).alias("_s")).select(
        "row_id", "source_file", "cell_key", "_s.measure", "_s.value")


def marker_split_half_reliability(spark: SparkSession, base_dir: str,
                                  design: MarkerDesign = DEFAULT_DESIGN,
                                  permutations: int = 5000, seed: int = HALF_SEED) -> DataFrame:
    """Across-file reliability of every score from permutation split halves within files.

    Each file's rows of a cell are split at random, the two half means are correlated across
    files per cell key and measure, and the mean correlation and its Spearman-Brown correction
    over all permutations are reported.
    """
    from trialspark.operators.splithalf import SplitHalfSpec, split_half

    rows = marker_measure_rows(kept_marker_trials(spark, base_dir, design), design).withColumn(
        "_cell", F.lit(0))
    spec = SplitHalfSpec(score="average", strata_levels=(0,), permutations=permutations,
                         seed=seed)
    rel = split_half(rows, ["source_file"], "_cell", "value", "row_id", spec,
                     groups=["cell_key", "measure"], quantiles=False)
    return rel.select("cell_key", "measure", F.col("n").alias("n_files"), "splithalf",
                      "spearman_brown")
