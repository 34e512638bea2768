"""Jobs that span both run-file studies: arrival, code linkage and one stacked score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.columns import parse_session_stamp, utc_month
from trialspark.operators.sampling import number_all
from trialspark.operators.summarize import pearson
from trialspark.plans import marker, positional
from trialspark.plans.marker import file_first_values, trim_code
from trialspark.sources.tables import MARKER_TRIALS, POSITIONAL_TRIALS, read_table

STUDIES = (("bodymap", MARKER_TRIALS), ("insight", POSITIONAL_TRIALS))


def file_arrival_lateness(spark: SparkSession, base_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Hours between each run file's session start (its first line's stamp) and its arrival."""
    parts = []
    for study, table in STUDIES:
        lines = read_table(spark, base_dir, table, ["source_file", "row_pos", "row_id", "date",
                                                     "received_at"])
        first = file_first_values(lines, ["date"])
        received = lines.groupBy("source_file").agg(F.min("received_at").alias("received"))
        parts.append(first.join(received, "source_file").select(
            F.lit(study).alias("study"), "source_file",
            parse_session_stamp(F.col("date")).alias("session_start"), "received"))
    out = parts[0].unionByName(parts[1])
    delay = (F.unix_micros("received") - F.unix_micros("session_start")) / F.lit(3_600_000_000.0)
    return (out.withColumn("delay_hours", delay)
               .withColumn("late", F.col("delay_hours") > F.lit(late_hours)))


def approx_distinct_participants(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct participant codes per study and UTC arrival month.

    HyperLogLog++ sketches per group merge across tasks, so memory per group is fixed
    (``rsd`` 0.5% keeps the count well inside 2%) however many rows a code or month holds.
    """
    parts = []
    for study, table in STUDIES:
        lines = read_table(spark, base_dir, table, ["participant", "received_at"])
        code = trim_code(F.col("participant"))
        parts.append(lines.select(F.lit(study).alias("study"), utc_month(F.col("received_at")).alias("month"),
                                  code.alias("code")))
    rows = parts[0].unionByName(parts[1]).filter(F.col("code").isNotNull() & (F.col("code") != ""))
    return rows.groupBy("study", "month").agg(F.approx_count_distinct("code", rsd).alias("n_codes"))


def _file_codes(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    lines = read_table(spark, base_dir, table, ["source_file", "row_pos", "row_id", "participant"])
    first = file_first_values(lines, ["participant"])
    return (first.withColumn("participant", trim_code(F.col("participant")))
                 .filter(F.col("participant").isNotNull() & (F.col("participant") != "")))


def participant_study_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run counts of each participant code in both studies, and whether it is in both."""
    m = _file_codes(spark, base_dir, MARKER_TRIALS).select("participant", F.lit(1).alias("_m"),
                                                          F.lit(0).alias("_p"))
    p = _file_codes(spark, base_dir, POSITIONAL_TRIALS).select("participant", F.lit(0).alias("_m"),
                                                              F.lit(1).alias("_p"))
    counts = m.unionByName(p).groupBy("participant").agg(
        F.sum("_m").cast("long").alias("marker_files"), F.sum("_p").cast("long").alias("positional_files"))
    return counts.withColumn("in_both", (F.col("marker_files") > 0) & (F.col("positional_files") > 0))


def study_scores_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body-map and insight scores in one long table by score name, tagged by study."""
    body = marker.participant_scores(spark, base_dir).select(
        F.lit("bodymap").alias("study"), "source_file", "participant",
        F.concat_ws(" - ", "cell_key", "measure").alias("score"), "value")
    lines = positional.read_positional_lines(spark, base_dir, extra=["participant"])
    firsts = file_first_values(lines, ["participant"]).withColumnRenamed("source_file", "Filename")
    insight = positional.positional_scores_long(spark, base_dir).join(firsts, "Filename", "left").select(
        F.lit("insight").alias("study"), F.col("Filename").alias("source_file"), "participant",
        "score", "value")
    return body.unionByName(insight)


def scores_of_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each participant's mean of every score over all its files of that study."""
    return (study_scores_stack(spark, base_dir)
            .withColumn("participant", trim_code(F.col("participant")))
            .filter((F.col("participant") != "") & F.col("value").isNotNull())
            .groupBy("participant", "study", "score").agg(F.avg("value").alias("value")))


def participant_score_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each participant stands among all others on every score: z score and percentile.

    A percentile counts those below and half of those with the same value.  High values get high percentiles, also on
    scores where low is better.  Ranks come from positions in one sorted table, so no task holds all participants of a score.
    """
    score = ["study", "score"]
    rounded = scores_of_participants(spark, base_dir).withColumn("_near", F.round("value", 9) + F.lit(0.0))
    placed = number_all(rounded, [*score, "_near", "participant"], "_place")
    equal = placed.groupBy(*score, "_near").agg(F.min("_place").alias("_from"), F.count(F.lit(1)).alias("_equal"))
    whole = placed.groupBy(*score).agg(
        F.min("_place").alias("_start"), F.count(F.lit(1)).alias("n"), F.avg("value").alias("_mean"),
        F.when(F.max("_near") > F.min("_near"), F.stddev_samp("value")).alias("_sd"))
    return placed.join(equal, [*score, "_near"]).join(whole, score).select(
        "participant", *score, "value", "n", ((F.col("value") - F.col("_mean")) / F.col("_sd")).alias("z"),
        (100 * (F.col("_from") - F.col("_start") + F.col("_equal") / 2) / F.col("n")).alias("percentile"))


def study_score_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every two scores over the participants that have both.

    A participant's score is its mean over all files of that study, so a busy code counts once.
    Pairs that no participant shares have ``n`` 0; ``r`` needs three participants and two scores
    that vary.  A participant has one value per score name, so its pairs are few, and they are
    summed up before they are shuffled.
    """
    scores = scores_of_participants(spark, base_dir)
    pair = ["study_a", "score_a", "study_b", "score_b"]

    def pairs_of(items):
        later = F.transform(items, lambda a, i: F.transform(
            F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
        return F.explode(F.flatten(later)).alias("_pair")

    names = [F.col(f"_pair.{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("study", "score")]
    known = (scores.agg(F.array_sort(F.collect_set(F.struct("study", "score"))).alias("_all"))
             .select(pairs_of(F.col("_all"))).select(*names))
    shared = (scores.groupBy("participant")
              .agg(F.array_sort(F.collect_list(F.struct("study", "score", "value"))).alias("_own"))
              .select(pairs_of(F.col("_own")))
              .select(*names, F.col("_pair.a.value").alias("x"), F.col("_pair.b.value").alias("y")))
    varies = [F.max(c) - F.min(c) >= 1e-9 for c in ("x", "y")]
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson(F.col("x"), F.col("y"))))
    found = shared.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n"),
        F.when((F.count(F.lit(1)) >= 3) & varies[0] & varies[1], r).alias("r"))
    return known.join(found, pair, "left").select(*pair, F.coalesce("n", F.lit(0)).alias("n"), "r")
