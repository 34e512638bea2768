"""Bootstrap intervals of test-retest statistics, with resamples drawn across the cluster.

A resample draws as many units as there are, with replacement.  Units lie in parts of bounded size.  How many draws fall
into each part is one multinomial draw per resample, which every task repeats from the same seed; the
task then draws that many units from its own part.  So resamples are exact, however many parts there are, and what is
shuffled are six sums per part and resample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions.columns import qcol
from trialspark.operators.splithalf import SUM_COLUMNS, correlation_from_sums
from trialspark.session import new_run_dir
from trialspark.sources.versioned import publish_version

#: Units in a part, about, and resamples that one task draws.
PART_UNITS, BLOCK = 20_000, 500


def agreement_from_sums() -> Column:
    """Average-measure agreement ICC of two occasions from the six sums; null where nothing varies."""
    n, sx, sy, sxx, syy, sxy = (F.col(c).cast("double") for c in SUM_COLUMNS)
    units = (sxx + 2 * sxy + syy - (sx + sy) * (sx + sy) / n) / 2
    errors = (sxx - 2 * sxy + syy - (sx - sy) * (sx - sy) / n) / 2
    occasions = (sx - sy) * (sx - sy) / (2 * n)
    below = units / (n - 1) + (occasions - errors / (n - 1)) / n
    return F.when((n >= 2) & (F.abs(below) > 1e-12 * (sxx + syy)), (units - errors) / (n - 1) / below)


def resampled_sums(pairs: DataFrame, resamples: int, seed: int) -> DataFrame:
    """``resample`` and the sums of n, x, y, x^2, y^2 and xy, of rows with ``unit``, ``x`` and ``y``.

    Resample 0 holds every unit once.
    """
    parts = -(-pairs.count() // PART_UNITS) or 1
    placed = pairs.withColumn("part", F.pmod(F.xxhash64("unit"), F.lit(parts)).cast("int"))
    counts = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    sizes = np.array([counts.get(part, 0) for part in range(parts)])
    blocks = -(-resamples // BLOCK)

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        part, block = key
        rows = rows.sort_values(["unit", "x", "y"])
        x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
        terms = np.stack([np.ones(len(x)), x, y, x * x, y * y, x * y], axis=1)
        numbers = range(block * BLOCK + 1, min((block + 1) * BLOCK, resamples) + 1)
        shares = np.random.default_rng([seed, block]).multinomial(sizes.sum(), sizes / sizes.sum(), size=len(numbers))[:, part]
        own = np.random.default_rng([seed, block, part + 1])
        sums = [np.bincount(own.integers(0, len(x), share), minlength=len(x)) @ terms for share in shares]
        if block == 0:
            numbers, sums = [0, *numbers], [terms.sum(axis=0), *sums]
        return pd.DataFrame(np.array(sums), columns=SUM_COLUMNS).assign(resample=list(numbers))

    spread = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    drawn = spread.groupBy("part", "block").applyInPandas(draw, ", ".join(f"{c} double" for c in SUM_COLUMNS) + ", resample int")
    return drawn.groupBy("resample").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def bootstrap_agreement(df: DataFrame, unit: str, x: str, y: str, resamples: int = 5000, seed: int = 1234,
                        level: float = 0.95) -> DataFrame:
    """``statistic`` (icc and pearson), ``n``, ``estimate``, ``conf_low`` and ``conf_high`` over complete pairs.

    The interval runs between quantiles of the resamples in which the statistic is defined.  With fewer than three pairs, or
    an undefined estimate, estimate and interval are null.
    """
    spark = df.sparkSession
    pairs = (df.select(qcol(unit).cast("string").alias("unit"), qcol(x).cast("double").alias("x"), qcol(y).cast("double").alias("y"))
             .where("x is not null and y is not null"))
    pairs = spark.read.parquet(publish_version(pairs, f"{new_run_dir(spark, 'bootstrap')}/pairs"))
    centre = pairs.agg(F.avg((F.col("x") + F.col("y")) / 2)).first()[0] or 0.0      # sums of centred values keep their digits
    centred = pairs.select("unit", (F.col("x") - centre).alias("x"), (F.col("y") - centre).alias("y"))
    found = (resampled_sums(centred, resamples, seed)
             .select("resample", "n", agreement_from_sums().alias("icc"), correlation_from_sums().alias("pearson"))
             .unpivot(["resample", "n"], ["icc", "pearson"], "statistic", "value"))
    itself, tail = F.col("resample") == 0, (1 - level) / 2
    ends = [F.percentile(F.when(~itself, F.col("value")), p) for p in (tail, 1 - tail)]
    summary = found.groupBy("statistic").agg(F.max(F.when(itself, F.col("n"))).alias("n"), F.max(F.when(itself, F.col("value"))).alias("estimate"),
                                             ends[0].alias("conf_low"), ends[1].alias("conf_high"))
    known = (F.col("n") >= 3) & F.col("estimate").isNotNull()
    both = spark.range(2).select(F.when(F.col("id") == 0, "icc").otherwise("pearson").alias("statistic"))
    return both.join(summary, "statistic", "left").select(
        "statistic", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.when(known, F.col(c)).alias(c) for c in ("estimate", "conf_low", "conf_high")])
