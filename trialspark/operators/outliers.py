"""Per-group moments and k-SD outlier flags.

Two plans, chosen by the caller who knows the groups.  For groups of unbounded size the moments
come from a grouped aggregate joined back to the rows: partial sums combine inside each map
task, so a very large group never has to sit in one task, and adaptive execution either
broadcasts the small moment table or splits a skewed partition of the rows when it joins them
back.  For groups known to be small (one task block of one run file) ``small_groups=True`` uses
an unordered window over the group instead: when the rows are already partitioned by a prefix
of the group keys (the run file), the window needs no shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialspark.functions.columns import qcol


def group_moments(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Mean and sample SD of each measure per group, ignoring missing values.

    Columns ``<m>_mean`` and ``<m>_sd``; SD is null for fewer than two values.
    """
    aggs = []
    for m in measures:
        aggs.append(F.avg(qcol(m)).alias(f"{m}_mean"))
        aggs.append(F.stddev_samp(qcol(m)).alias(f"{m}_sd"))
    return df.groupBy(*[qcol(b) for b in by]).agg(*aggs)


def with_group_moments(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                       small_groups: bool = False) -> DataFrame:
    """Attach each row's group mean and SD for every measure (rows with a null key get nulls).

    ``small_groups`` computes them over a window on ``by`` instead of an aggregate and a join.
    """
    if small_groups:
        w = Window.partitionBy(*[qcol(b) for b in by])
        null_key = None
        for b in by:
            test = qcol(b).isNull()
            null_key = test if null_key is None else null_key | test
        cols = {}
        for m in measures:
            cols[f"{m}_mean"] = F.when(~null_key, F.avg(qcol(m)).over(w))
            cols[f"{m}_sd"] = F.when(~null_key, F.stddev_samp(qcol(m)).over(w))
        return df.withColumns(cols)
    moments = group_moments(df, by, measures)
    return df.join(moments, on=list(by), how="left")


def outlier_flag(value: Column, mean: Column, sd: Column, k: float = 3.0) -> Column:
    """True when ``value`` is at or beyond ``mean +- k*sd``; false if value or SD is missing.

    Both bounds are inclusive, so an SD of zero flags every non-null value of the group.
    """
    high = value >= mean + F.lit(k) * sd
    low = value <= mean - F.lit(k) * sd
    return F.coalesce(high | low, F.lit(False))


def flag_outliers(df: DataFrame, by: Sequence[str], measures: Sequence[str], k: float = 3.0,
                  keep_moments: bool = False, small_groups: bool = False) -> DataFrame:
    """Add ``flag_<m>`` for every measure, from moments of its group."""
    out = with_group_moments(df, by, measures, small_groups)
    for m in measures:
        out = out.withColumn(f"flag_{m}", outlier_flag(qcol(m), F.col(f"{m}_mean"), F.col(f"{m}_sd"), k))
    if not keep_moments:
        out = out.drop(*[f"{m}_mean" for m in measures], *[f"{m}_sd" for m in measures])
    return out
