"""Cell summaries and score contrasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions.columns import qcol


def summarize_cells(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str],
                    count_name: str = "n_rows") -> DataFrame:
    """Per cell: the row count and each measure's mean over non-missing values.

    ``measures`` maps output name to input column.  Null levels form their own groups.  A mean
    over no values is null.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.avg(qcol(src)).alias(out) for out, src in measures.items()]
    return df.groupBy(*[qcol(k) for k in keys]).agg(*aggs)


def strict_mean(value: Column) -> Column:
    """Mean that is null as soon as one value is missing, or when there are no values."""
    return F.when(F.count(F.lit(1)) == F.count(value), F.avg(value))


def condition_contrast(df: DataFrame, by: Sequence[str], condition: str, value: str,
                       a, b, name: str = "effect", skip_nulls: bool = False) -> DataFrame:
    """Mean of ``value`` where ``condition == a`` minus the mean where it equals ``b``, per group.

    Missing when either side has no rows; with ``skip_nulls=False`` one missing value on a side
    also makes the contrast missing.
    """
    cond, val = qcol(condition), qcol(value)
    in_a, in_b = cond == F.lit(a), cond == F.lit(b)
    va, vb = F.when(in_a, val), F.when(in_b, val)
    n_a = F.sum(in_a.cast("long"))
    n_b = F.sum(in_b.cast("long"))
    if skip_nulls:
        mean_a, mean_b = F.avg(va), F.avg(vb)
    else:
        mean_a = F.when((n_a > 0) & (F.count(va) == n_a), F.avg(va))
        mean_b = F.when((n_b > 0) & (F.count(vb) == n_b), F.avg(vb))
    return df.groupBy(*[qcol(k) for k in by]).agg((mean_a - mean_b).alias(name))


def describe_scores(df: DataFrame, by: Sequence[str], value: str,
                    skip_nulls: bool = False) -> DataFrame:
    """Count, mean and sample SD of ``value`` per group.

    ``n`` counts rows.  With ``skip_nulls=False`` a missing value makes mean and SD missing.
    """
    v = qcol(value)
    n = F.count(F.lit(1))
    if skip_nulls:
        mean, sd = F.avg(v), F.stddev_samp(v)
    else:
        complete = n == F.count(v)
        mean, sd = F.when(complete, F.avg(v)), F.when(complete, F.stddev_samp(v))
    return df.groupBy(*[qcol(k) for k in by]).agg(n.alias("n"), mean.alias("mean"), sd.alias("sd"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate; null (never an error) for a constant series or n < 2."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
