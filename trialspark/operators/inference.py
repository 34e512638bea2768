"""Group-level tests as DataFrame operations: one-sample t-test, Pearson test, agreement ICC.

Each test is an aggregate over the scores (one pass, partial sums combined before the shuffle)
followed by column arithmetic on the aggregated rows.  Only quantile inversion leaves the JVM,
and then only for the handful of aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.columns import qcol
from trialspark.functions.distributions import (f_quantile, f_upper_p, t_quantile,
                                                t_two_sided_p)
from trialspark.operators.summarize import pearson

TEST_COLUMNS = ["estimate", "statistic", "p_value", "df", "conf_low", "conf_high",
                "method", "alternative"]


def t_test(df: DataFrame, value: str, by: Sequence[str] = (), mu: float = 0.0,
           level: float = 0.95, min_n: int = 2) -> DataFrame:
    """Two-sided one-sample t-test of ``value`` against ``mu`` per group, as tidy rows.

    Missing values are left out.  Groups with fewer than ``min_n`` values give no row.  Where the
    sample SD is zero the statistic, p-value and interval are null.
    """
    v = qcol(value)
    agg = df.groupBy(*[qcol(b) for b in by]).agg(
        F.count(v).alias("_n"), F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))
    agg = agg.filter(F.col("_n") >= min_n)
    n, mean, sd = F.col("_n"), F.col("_mean"), F.col("_sd")
    dof = (n - 1).cast("double")
    se = F.when(sd > 0, sd / F.sqrt(n.cast("double")))
    stat = F.try_divide(mean - F.lit(float(mu)), se)
    half_width = t_quantile(F.lit(0.5 + level / 2.0), dof) * se
    return agg.select(
        *[qcol(b) for b in by],
        mean.alias("estimate"),
        stat.alias("statistic"),
        t_two_sided_p(stat, dof).alias("p_value"),
        dof.alias("df"),
        (mean - half_width).alias("conf_low"),
        (mean + half_width).alias("conf_high"),
        F.lit("One Sample t-test").alias("method"),
        F.lit("two.sided").alias("alternative"))


def correlation_test(df: DataFrame, x: str, y: str, by: Sequence[str] = (),
                     level: float = 0.95) -> DataFrame:
    """Pearson correlation test over complete (x, y) pairs per group, as tidy rows.

    ``t = r sqrt((n - 2) / (1 - r^2))`` on n - 2 degrees of freedom; the interval is Fisher's
    ``tanh(atanh(r) +- z / sqrt(n - 3))`` and needs n >= 4.  Statistics are null where a series is
    constant or n < 3.
    """
    xc, yc = qcol(x).cast("double"), qcol(y).cast("double")
    pairs = df.filter(xc.isNotNull() & yc.isNotNull())
    agg = pairs.groupBy(*[qcol(b) for b in by]).agg(
        F.count(F.lit(1)).alias("_n"), pearson(xc, yc).alias("_r"))
    n, r = F.col("_n"), F.col("_r")
    dof = (n - 2).cast("double")
    enough = n >= 3
    stat = F.when(enough, r * F.sqrt(F.try_divide(dof, 1.0 - r * r)))
    z = _normal_quantile(0.5 + level / 2.0)
    fisher = F.atanh(r)
    spread = F.when(n >= 4, F.lit(z) / F.sqrt((n - 3).cast("double")))
    return agg.select(
        *[qcol(b) for b in by],
        r.alias("estimate"),
        stat.alias("statistic"),
        F.when(enough, t_two_sided_p(stat, dof)).alias("p_value"),
        dof.alias("df"),
        F.tanh(fisher - spread).alias("conf_low"),
        F.tanh(fisher + spread).alias("conf_high"),
        F.lit("Pearson's product-moment correlation").alias("method"),
        F.lit("two.sided").alias("alternative"))


def _normal_quantile(p: float) -> float:
    """Standard normal quantile, a constant of the test's confidence level."""
    return NormalDist().inv_cdf(p)


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side (each is broadcast; every input has one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for frame in frames[1:]:
        out = out.join(F.broadcast(frame.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


ICC_COLUMNS = ["subjects", "value", "r0", "f_value", "df1", "df2", "p_value", "conf_level",
               "lbound", "ubound"]


def icc_agreement(df: DataFrame, unit: str, occasion: str, value: str, level: float = 0.95,
                  ci_basis: str = "single") -> DataFrame:
    """Two-way, absolute-agreement, average-measure ICC with its F test and interval.

    Uses the units observed on every occasion with a non-missing value.  Mean squares come from
    three aggregates: the grand moments, per-unit means and per-occasion means.  The interval is
    McGraw and Wong's, built from ICC(A,1) (``ci_basis="single"``) or from ICC(A,k) itself
    (``ci_basis="average"``), with Satterthwaite degrees of freedom.
    """
    u, o, v = qcol(unit), qcol(occasion), qcol(value).cast("double")
    obs = df.filter(v.isNotNull()).select(u.alias("_u"), o.alias("_o"), v.alias("_v"))
    k_total = obs.select(F.countDistinct("_o").alias("_k"))
    per_unit = obs.groupBy("_u").agg(F.count(F.lit(1)).alias("_c"), F.avg("_v").alias("_um"))
    complete_units = one_row_join(per_unit, k_total).filter(F.col("_c") == F.col("_k"))
    complete = obs.join(complete_units.select("_u"), "_u", "left_semi")
    grand = complete.agg(F.count(F.lit(1)).alias("_rows"), F.var_samp("_v").alias("_vt"))
    units = complete_units.agg(F.count(F.lit(1)).alias("_n"), F.var_samp("_um").alias("_vu"))
    occasions = complete.groupBy("_o").agg(F.avg("_v").alias("_om")).agg(
        F.count(F.lit(1)).alias("k"), F.var_samp("_om").alias("_vo"))
    stats = one_row_join(grand, units, occasions)

    n = F.col("_n").cast("double")
    k = F.col("k").cast("double")
    ss_total = (F.col("_rows") - 1) * F.col("_vt")
    ss_rows = k * (n - 1) * F.col("_vu")
    ss_cols = n * (k - 1) * F.col("_vo")
    ss_err = ss_total - ss_rows - ss_cols
    df1 = n - 1
    df2 = (n - 1) * (k - 1)
    stats = stats.select(
        F.col("_n").alias("subjects"), n.alias("n"), k.alias("k"),
        (ss_rows / df1).alias("msr"), (ss_cols / (k - 1)).alias("msc"),
        F.try_divide(ss_err, df2).alias("mse"), df1.alias("df1"), df2.alias("df2"))

    msr, msc, mse = F.col("msr"), F.col("msc"), F.col("mse")
    n, k = F.col("n"), F.col("k")
    icc_avg = F.try_divide(msr - mse, msr + (msc - mse) / n)
    icc_single = F.try_divide(msr - mse, msr + (k - 1) * mse + k * (msc - mse) / n)
    rho = icc_single if ci_basis == "single" else icc_avg
    alpha = 1.0 - level
    stats = stats.withColumn("_a", F.try_divide(k * rho, n * (1 - rho)))
    a = F.col("_a")
    b = 1 + (n - 1) * a
    v_sat = F.try_divide((a * msc + b * mse) ** 2,
                         (a * msc) ** 2 / (k - 1) + (b * mse) ** 2 / ((n - 1) * (k - 1)))
    stats = stats.withColumn("_v", v_sat)
    fl = f_quantile(F.lit(1 - alpha / 2), F.col("df1"), F.col("_v"))
    fu = f_quantile(F.lit(1 - alpha / 2), F.col("_v"), F.col("df1"))
    lower = F.try_divide(n * (msr - fl * mse), fl * (msc - mse) + n * msr)
    upper = F.try_divide(n * (fu * msr - mse), msc - mse + n * fu * msr)
    f_value = F.try_divide(msr, mse)
    return stats.select(
        F.col("subjects").cast("long").alias("subjects"),
        icc_avg.alias("value"),
        F.lit(0.0).alias("r0"),
        f_value.alias("f_value"),
        F.col("df1"), F.col("df2"),
        f_upper_p(f_value, F.col("df1"), F.col("df2")).alias("p_value"),
        F.lit(float(level)).alias("conf_level"),
        lower.alias("lbound"), upper.alias("ubound"))
