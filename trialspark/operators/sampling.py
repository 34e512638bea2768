"""Exact, seeded, partition-independent sampling and pairing.

Random order comes from a seeded 64-bit hash of a row id, never from a random number stream, so
the same seed gives the same halves however the data are partitioned or retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialspark.functions.columns import qcol
from trialspark.session import new_run_dir
from trialspark.sources.versioned import publish_version


def seeded_key(seed: int, row_id: str) -> Column:
    """A pseudo-random sort key for a row: a 64-bit hash of the seed and the row id."""
    return F.xxhash64(F.lit(int(seed)), qcol(row_id))


def exact_half_label(df: DataFrame, strata: Sequence[str], row_id: str, seed: int,
                     fraction: float = 0.5, half: str = "half", size: str | None = None) -> DataFrame:
    """Label exactly round-half-even(m * fraction) rows of every stratum ``1``, the rest ``2``.

    Rows are ranked by the seeded hash within their stratum; ties fall back to the row id.
    Null levels form their own strata.
    """
    part = [qcol(s) for s in strata]
    w = Window.partitionBy(*part).orderBy(seeded_key(seed, row_id), qcol(row_id))
    m = F.count(F.lit(1)).over(Window.partitionBy(*part))
    first = F.bround(m * F.lit(float(fraction)), 0)
    out = df.withColumn("_m", m).withColumn(
        half, F.when(F.row_number().over(w) <= first, F.lit(1)).otherwise(F.lit(2)).cast("int"))
    if size:
        out = out.withColumnRenamed("_m", size)
    else:
        out = out.drop("_m")
    return out


def number_within(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """1-based position of each row within its group, by the given order (missing values last)."""
    w = Window.partitionBy(*[qcol(b) for b in by]).orderBy(
        *[qcol(o).asc_nulls_last() for o in order])
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def number_all(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """1-based position of each row in the whole table, by the given order, without gaps.

    Rows are sorted across the cluster and written once with their place in their partition.  One count per partition
    then says how many rows lie before it, so no task sees more than its own partition.  The order must be total for
    positions that don't depend on how the rows arrive.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()
    ordered = df.orderBy(*[qcol(o).asc_nulls_last() for o in order]).withColumns(
        {"_part": F.shiftright(place, 33), name: place.bitwiseAND(F.lit((1 << 33) - 1))})
    placed = spark.read.parquet(publish_version(ordered, f"{new_run_dir(spark, 'positions')}/rows"))
    counts = {r["_part"]: r["count"] for r in placed.groupBy("_part").count().collect()}
    before, starts = 1, []
    for part in range(max(counts, default=-1) + 1):
        starts.append(before)
        before += counts.get(part, 0)
    first = F.array(*[F.lit(s).cast("long") for s in starts or [1]])
    return placed.withColumn(name, qcol(name) + first[F.col("_part").cast("int")]).drop("_part")


def pair_by_ordinal(df: DataFrame, by: Sequence[str], condition: str, a, b, value: str,
                    order: Sequence[str], k: str = "k") -> DataFrame:
    """Pair the k-th row of condition ``a`` with the k-th row of condition ``b`` in each group.

    Returns ``by``, ``k``, ``<value>_a`` and ``<value>_b``; rows without a partner are dropped.
    """
    cond = qcol(condition)
    side_a = number_within(df.filter(cond == F.lit(a)), by, order, k).select(
        *by, k, qcol(value).alias("_va"))
    side_b = number_within(df.filter(cond == F.lit(b)), by, order, k).select(
        *by, k, qcol(value).alias("_vb"))
    return side_a.join(side_b, [*by, k], "inner")
