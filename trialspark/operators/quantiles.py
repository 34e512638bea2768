"""Exact order statistics of a column of any length, found on the executors.

Equal values are counted together and the counts range-partitioned by value.  The partitions'
totals tell which partition holds a wanted rank, and a running count finds the value in it.  The
driver receives one number per partition and one value per rank, whatever the column holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.functions.columns import qcol
from trialspark.session import ensure_checkpoint_dir


def _counted(values: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with their counts and range partition, written once."""
    ensure_checkpoint_dir(values.sparkSession)
    partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (values.select(qcol(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
            .groupBy("v").count().repartitionByRange(partitions, "v")
            .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))


def _at_ranks(counted: DataFrame, totals: list[tuple[int, int]],
              ranks: Iterable[int]) -> dict[int, float]:
    """The values at 0-based ranks; ``totals`` has each partition's rows in value order."""
    inside, before = {}, 0
    for part, rows in totals:
        inside.update({k: (part, k - before) for k in ranks if before <= k < before + rows})
        before += rows
    upto = F.sum("count").over(Window.partitionBy("part").orderBy("v"))
    placed = (counted.filter(F.col("part").isin(sorted({part for part, _ in inside.values()})))
              .withColumn("upto", upto))
    hit = {k: (F.col("part") == part) & (F.col("upto") > at) & (F.col("upto") - F.col("count") <= at)
           for k, (part, at) in inside.items()}
    row = placed.agg(*[F.max(F.when(found, F.col("v"))).alias(str(k))
                       for k, found in hit.items()]).collect()[0]
    return {k: row[str(k)] for k in hit}


def exact_quantiles(values: DataFrame, column: str, probs: Sequence[float]) -> list[float]:
    """Quantiles by linear interpolation between order statistics (R's default type 7)."""
    counted = _counted(values, column)
    totals = sorted((r["part"], r["n"]) for r in
                    counted.groupBy("part").agg(F.sum("count").alias("n")).collect())
    n = sum(rows for _, rows in totals)
    if n == 0:
        return [None] * len(probs)
    places = [(n - 1) * p for p in probs]
    found = _at_ranks(counted, totals, {f(h) for h in places for f in (math.floor, math.ceil)})
    return [found[math.floor(h)] + (h - math.floor(h)) * (found[math.ceil(h)] - found[math.floor(h)])
            for h in places]
