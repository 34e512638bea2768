"""Helpers shared by the corpus operators: saved steps, row keys and Arrow passes over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from trialspark.session import new_run_dir, ship_package


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a step to a new folder under the shared folder and read it back.

    This cuts the lineage: later jobs reread the step from files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's own contents, the same in every run.

    Rows that repeat in all of ``columns`` share a key, and so get the same decision.
    """
    return F.xxhash64(*[F.col(c) for c in columns])


def wide_enough(spark: SparkSession) -> int:
    """Partitions for steps whose work is done in Python, which Spark must not merge by bytes."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism)


def map_batches(df: DataFrame, schema: str, make: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``make`` to each Arrow batch; it returns the new batch's columns by name."""
    ship_package(df.sparkSession)
    fields = _parse_datatype_string(schema)
    names = fields.fieldNames()
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = make(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[n], type=k) for n, k in zip(names, kinds)], names=names)

    return df.mapInArrow(run, fields)


def add_columns(df: DataFrame, schema: str, make: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """``df`` with columns worked out batch by batch; they replace columns of the same name."""
    ship_package(df.sparkSession)
    new = _parse_datatype_string(schema)
    taken = {n.lower() for n in new.fieldNames()}
    old = [i for i, c in enumerate(df.columns) if c.lower() not in taken]
    names = [df.columns[i] for i in old] + new.fieldNames()
    kinds = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = make(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in old]
                    + [pa.array(made[f.name], type=k) for f, k in zip(new, kinds)], names=names)

    return df.mapInArrow(run, StructType([df.schema[i] for i in old] + list(new)))


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, with null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def running_starts(df: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``first``: the sum of ``size`` over all rows that come earlier by ``order``.

    Rows are range-partitioned and summed within their partition; one number per partition then places
    the partitions behind each other.
    """
    ship_package(df.sparkSession)
    fields = df.select("*", F.lit(0).alias("part"), F.lit(0).cast("long").alias("first")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = total + batch.column(size).to_numpy().cumsum()
            starts = ends - batch.column(size).to_numpy()
            total = int(ends[-1]) if len(ends) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(ends), part, np.int32)), pa.array(starts, pa.int64())],
                names=fields.fieldNames())

    ranged = (df.repartitionByRange(wide_enough(df.sparkSession), *order).sortWithinPartitions(*order)
              .mapInArrow(run, fields))
    placed = saved(ranged, "starts")
    totals = {r["part"]: r["total"] for r in placed.groupBy("part").agg(F.sum(size).alias("total")).collect()}
    bases, base = [], 0
    for part in sorted(totals):
        bases.append((part, base))
        base += totals[part]
    before = df.sparkSession.createDataFrame(bases, "_part int, _base long")
    return (placed.join(F.broadcast(before), F.col("part") == F.col("_part"))
            .withColumn("first", F.col("first") + F.col("_base")).drop("part", "_part", "_base"))
