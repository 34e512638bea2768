"""Tables in buckets by a key, of which a merge rewrites only the buckets it touches.

The rows lie in folders that are written once and never changed.  Each version of the table is a short list that names the
folder of every bucket, so a merge publishes new folders and unchanged ones together, in one step.  Readers of an
earlier version keep theirs, and a merge that fails or runs again leaves no half of itself behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.columns import qcol
from trialspark.sources.versioned import current_version, new_version, publish_version

#: Of a table of some gigabytes, a few files or subjects touch a small part; give larger tables more.
BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    """The bucket of a row by its key."""
    return F.pmod(F.xxhash64(*[qcol(k) for k in keys]), F.lit(buckets)).cast("int")


def touched_buckets(keys: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """The buckets in which the keys of a table lie; there are at most ``buckets``."""
    return [r[0] for r in keys.select(bucket_of(keys.columns, buckets)).distinct().collect()]


def bucket_folders(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of every bucket that holds rows; empty for a table that isn't there yet."""
    version = current_version(spark, f"{table_dir}/lists")
    return {} if version is None else {r["bucket"]: r["folder"] for r in spark.read.parquet(version).collect()}


def read_buckets(spark: SparkSession, table_dir: str, schema, only: Sequence[int] | None = None) -> DataFrame:
    """The table's rows, or those of some buckets."""
    folders = [f for b, f in bucket_folders(spark, table_dir).items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_rows(rows: DataFrame, touched: DataFrame, table_dir: str, buckets: int = BUCKETS) -> None:
    """Replace all rows of the ``touched`` keys by ``rows``; other keys keep theirs.

    ``touched`` has the key columns alone.  A touched key without new rows is removed.  Running the same merge
    twice changes nothing.  A table keeps the number of buckets that it began with.
    """
    spark, keys = rows.sparkSession, touched.columns
    only = touched_buckets(touched, buckets)
    kept = read_buckets(spark, table_dir, rows.schema, only).join(touched, keys, "left_anti").select(*rows.columns)
    data = f"{table_dir}/{new_version('rows-')}"
    (kept.unionByName(rows).withColumn("_bucket", bucket_of(keys, buckets)).repartition(max(len(only), 1), "_bucket")
     .write.partitionBy("_bucket").parquet(data))
    written = spark.read.parquet(data).select("_bucket").distinct().collect() if only else []
    folders = {b: f for b, f in bucket_folders(spark, table_dir).items() if b not in only}
    folders |= {r["_bucket"]: f"{data}/_bucket={r['_bucket']}" for r in written}
    publish_version(spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1), f"{table_dir}/lists")
