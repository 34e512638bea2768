"""Versioned tables: replace a table's contents without deleting anything.

A table folder holds one sub-folder per published version, named so that names sort by time.
Writers always write a fresh version; readers take the newest complete one (the one with
Spark's ``_SUCCESS`` marker).  A rerun therefore replaces the table for every reader in one
step, and a failed write never leaves a half-written current table.
"""

from __future__ import annotations

import time
import uuid

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trialspark.functions.columns import qcol

_PREFIX = "v="


def new_version(prefix: str = _PREFIX) -> str:
    """A new folder name; names sort by the time they were made."""
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table and return the version folder."""
    path = f"{table_dir.rstrip('/')}/{new_version()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark's file columns state it."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def publish_ordered_files(tables: Mapping[str, DataFrame], table_dir: str, order: Sequence[str], without: Sequence[str] = (),
                          fmt: str = "csv", **options) -> str:
    """Publish each table as one file of the given name, its rows in ``order``, all in one new version.

    Columns in ``without`` are left out of the files.  A single file needs a single writer: one task per file
    streams the sorted partitions into it, one after the other, and holds none of them whole.  Readers see the new files
    together once all are complete.  Returns the version folder.
    """
    version = f"{table_dir.rstrip('/')}/{new_version()}"
    for name, df in tables.items():
        parts = f"{version}/_{name}"
        (df.orderBy(*[qcol(c) for c in order]).drop(*without).coalesce(1)
         .write.mode("errorifexists").format(fmt).options(**options).save(parts))
        fs, written = _fs_and_path(df.sparkSession, f"{parts}/part-*")
        fs.rename(fs.globStatus(written)[0].getPath(), _fs_and_path(df.sparkSession, f"{version}/{name}")[1])
    fs.create(_fs_and_path(df.sparkSession, f"{version}/_SUCCESS")[1]).close()
    return version


def list_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete versions of the table, oldest first."""
    fs, root = _fs_and_path(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(status.getPath().toString())
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet", **options) -> DataFrame:
    """The newest complete version of the table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.format(fmt).options(**options).load(path)
