"""Reading the stored trial tables.

Each study keeps one Parquet table of raw log lines.  A line that was delivered more than once
appears once per delivery with the same ``row_id``; :func:`distinct_lines` keeps one copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER_TRIALS = "marker_trials"
POSITIONAL_TRIALS = "positional_trials"
SESSION_TRIALS = "session_trials"
#: Lines that the per-file steps of one task hold at most, give or take a file.
LINES_PER_PARTITION = 100_000
#: Bytes of a stored table that one task reads at most.
BYTES_PER_TASK = 16 << 20


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_in_small_parts(spark: SparkSession) -> None:
    """Let tasks of this session read at most ``BYTES_PER_TASK`` of a file.

    A task that deals its lines out to many partitions first sorts them in memory, where they need some twenty times
    their bytes in the file.  A lower setting of the session stays.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > BYTES_PER_TASK:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(BYTES_PER_TASK))


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one stored table; ``columns`` prunes the scan to what the job needs."""
    read_in_small_parts(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def in_even_partitions(df: DataFrame, unit: str) -> DataFrame:
    """The rows shuffled by run file, into more partitions the more rows there are."""
    read_in_small_parts(df.sparkSession)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(df.count() / LINES_PER_PARTITION)), F.col(f"`{unit}`"))


def distinct_lines(df: DataFrame, unit: str | None = None) -> DataFrame:
    """One row per line (per ``row_id``).

    The stored tables promise that lines equal in ``row_id`` are whole-row copies, so removing
    copies is a plain ``distinct()``: a hash aggregate on the line's columns.  With ``unit``
    (the run-file column) the lines are first shuffled by file; the de-duplication then needs
    no shuffle of its own, and every later per-file step (outlier moments over a file's task
    block, cell summaries, positions within the file) finds its rows already in place, so a
    study's whole scoring plan moves the table across the network once.  A file is a few hundred
    lines, so partitioning by file stays even whatever codes or studies dominate the data.

    The per-file steps of one task each hold its lines in memory, so a task needs many times the bytes that it reads.
    The partition count is therefore explicit: adaptive execution, which sees only those bytes, would merge partitions.
    It grows with the number of lines, so that a task's memory does not.
    """
    if unit is not None:
        df = in_even_partitions(df, unit)
    return df.distinct()
