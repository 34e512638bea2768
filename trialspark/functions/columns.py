"""Column expressions shared by the study jobs.

Everything here builds a ``Column`` and stays inside Spark's generated code; nothing is a
Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """A column by its literal name; dots and spaces are not read as struct access."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN means missing in the logs; Spark would otherwise average it and sort it last."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def first_filled(markers: Sequence[tuple[str, str]]) -> Column:
    """Label of the first marker column that is filled, in the given order, else null."""
    expr = None
    for label, column in markers:
        cond = qcol(column).isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def count_filled(columns: Iterable[str]) -> Column:
    """How many of the columns are non-null on the row."""
    total = F.lit(0)
    for column in columns:
        total = total + qcol(column).isNotNull().cast("int")
    return total


def by_position(pos: Column, ranges: Sequence[tuple[str, int, int]]) -> Column:
    """Label from inclusive position ranges ``(label, first, last)``; null outside them."""
    expr = None
    for label, lo, hi in ranges:
        cond = pos.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def recode(c: Column, mapping: Mapping, default=None) -> Column:
    """Map levels to new values; unmapped non-null levels get ``default``, null stays null."""
    expr = None
    for src, dst in mapping.items():
        cond = c == F.lit(src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return expr.when(c.isNull(), F.lit(None)).otherwise(F.lit(default))


def relative_error(estimate: Column, truth: Column) -> Column:
    """Signed ``(estimate - truth) / truth``; null when truth is zero or either side is null."""
    return F.try_divide(estimate - truth, truth)


def level_text(c: Column) -> Column:
    """A factor level as key text; a missing level is written ``NA``."""
    return F.coalesce(c.cast("string"), F.lit("NA"))


def key_from_template(parts: Sequence) -> Column:
    """Concatenate literal strings and level columns into a cell key."""
    pieces = [F.lit(p) if isinstance(p, str) else level_text(p) for p in parts]
    return F.concat(*pieces)


def round_even(c: Column, digits: int = 0) -> Column:
    """Round half to even, as R's ``round`` does on the printed decimal."""
    return F.bround(c, digits)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC month."""
    return F.trunc(utc_date(ts), "month")


_STAMP = r"^(\d{4}-\d{2}-\d{2})_(\d{2})h(\d{2})\.(\d{2})\.(\d{3})$"


def parse_session_stamp(stamp: Column) -> Column:
    """Parse ``YYYY-MM-DD_HHhMM.SS.mmm`` (UTC) to a timestamp; null when it does not parse."""
    ok = stamp.rlike(_STAMP)
    day = F.try_to_date(F.regexp_extract(stamp, _STAMP, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(stamp, _STAMP, 2).cast("long")
    mi = F.regexp_extract(stamp, _STAMP, 3).cast("long")
    ss = F.regexp_extract(stamp, _STAMP, 4).cast("long")
    ms = F.regexp_extract(stamp, _STAMP, 5).cast("long")
    valid = ok & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    micros = (F.unix_date(day).cast("long") * F.lit(86_400_000_000)
              + hh * F.lit(3_600_000_000) + mi * F.lit(60_000_000) + ss * F.lit(1_000_000)
              + ms * F.lit(1_000))
    return F.when(valid, F.timestamp_micros(micros))
