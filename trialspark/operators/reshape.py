"""Long and wide reshaping with explicit, ordered column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.columns import qcol


def to_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
            name: str = "name", value: str = "value") -> DataFrame:
    """Melt measure columns into (name, value) rows, keeping missing values."""
    return df.unpivot([qcol(i) for i in ids], [qcol(m) for m in measures], name, value)


def to_wide(df: DataFrame, unit: Sequence[str], name: str, value: str,
            names: Sequence[str]) -> DataFrame:
    """One row per unit and a column per listed name, in the listed order.

    The names are given, never discovered, so the output schema is stable and the pivot needs
    no extra job.  A name that a unit holds twice fails the job, which names both.
    """
    twice = F.raise_error(F.concat(F.lit("two values of "), F.first(qcol(name)), F.lit(" for "),
                                   F.to_json(F.struct(*[F.first(qcol(u)).alias(u) for u in unit]))))
    wide = (df.groupBy(*[qcol(u) for u in unit])
              .pivot(name, list(names))
              .agg(F.when(F.count(F.lit(1)) > 1, twice).otherwise(F.first(qcol(value)))))
    return wide.select(*[qcol(u) for u in unit], *[qcol(n) for n in names])


def filled_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The columns with at least one non-null value, in the given order (one aggregate job)."""
    if not columns:
        return []
    counts = df.agg(*[F.count(qcol(c)).alias(f"c{i}") for i, c in enumerate(columns)]).collect()[0]
    return [c for i, c in enumerate(columns) if counts[f"c{i}"] > 0]


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns that are null on every row; ``keep`` columns always stay."""
    candidates = [c for c in df.columns if c not in keep]
    filled = set(filled_columns(df, candidates))
    return df.select(*[qcol(c) for c in df.columns if c in keep or c in filled])
