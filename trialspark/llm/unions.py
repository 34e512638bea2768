"""Grouping rows that are linked, directly or through others: within runs, then across the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from trialspark.llm.tables import saved, wide_enough
from trialspark.session import ship_package


def link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]``; ``parent`` holds every row's root, the lowest of its set."""
    while True:
        roots = parent[a], parent[b]
        apart = roots[0] != roots[1]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        parent[np.maximum(*roots)[apart]] = np.minimum(*roots)[apart]
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def link_runs(keys: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Root of every row after linking all close pairs of equal ``keys``, which are sorted.

    Pairs at distance 1, 2, ... in the order are tried together; those already connected are skipped.
    """
    parent, left, step = np.arange(len(keys)), np.arange(len(keys)), 1
    while True:
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return parent
        apart = left[parent[left] != parent[left + step]]
        near = apart[close(apart, apart + step)] if len(apart) else apart
        if len(near):
            link(parent, near, near + step)
        step += 1


def map_runs(df: DataFrame, key: str, schema: str, make: Callable[[pa.Table], dict]) -> DataFrame:
    """Bring rows of equal ``key`` (a long) together and apply ``make`` to whole runs of them.

    Rows stream through in the key's order, a few batches at a time; ``make`` may get several runs.
    """
    ship_package(df.sparkSession)
    fields = _parse_datatype_string(schema)
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def made(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(p.num_rows for p in parts):
            out = make(pa.Table.from_batches(parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], type=k) for f, k in zip(fields, kinds)], names=fields.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                keys = batch.column(key).to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut or (held and held[-1].column(key)[-1].as_py() != keys[-1]):
                    yield from made([*held, batch.slice(0, cut)])
                    held = []
                held.append(batch.slice(cut))
        yield from made(held)

    # A join on the same key would stand in for a plain repartition by it, and may split a large key over several tasks.
    return (df.repartition(wide_enough(df.sparkSession), F.xxhash64(key)).sortWithinPartitions(key)
            .mapInArrow(run, fields))


def split_large(df: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Deal groups of over ``most`` rows out as smaller ones in which every two rows still meet.

    A large group is cut into blocks of about half of ``most``.  Each block, and each two blocks, form a new
    group; ``block`` tells a row's own, so that a pair can be counted in one group only.
    """
    large = df.groupBy(F.col(key).alias("_large")).count().where(F.col("count") > most)
    blocks = F.coalesce(F.ceil(2 * F.col("count") / most).cast("int"), F.lit(1))
    pair = F.xxhash64(key, F.least("block", "_other"), F.greatest("block", "_other"))
    return (df.join(large, F.col(key) == F.col("_large"), "left")
            .withColumn("_blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn(key, F.when(F.col("_blocks") > 1, pair).otherwise(F.col(key)))
            .drop("_large", "count", "_blocks", "_other"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all nodes in ``links`` (a, b).

    Every round gives a node the smallest label among its own, its neighbours' and its label's own
    label.  A node whose label fell also tells its former label, so that whole groups merge at once.  Labels
    are written to the shared folder each round, until none changes.  Joins
    meet only written tables, so that Spark can split a node with very many neighbours.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(links.select(F.inline(ways)).distinct(), "links")
    labels = saved(both.groupBy("a").agg(F.min("b").alias("b"))
                   .select(F.col("a").alias("node"), F.least("a", "b").alias("component"), F.col("a").alias("former")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.drop("former")
        total = now
        of = labels.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        none = F.lit(None).cast("long")
        heard = both.join(of, F.col("b") == F.col("_node")).select("a", "_component", none)
        higher = labels.join(of, F.col("component") == F.col("_node")).select("node", "_component", none)
        fallen = labels.where("former != component").select("former", "component", none)
        labels = saved(labels.select("node", "component", "component").toDF("node", "component", "former")
                       .union(heard).union(higher).union(fallen).groupBy("node")
                       .agg(F.min("component").alias("component"), F.max("former").alias("former")), "labels")
