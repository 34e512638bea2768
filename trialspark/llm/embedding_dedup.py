"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.tables import saved
from trialspark.llm.unions import components, link, map_runs, split_large

#: Trees, and how far beyond a split a vector still goes to both sides.
TREES, OVERLAP = 4, 0.03
#: Directions that are tried for each split.
TRIED = 12
#: Sampled vectors that a leaf keeps at least, and vectors of a leaf that one task files at once.
LEAST_SAMPLED, PART = 64, 100_000


def _grow(x: np.ndarray, leaf: int, random: np.random.Generator):
    """A tree over unit vectors: (direction, place, lower side, upper side), or None for a leaf.

    Of several random splits the one with the least pairs left to compare is taken.  Vectors that
    no split can part, such as a dense group, stay in one leaf.
    """
    if len(x) <= leaf:
        return None
    best = (0.85, None, None)
    for direction in random.standard_normal((TRIED, x.shape[1])):
        direction /= np.linalg.norm(direction)
        along = np.sort(x @ direction)
        for place in np.quantile(along, (0.15, 0.3, 0.4, 0.5, 0.6, 0.7, 0.85)):
            lower = np.searchsorted(along, place + OVERLAP) / len(x)
            upper = 1 - np.searchsorted(along, place - OVERLAP) / len(x)
            if lower ** 2 + upper ** 2 < best[0]:
                best = (lower ** 2 + upper ** 2, direction, place)
    if best[1] is None:
        return None
    along = x @ best[1] - best[2]
    return (*best[1:], _grow(x[along <= OVERLAP], leaf, random), _grow(x[along >= -OVERLAP], leaf, random))


def _leaves(tree, x: np.ndarray, rows: np.ndarray, into: list[list[int]], number: int) -> int:
    """Append to each row of ``into`` the leaves it reaches, numbered from ``number``; the next free number."""
    if tree is None:
        for row in rows.tolist():
            into[row].append(number)
        return number + 1
    direction, place, lower, upper = tree
    along = x[rows] @ direction - place
    number = _leaves(lower, x, rows[along <= OVERLAP], into, number)
    return _leaves(upper, x, rows[along >= -OVERLAP], into, number)


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = np.stack([v.values.to_numpy(zero_copy_only=False) for v in vectors]).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal keys starts and ends."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]).tolist()
    return list(zip(edges, edges[1:]))


def filed_in_leaves(points: DataFrame, leaf: int, sample: int) -> DataFrame:
    """``point`` and ``leaf`` for every leaf that a vector reaches, of rows with ``point``, ``label`` and ``embedding``.

    Each label and vector length starts as one leaf.  In every round, each leaf of over ``leaf`` vectors is split by trees
    grown on about ``sample`` of its own vectors: ``TREES`` of them in the first round, one later.  Rounds end
    when no leaf is too large but those that no split can part, such as a dense group.

    Trees are grown in tasks and meet their vectors by a shuffle, so nothing passes through the driver.
    """
    waiting = points.select("point", "embedding", F.xxhash64("label", F.size("embedding")).alias("leaf"))
    settled, trees = [], TREES
    while True:
        def grow(table: pa.Table, trees: int = trees) -> dict:
            leaves, counts = (table.column(c).to_numpy() for c in ("leaf", "count"))
            out = {"_leaf": [], "parts": [], "trees": []}
            for a, b in _runs(leaves):
                unit, random = _unit(table.column("embedding").slice(a, b - a)), np.random.default_rng([5, int(leaves[a]) % 2 ** 64])
                size = max(int(leaf * (b - a) / counts[a]), min(LEAST_SAMPLED, (b - a) // 4))
                grown = [_grow(unit, size, random) for _ in range(trees)]
                if any(grown):
                    out["_leaf"].append(leaves[a])
                    out["parts"].append(-(-int(counts[a]) // PART))
                    out["trees"].append(pickle.dumps(grown))
            return out

        large = waiting.groupBy(F.col("leaf").alias("_leaf")).count().where(F.col("count") > leaf)
        chance = F.pmod(F.xxhash64("point", "leaf"), F.lit(1 << 30)) / (1 << 30)
        chosen = waiting.join(large, F.col("leaf") == F.col("_leaf")).where(chance * F.col("count") < sample)
        grown = saved(map_runs(chosen.select("leaf", "count", "embedding"), "leaf", "_leaf long, parts int, trees binary", grow), "trees")
        split = grown.select("_leaf", "parts")
        settled.append(waiting.join(split, F.col("leaf") == F.col("_leaf"), "left_anti").select("point", "leaf"))
        if grown.isEmpty():
            return reduce(DataFrame.union, settled)

        part = F.pmod(F.xxhash64("point"), "parts")
        rows = (waiting.join(split, F.col("leaf") == F.col("_leaf"))
                .select(F.xxhash64("leaf", part.cast("int")).alias("run"), "leaf", "point", "embedding", F.lit(None).cast("binary").alias("trees")))
        heads = (grown.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select(F.xxhash64("_leaf", "part").alias("run"), F.col("_leaf").alias("leaf"), F.lit(None).cast("long").alias("point"),
                         F.lit(None).cast(points.schema["embedding"].dataType).alias("embedding"), "trees"))
        filed = saved(map_runs(rows.union(heads), "run", "leaf long, point long, embedding array<float>, numbers array<int>", _file), "leaves")
        waiting = (filed.withColumn("number", F.explode("numbers"))
                   .select("point", "embedding", F.xxhash64("leaf", "number").alias("leaf")))
        trees = 1


def _file(table: pa.Table) -> dict:
    """The numbers of the leaves that each vector reaches in the trees of its run."""
    head = table.column("trees").is_valid().to_numpy()
    rows = np.flatnonzero(~head)
    numbers: list[list[int]] = [[] for _ in range(len(head))]
    for a, b in _runs(table.column("run").to_numpy()):
        at = a + int(head[a:b].argmax())
        trees = pickle.loads(table.column("trees")[at].as_py())
        own = np.r_[a:at, at + 1:b]
        for some in np.array_split(own, -(-len(own) // 10_000) or 1):
            if len(some):
                reached: list[list[int]] = [[] for _ in some]
                number, unit = 0, _unit(table.column("embedding").take(pa.array(some)))
                for tree in trees:
                    number = _leaves(tree, unit, np.arange(len(unit)), reached, number)
                for row, leaves in zip(some.tolist(), reached):
                    numbers[row] = leaves
    kept = table.take(pa.array(rows))
    return {c: kept.column(c).combine_chunks() for c in ("leaf", "point", "embedding")} | {"numbers": [numbers[r] for r in rows.tolist()]}


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, leaf: int = 2000, sample: int = 20_000,
                           most: int = 1024) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for rows with ``vec_id``, ``embedding`` and ``label``.

    Vectors of one label and length are linked if their cosine is at least ``least``.  Trees split space by random
    projections until a leaf holds at most ``leaf`` vectors; a vector near a split goes to both sides (see
    ``filed_in_leaves``).  Vectors are compared inside their
    leaves only, in double precision, and a pair that meets in several leaves counts in the first.  A leaf
    emits each vector's number of links and a spanning forest, not its pairs.  Leaves of over
    ``most`` vectors are compared in blocks.

    Equal vectors are filed once and link with each other.  Vectors that are null, zero, or hold null or
    non-finite numbers link with nothing, nor do rows without a label or id.  Vectors that share an id share
    their links.  An empty table gives no rows; extra columns are ignored.
    ``component_id`` is the smallest id reachable; ``kept`` marks the row that has it.
    """
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd & (norm > 0))
    point = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", point.alias("point"))
    points = saved(rows.where("point is not null").groupBy("point")
                   .agg(F.min("vec_id").cast("long").alias("first"), F.count("*").alias("times"),
                        F.first("label").cast("string").alias("label"), F.first("embedding").alias("embedding")), "points")

    leaves = (filed_in_leaves(points, leaf, sample).groupBy(F.col("point").alias("_point"))
              .agg(F.sort_array(F.collect_list("leaf")).alias("leaves")))
    meeting = (points.join(leaves, F.col("point") == F.col("_point"))
               .select("first", "times", "embedding", "leaves", F.posexplode("leaves").alias("at", "group"))
               .withColumn("earlier", F.slice("leaves", 1, F.col("at"))).drop("leaves", "at"))

    def compare(table: pa.Table) -> dict:
        first, times, block = (table.column(c).to_numpy() for c in ("first", "times", "block"))
        counts, parent = np.zeros(len(first), np.int64), np.arange(len(first))
        for a, b in _runs(table.column("group").to_numpy()):
            if b - a < 2:
                continue
            unit = _unit(table.column("embedding").slice(a, b - a))
            near = unit @ unit.T >= least
            np.fill_diagonal(near, False)
            if block[a:b].min() != block[a:b].max():       # pairs inside a block count in its own group
                near &= block[a:b, None] != block[None, a:b]
            if not near.any():
                continue
            i, j = np.nonzero(np.triu(near))
            own = np.arange(b - a)
            link(own, i, j)
            parent[a:b] = a + own
            earlier = table.column("earlier").slice(a, b - a).to_pylist()
            seen = {leaf: n for n, leaf in enumerate({leaf for e in earlier for leaf in e})}
            member = np.zeros((b - a, len(seen) + 1), np.float32)
            for row, e in enumerate(earlier):
                member[row, [seen[leaf] for leaf in e]] = 1
            near &= member @ member.T == 0
            counts[a:b] = near @ times[a:b]
        told = np.flatnonzero((counts > 0) | (parent != np.arange(len(parent))))
        return {"first": first[told], "links": counts[told], "root": first[parent[told]]}

    split = split_large(meeting, "group", "first", most)
    found = saved(map_runs(split, "group", "first long, links long, root long", compare), "links")
    groups = components(found.where("first != root").select(F.col("first").alias("a"), F.col("root").alias("b")))
    links = found.groupBy(F.col("first").alias("_first")).agg(F.sum("links").alias("links"))
    known = saved(points.select(F.col("point").alias("_point"), "first", "times")
                  .join(links, F.col("first") == F.col("_first"), "left")
                  .join(groups, F.col("first") == F.col("node"), "left")
                  .select("_point", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                          F.coalesce("component", "first").alias("component_id")), "groups")
    return (rows.select("vec_id", "point").join(known, F.col("point") == F.col("_point"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
