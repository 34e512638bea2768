"""Permutation split halves and exact stratified halves against brute-force Python.

The trial tables here are built by the tests; their values are made up.
"""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialspark.operators.sampling import exact_half_label


def _trials(seed=1, subjects=12):
    rng = np.random.default_rng(seed)
    rows, rid = [], 0
    for s in range(subjects):
        speed = rng.normal(0.7, 0.1)
        effect = rng.normal(0.08, 0.04)
        for cond in (0, 1, 2):
            # Odd sizes, and one subject with a single congruent trial (left out).
            m = 1 if (s == 3 and cond == 0) else int(rng.integers(3, 9))
            for _ in range(m):
                rid += 1
                rt = speed + (effect if cond == 2 else 0.0) + rng.normal(0, 0.05)
                rows.append((f"p{s}", cond, rid, float(rt)))
    return rows


def _brute_force(rows, permutations, seed):
    by = {}
    for subj, cond, rid, rt in rows:
        if cond in (0, 2):
            by.setdefault(subj, {}).setdefault(cond, []).append((rid, rt))
    units = {s: v for s, v in by.items() if all(len(v.get(c, [])) >= 2 for c in (0, 2))}
    rs = []
    for p in range(1, permutations + 1):
        xs, ys = [], []
        for strata in units.values():
            halves = {}
            for cond, items in strata.items():
                ordered = sorted(items, key=lambda it: (
                    hashlib.md5(f"{seed}:{p}:{it[0]}".encode()).hexdigest(), it[0]))
                h = len(ordered) // 2
                halves[cond] = (np.mean([v for _, v in ordered[:h]]),
                                np.mean([v for _, v in ordered[h:]]))
            xs.append(halves[2][0] - halves[0][0])
            ys.append(halves[2][1] - halves[0][1])
        rs.append(np.corrcoef(xs, ys)[0, 1])
    rs = np.array(rs)
    sb = 2 * rs / (1 + np.abs(rs))
    return len(units), rs, sb


def test_exact_half_label_counts_and_stability(spark):
    rows = [(s, c, i * 10 + c * 1000 + s * 100000) for s in range(5) for c in range(3)
            for i in range(s + c + 1)]
    df = spark.createDataFrame(rows, "subject int, condition int, row_id long")
    one = exact_half_label(df, ["subject", "condition"], "row_id", seed=7, size="m")
    two = exact_half_label(df.repartition(3), ["subject", "condition"], "row_id", seed=7, size="m")
    counts = one.groupBy("subject", "condition", "m").agg(
        F.sum((F.col("half") == 1).cast("int")).alias("h1")).collect()
    for r in counts:
        assert r.h1 == int(np.round(r.m / 2))       # numpy rounds halves to even
    labels_one = {r.row_id: r.half for r in one.collect()}
    labels_two = {r.row_id: r.half for r in two.collect()}
    assert labels_one == labels_two


def _units(n, gaps=0.0, seed=5):
    """Made-up units of one stratum in random order, as a task gets them."""
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 1, (n, 1)) + rng.normal(0, 2, (n, 12))
    values[rng.random(values.shape) < gaps] = np.nan
    hashes = rng.integers(-2**63, 2**63 - 1, n)
    return values, pd.DataFrame({"_uh": np.repeat(hashes, 12), "_stratum": 0, "_rid": np.tile(np.arange(12), n), "_v": values.ravel()})
