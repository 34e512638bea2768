"""Two correlated true scores behind noisy ones, fitted by maximum likelihood over all units.

A unit's observed scores are its true ones plus noise of a known variance.  True scores are bivariate normal with means
``m`` and covariance ``T = L L'``; the lower triangular ``L`` reaches every covariance there is, also those with a
spread of zero or a correlation of one.  Units with one score count through it alone.

Each step of the search is one pass over a narrow table of units, of which only sums of fixed size reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.operators.mixed import merged_partitions
from trialspark.operators.newton import Point, minimize
from trialspark.session import ensure_checkpoint_dir, ship_package

COLUMNS = ("y1", "v1", "y2", "v2")


@dataclass
class PooledFit:
    """Means, spreads and correlation of the true scores; None where the data don't determine them."""

    n_units: int
    means: tuple = (None, None)
    spreads: tuple = (None, None)
    correlation: float | None = None
    log_likelihood: float | None = None


def _parts(units: pd.DataFrame, theta: np.ndarray):
    """Inverse covariances of the observed scores, their log determinants, and the residuals weighted by them."""
    values = units[list(COLUMNS)].to_numpy(dtype=float)
    seen = ~np.isnan(values[:, ::2])
    m1, m2, a, b, c = theta
    # A missing score counts as an exact one that tells nothing.
    v1 = np.where(seen[:, 0], a * a + values[:, 1], 1.0)
    v2 = np.where(seen[:, 1], b * b + c * c + values[:, 3], 1.0)
    v12 = np.where(seen.all(axis=1), a * b, 0.0)
    r1 = np.where(seen[:, 0], values[:, 0] - m1, 0.0)
    r2 = np.where(seen[:, 1], values[:, 2] - m2, 0.0)
    det = v1 * v2 - v12 * v12
    w1, w2, w12 = v2 / det * seen[:, 0], v1 / det * seen[:, 1], -v12 / det
    return (w1, w2, w12), np.log(det), (r1, r2), (w1 * r1 + w12 * r2, w12 * r1 + w2 * r2)


def _deviance(units: pd.DataFrame, theta: np.ndarray) -> np.ndarray:
    """Minus twice the log likelihood without its constant, then its gradient."""
    (w1, w2, w12), logdet, (r1, r2), (u1, u2) = _parts(units, theta)
    _, _, a, b, c = theta
    by_t1, by_t2, by_t12 = (w1 - u1 * u1).sum(), (w2 - u2 * u2).sum(), 2 * (w12 - u1 * u2 * (w12 != 0)).sum()
    return np.array([(logdet + r1 * u1 + r2 * u2).sum(), -2 * u1.sum(), -2 * u2.sum(),
                     2 * a * by_t1 + b * by_t12, 2 * b * by_t2 + a * by_t12, 2 * c * by_t2])


def fit_pooled(units: DataFrame) -> tuple[PooledFit, DataFrame]:
    """Fit the true scores behind ``y1`` and ``y2``, whose noise has the variances ``v1`` and ``v2``.

    A missing score is null, with its variance.  Returns the fit and ``units`` with the expected true scores ``true1`` and
    ``true2``, null where the fit doesn't determine them.
    """
    ensure_checkpoint_dir(units.sparkSession)
    ship_package(units.sparkSession)
    units = units.where("y1 is not null or y2 is not null").checkpoint()
    one = units.agg(F.count("*").alias("n"), F.count("y1").alias("n1"), F.count("y2").alias("n2"),
                    F.count(F.col("y1") + F.col("y2")).alias("both"), F.avg("y1").alias("m1"), F.avg("y2").alias("m2"),
                    F.var_pop("y1").alias("s1"), F.var_pop("y2").alias("s2"), F.avg("v1").alias("v1"), F.avg("v2").alias("v2"),
                    F.covar_pop("y1", "y2").alias("s12")).first()
    if not one.n:
        return PooledFit(0), units.select("*", F.lit(None).cast("double").alias("true1"), F.lit(None).cast("double").alias("true2"))
    units = merged_partitions(units)
    # Scores in units of their own spread keep all parameters near one.
    scale = math.sqrt(max(one.s1 or 0, one.s2 or 0, one.v1 or 0, one.v2 or 0))
    sizes = np.array([scale, scale ** 2] * 2)

    def evaluate(thetas: list[np.ndarray]) -> list[Point]:
        def run(batches):
            total = np.zeros((len(thetas), 6))
            for batch in batches:
                total += [_deviance(batch / sizes, theta) for theta in thetas]
            yield pd.DataFrame({"place": range(len(thetas)), **{f"s{i}": total[:, i] for i in range(6)}})

        sums = (units.select(*COLUMNS).mapInPandas(run, "place int, " + ", ".join(f"s{i} double" for i in range(6)))
                .groupBy("place").agg(*[F.sum(f"s{i}") for i in range(6)]).collect())
        return [Point(row[1], np.array(row[2:])) for row in sorted(sums)]

    spread = [math.sqrt(max((s or 0) - (v or 0), (s or 0) / 10, (v or 0) / 100)) / scale
              for s, v in ((one.s1, one.v1), (one.s2, one.v2))]
    r = max(-0.9, min(0.9, (one.s12 or 0) / scale ** 2 / (spread[0] * spread[1]))) if all(spread) else 0.0
    start = [(one.m1 or 0) / scale, (one.m2 or 0) / scale, spread[0], r * spread[1], math.sqrt(1 - r * r) * spread[1]]
    theta, best, _ = minimize(evaluate, start)
    m1, m2, a, b, c = theta
    # A spread this far below the noise can't be told from none.
    s1, s2 = (0.0 if s < 1e-5 else s for s in (abs(a), math.hypot(b, c)))
    known = one.n1 > 0, one.n2 > 0
    fit = PooledFit(
        one.n, tuple(float(m * scale) if k else None for m, k in zip((m1, m2), known)),
        tuple(float(s * scale) if k else None for s, k in zip((s1, s2), known)),
        float(np.clip(a * b / (s1 * s2), -1, 1)) if one.both and s1 and s2 else None,
        float(-(best.value + (one.n1 + one.n2) * (math.log(2 * math.pi) + 2 * math.log(scale))) / 2))

    names = units.columns
    schema = units.select("*", F.lit(0.0).alias("true1"), F.lit(0.0).alias("true2")).schema
    linked = a * b if one.both else 0.0

    def expect(batches):
        for batch in batches:
            *_, (u1, u2) = _parts(batch[list(COLUMNS)] / sizes, theta)
            yield batch[names].assign(true1=scale * (m1 + a * a * u1 + linked * u2) if known[0] else None,
                                      true2=scale * (m2 + linked * u1 + (b * b + c * c) * u2) if known[1] else None)

    for name in ("true1", "true2"):
        schema[name].nullable = True
    return fit, units.mapInPandas(expect, schema)
