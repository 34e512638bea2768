"""Correlated true scores against a dense likelihood that is searched in another way."""

import math

import numpy as np
import pytest

from trialspark.operators.pooled import fit_pooled
from trialspark.plans import stroop
from trialspark.session import shared_dir
from trialspark.sources.versioned import read_current

SCHEMA = "unit int, y1 double, v1 double, y2 double, v2 double"


def log_likelihood(rows, m1, m2, s1, s2, r):
    total = 0.0
    for _, y1, v1, y2, v2 in rows:
        seen = [i for i, y in enumerate((y1, y2)) if y is not None]
        cov = np.array([[s1 * s1 + (v1 or 0), r * s1 * s2], [r * s1 * s2, s2 * s2 + (v2 or 0)]])[np.ix_(seen, seen)]
        off = np.array([(y1, y2)[i] - (m1, m2)[i] for i in seen])
        total -= (len(seen) * math.log(2 * math.pi) + np.linalg.slogdet(cov)[1] + off @ np.linalg.solve(cov, off)) / 2
    return total


def made_up_units(n, s1, s2, r, noise, seed):
    draw = np.random.default_rng(seed)
    true = draw.multivariate_normal([0.1, 0.07], [[s1 * s1, r * s1 * s2], [r * s1 * s2, s2 * s2]], n)
    rows = []
    for i, (a, b) in enumerate(true):
        v1, v2 = noise * draw.uniform(0.5, 2, 2)
        one, two = (float(a + draw.normal(0, v1 ** 0.5)), float(v1)), (float(b + draw.normal(0, v2 ** 0.5)), float(v2))
        rows.append((i, *(one if i % 7 else (None, None)), *(two if i % 5 or not i % 7 else (None, None))))
    return rows


@pytest.mark.parametrize("s1,s2,r,noise", [(0.05, 0.08, 0.6, 0.001), (0.05, 0.05, 1.0, 0.01), (0.0, 0.05, 0.0, 0.01)])
def test_no_other_parameters_are_likelier(spark, s1, s2, r, noise):
    rows = made_up_units(150, s1, s2, r, noise, seed=3)
    fit, expected = fit_pooled(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = [*fit.means, *fit.spreads, fit.correlation or 0.0]
    best = log_likelihood(rows, *found)
    assert fit.n_units == 150 and fit.log_likelihood == pytest.approx(best, abs=1e-6)
    draw = np.random.default_rng(0)
    for width in (0.3, 0.03, 0.003):
        for _ in range(300):
            other = np.array(found) + draw.normal(0, width, 5) * [0.05, 0.05, 0.05, 0.05, 1]
            other[2:4], other[4] = np.abs(other[2:4]), np.clip(other[4], -1, 1)
            assert log_likelihood(rows, *other) <= best + 1e-7
    m1, m2, s1, s2, r = found
    between = np.array([[s1 * s1, r * s1 * s2], [r * s1 * s2, s2 * s2]])
    for row in expected.collect():
        seen = [i for i in (0, 1) if row[1 + 2 * i] is not None]
        noisy = between[np.ix_(seen, seen)] + np.diag([row[2 + 2 * i] for i in seen])
        want = (m1, m2) + between[:, seen] @ np.linalg.solve(noisy, [row[1 + 2 * i] - (m1, m2)[i] for i in seen])
        assert np.allclose([row.true1, row.true2], want, atol=1e-6)


def test_what_data_do_not_determine_is_null(spark):
    one_session = [(i, 0.1 + 0.01 * i, 0.0001, None, None) for i in range(9)]
    fit, expected = fit_pooled(spark.createDataFrame(one_session, SCHEMA))
    assert fit.means[0] == pytest.approx(0.14) and fit.spreads[0] == pytest.approx(math.sqrt(0.0060 / 9 - 0.0001), rel=1e-6)
    assert (fit.means[1], fit.spreads[1], fit.correlation) == (None, None, None)
    assert expected.where("true1 is null or true2 is not null").count() == 0
    never_both = one_session + [(20 + i, None, None, 0.2 - 0.02 * i, 0.0001) for i in range(9)]
    fit, _ = fit_pooled(spark.createDataFrame(never_both, SCHEMA))
    assert fit.correlation is None and fit.means[1] == pytest.approx(0.12) and fit.n_units == 18
    assert fit_pooled(spark.createDataFrame([], SCHEMA))[0].n_units == 0


def test_retest_pooled_model(spark, small_dir):
    got = stroop.retest_pooled_model(spark, small_dir).first()
    units = [(0, *r[1:]) for r in stroop.effects_with_noise(stroop.session_trials(spark, small_dir)).collect()]
    assert got.n_subjects == len(units)
    assert got.log_likelihood == pytest.approx(log_likelihood(units, *got[1:5], got.correlation or 0.0), abs=1e-6)
    table = read_current(spark, f"{shared_dir(spark)}/trialspark/tables/retest_pooled")
    assert table.columns == stroop.retest_wide(spark, small_dir).columns and table.count() == len(units)
