"""Tests, intraclass correlation, mixed models and GLS against independent calculations.

Inputs are small tables built here; their values are made up for the tests.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialspark.functions import distributions as D
from trialspark.operators.inference import correlation_test, icc_agreement, t_test
from trialspark.operators.mixed import (MixedSpec, fit_gls, fit_mixed, mixed_terms,
                                        subject_effects)
from trialspark.operators.quantiles import exact_quantiles


def test_quantiles_match_published_tables():
    # Two-sided 5% critical values from standard statistical tables.
    assert D.t_quantile_value(0.975, 10) == pytest.approx(2.228138852, abs=1e-8)
    assert D.t_quantile_value(0.975, 1) == pytest.approx(12.70620474, abs=1e-7)
    assert D.t_quantile_value(0.025, 30) == pytest.approx(-2.042272456, abs=1e-8)
    assert D.f_quantile_value(0.975, 5, 10) == pytest.approx(4.236085, abs=1e-6)
    assert D.f_quantile_value(0.95, 3, 20) == pytest.approx(3.098391, abs=1e-6)


def test_jvm_tail_probabilities_match_python(spark):
    df = spark.createDataFrame([(2.0, 10.0, 3.1, 3.0, 20.0), (-1.3, 4.5, 0.7, 2.5, 7.0)],
                               "t double, df double, f double, d1 double, d2 double")
    rows = df.select(D.t_two_sided_p(F.col("t"), F.col("df")).alias("pt"),
                     D.f_upper_p(F.col("f"), F.col("d1"), F.col("d2")).alias("pf"),
                     F.col("t"), F.col("df"), F.col("f"), F.col("d1"), F.col("d2")).collect()
    for r in rows:
        want_t = D.incomplete_beta(r.df / (r.df + r.t ** 2), r.df / 2, 0.5)
        want_f = D.incomplete_beta(r.d2 / (r.d2 + r.d1 * r.f), r.d2 / 2, r.d1 / 2)
        assert r.pt == pytest.approx(want_t, rel=1e-10)
        assert r.pf == pytest.approx(want_f, rel=1e-10)
    # P(|T_10| > 2.228139) is 5%.
    p = spark.range(1).select(D.t_two_sided_p(F.lit(2.228138852), F.lit(10.0))).first()[0]
    assert p == pytest.approx(0.05, abs=1e-9)


def test_t_test_by_group(spark):
    values = {1: [0.12, 0.05, 0.2, 0.08, None, 0.15], 2: [0.3, 0.3], 3: [0.4]}
    rows = [(g, v) for g, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in t_test(df, "v", by=["g"]).collect()}
    assert set(got) == {1, 2}          # group 3 has one value
    x = np.array([0.12, 0.05, 0.2, 0.08, 0.15])
    n, mean, sd = len(x), x.mean(), x.std(ddof=1)
    t = mean / (sd / math.sqrt(n))
    q = D.t_quantile_value(0.975, n - 1)
    r = got[1]
    assert r.estimate == pytest.approx(mean)
    assert r.statistic == pytest.approx(t)
    assert r.df == n - 1
    assert r.p_value == pytest.approx(D.incomplete_beta((n - 1) / (n - 1 + t * t), (n - 1) / 2, 0.5))
    assert r.conf_low == pytest.approx(mean - q * sd / math.sqrt(n))
    assert r.conf_high == pytest.approx(mean + q * sd / math.sqrt(n))
    assert got[2].statistic is None and got[2].conf_low is None   # zero spread


def test_correlation_test(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    y = 0.6 * x + rng.normal(size=40)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(1.0, None)]
    got = correlation_test(spark.createDataFrame(rows, "x double, y double"), "x", "y").first()
    r = np.corrcoef(x, y)[0, 1]
    n = 40
    assert got.estimate == pytest.approx(r)
    assert got.statistic == pytest.approx(r * math.sqrt((n - 2) / (1 - r * r)))
    z = 1.959963984540054 / math.sqrt(n - 3)
    assert got.conf_low == pytest.approx(math.tanh(math.atanh(r) - z))
    assert got.conf_high == pytest.approx(math.tanh(math.atanh(r) + z))
    short = correlation_test(spark.createDataFrame([(1.0, 2.0), (2.0, 1.0)], "x double, y double"),
                             "x", "y").first()
    assert short.statistic is None and short.conf_low is None


def _icc_reference(data: np.ndarray, basis: str):
    n, k = data.shape
    grand = data.mean()
    msr = k * ((data.mean(axis=1) - grand) ** 2).sum() / (n - 1)
    msc = n * ((data.mean(axis=0) - grand) ** 2).sum() / (k - 1)
    sse = ((data - data.mean(axis=1, keepdims=True) - data.mean(axis=0, keepdims=True)
            + grand) ** 2).sum()
    mse = sse / ((n - 1) * (k - 1))
    value = (msr - mse) / (msr + (msc - mse) / n)
    rho = (msr - mse) / (msr + (k - 1) * mse + k * (msc - mse) / n) if basis == "single" else value
    a = k * rho / (n * (1 - rho))
    b = 1 + (n - 1) * a
    v = (a * msc + b * mse) ** 2 / ((a * msc) ** 2 / (k - 1) + (b * mse) ** 2 / ((n - 1) * (k - 1)))
    fl = D.f_quantile_value(0.975, n - 1, v)
    fu = D.f_quantile_value(0.975, v, n - 1)
    lower = n * (msr - fl * mse) / (fl * (msc - mse) + n * msr)
    upper = n * (fu * msr - mse) / (msc - mse + n * fu * msr)
    return value, msr / mse, lower, upper


@pytest.mark.parametrize("basis", ["single", "average"])
def test_icc_agreement(spark, basis):
    rng = np.random.default_rng(7)
    true = rng.normal(size=30)
    data = np.stack([true + rng.normal(scale=0.5, size=30),
                     true + 0.2 + rng.normal(scale=0.5, size=30)], axis=1)
    rows = [(f"s{i}", j + 1, float(data[i, j])) for i in range(30) for j in range(2)]
    rows += [("lonely", 1, 0.3), ("missing", 1, 0.1), ("missing", 2, None)]
    df = spark.createDataFrame(rows, "subject string, session int, effect double")
    got = icc_agreement(df, "subject", "session", "effect", ci_basis=basis).first()
    value, f, lower, upper = _icc_reference(data, basis)
    assert got.subjects == 30
    assert got.value == pytest.approx(value)
    assert got.f_value == pytest.approx(f)
    assert (got.df1, got.df2) == (29.0, 29.0)
    assert got.lbound == pytest.approx(lower, rel=1e-6)
    assert got.ubound == pytest.approx(upper, rel=1e-6)


def _dense_reml(y, X, Z, groups, Sigma, sigma2):
    """-2 restricted log-likelihood from the full covariance matrix."""
    n, p = X.shape
    V = sigma2 * np.eye(n)
    for g in np.unique(groups):
        idx = np.flatnonzero(groups == g)
        Zg = Z[idx]
        V[np.ix_(idx, idx)] += Zg @ Sigma @ Zg.T
    Vi = np.linalg.inv(V)
    XtViX = X.T @ Vi @ X
    beta = np.linalg.solve(XtViX, X.T @ Vi @ y)
    r = y - X @ beta
    return (np.linalg.slogdet(V)[1] + np.linalg.slogdet(XtViX)[1] + r @ Vi @ r
            + (n - p) * math.log(2 * math.pi)), beta


def _unbalanced_trials(seed=11, n_subjects=25):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_subjects):
        u0, u1 = rng.multivariate_normal([0, 0], [[0.02, 0.004], [0.004, 0.005]])
        for _ in range(int(rng.integers(4, 15))):
            code = float(rng.choice([-1.0, 1.0]))
            session = float(rng.choice([1.0, 2.0]))
            rt = 0.7 + 0.05 * code - 0.02 * session + u0 + u1 * code + rng.normal(scale=0.15)
            rows.append((f"s{s:02d}", code, session, float(rt)))
    return rows


def test_mixed_model_matches_dense_likelihood(spark):
    rows = _unbalanced_trials()
    df = spark.createDataFrame(rows, "subject string, code double, session double, rt double")
    spec = MixedSpec("rt", "subject", fixed=("1", "code", "session"), random=("1", "code"))
    fit = fit_mixed(df, spec)
    y = np.array([r[3] for r in rows])
    X = np.array([[1.0, r[1], r[2]] for r in rows])
    Z = np.array([[1.0, r[1]] for r in rows])
    groups = np.array([r[0] for r in rows])
    crit, beta = _dense_reml(y, X, Z, groups, fit.random_cov(), fit.sigma2)
    assert fit.criterion == pytest.approx(crit, rel=1e-9)
    assert np.allclose(fit.beta, beta, rtol=1e-7)
    assert fit.converged
    # The optimum: nudging any parameter does not lower the criterion.
    for i in range(3):
        for step in (-0.02, 0.02):
            theta = fit.theta.copy()
            theta[i] += step
            L = np.zeros((2, 2))
            L[np.tril_indices(2)] = theta
            # profile sigma2 for the nudged covariance shape: search a few values
            best = min(_dense_reml(y, X, Z, groups, s2 * L @ L.T, s2)[0]
                       for s2 in fit.sigma2 * np.linspace(0.8, 1.2, 41))
            assert best >= fit.criterion - 1e-6
    terms = mixed_terms(fit, ["intercept", "code"])
    assert list(terms["term"]) == ["(Intercept)", "code", "session", "var_subject_intercept",
                                   "var_subject_code", "cor_subject", "var_residual",
                                   "reml_criterion"]


def test_random_intercept_closed_form(spark):
    rng = np.random.default_rng(5)
    m, n = 6, 20
    rows = []
    for s in range(n):
        u = rng.normal(scale=0.3)
        rows += [(s, float(1.0 + u + rng.normal(scale=0.2))) for _ in range(m)]
    df = spark.createDataFrame(rows, "subject int, rt double")
    fit = fit_mixed(df, MixedSpec("rt", "subject"))
    data = np.array([r[1] for r in rows]).reshape(n, m)
    msw = ((data - data.mean(axis=1, keepdims=True)) ** 2).sum() / (n * (m - 1))
    msb = m * ((data.mean(axis=1) - data.mean()) ** 2).sum() / (n - 1)
    assert fit.sigma2 == pytest.approx(msw, rel=1e-5)
    assert fit.random_cov()[0, 0] == pytest.approx((msb - msw) / m, rel=1e-4)
    effects = {r.group: r.b0 for r in subject_effects(fit).collect()}
    tau2, s2 = fit.random_cov()[0, 0], fit.sigma2
    shrink = tau2 / (tau2 + s2 / m)
    for s in range(n):
        assert effects[s] == pytest.approx(shrink * (data[s].mean() - fit.beta[0]), rel=1e-5)


def test_gls_closed_form_on_complete_pairs(spark):
    rng = np.random.default_rng(9)
    n = 40
    base = rng.normal(size=n)
    s1 = 0.1 + 0.05 * base + rng.normal(scale=0.03, size=n)
    s2 = 0.12 + 0.05 * base + rng.normal(scale=0.03, size=n)
    rows = [(f"s{i}", 1, 1.0, float(s1[i])) for i in range(n)]
    rows += [(f"s{i}", 2, 2.0, float(s2[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "subject string, session int, session_x double, effect double")
    fit = fit_gls(df, "subject", "session", [1, 2], "effect", ["1", "session_x"])
    v1, v2 = s1.var(ddof=1), s2.var(ddof=1)
    c12 = np.cov(s1, s2, ddof=1)[0, 1]
    sigma2 = (v1 + v2) / 2
    assert fit.beta[1] == pytest.approx(s2.mean() - s1.mean(), rel=1e-6)
    assert fit.beta[0] == pytest.approx(2 * s1.mean() - s2.mean(), rel=1e-6)
    assert fit.sigma2 == pytest.approx(sigma2, rel=1e-5)
    assert fit.corr[0, 1] == pytest.approx(c12 / sigma2, rel=1e-4)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_t(3, size=3000)
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double").repartition(5)
    got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0])
    assert np.allclose(got, np.quantile(x, [0.0, 0.25, 0.5, 0.75, 1.0]), rtol=0, atol=1e-12)


@pytest.mark.parametrize("x", [np.full(3000, 2.5), np.repeat([1.0, 2.0, 7.0], [2000, 1, 999])])
def test_exact_quantiles_of_tied_columns(spark, x):
    df = spark.createDataFrame([(float(v),) for v in x], "v double").repartition(4)
    probs = [0.0, 0.25, 2000 / 2999, 0.6668, 1.0]
    assert np.allclose(exact_quantiles(df, "v", probs), np.quantile(x, probs), atol=1e-9)
