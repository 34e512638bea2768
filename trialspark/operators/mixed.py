"""Linear mixed models and generalised least squares fitted by restricted maximum likelihood.

Mixed model.  ``y = X beta + Z b_g + e`` with one grouping factor g, random effects
``b_g ~ N(0, sigma^2 L L^T)`` and ``e ~ N(0, sigma^2 I)``.  For a candidate ``L`` (lower
triangular, parameters ``theta``), with ``W = [X y]`` and per-group cross-products

    M_g = I + L^T (Z^T Z)_g L        U_g = L^T (Z^T W)_g        A = sum_g (W^T W)_g - U_g^T M_g^-1 U_g

the fixed effects, residual variance and REML criterion follow from ``A`` and ``sum log det M_g``
alone (beta = A_xx^-1 A_xy, sigma^2 = rss / (N - p)).

Plan.  One ``groupBy(group)`` turns the trials into one row of cross-products per group (a hash
aggregate with map-side partial sums); that table is checkpointed to the shared folder.  Each
optimiser step is one Spark job: ``mapInPandas`` evaluates several candidate ``theta`` values
against every group of a partition with batched NumPy linear algebra and emits fixed-size
partial sums per candidate, which a small aggregate adds up: ``A``, ``sum log det M_g`` and their
derivatives by ``theta``.  Only those sums reach the driver, so a fit costs about ten jobs
whatever the number of groups.

GLS.  ``y = X beta + e`` with errors inside a group correlated by a free correlation matrix over
a small set of occasions.  Groups sharing the same observed occasions share their correlation
block, so one aggregate per missingness pattern gives every sum the criterion needs; the
optimiser then runs on those fixed-size sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.columns import qcol
from trialspark.operators.newton import Point, minimize
from trialspark.session import ensure_checkpoint_dir, ship_package

LOG_2PI = math.log(2.0 * math.pi)


# --------------------------------------------------------------------------------------------
# Optimiser: damped Newton on a central-difference stencil, every stencil evaluated in one call
# --------------------------------------------------------------------------------------------

def _stencil(theta: np.ndarray, h: np.ndarray) -> list[np.ndarray]:
    d = len(theta)
    pts = [theta.copy()]
    for i in range(d):
        for s in (1.0, -1.0):
            p = theta.copy()
            p[i] += s * h[i]
            pts.append(p)
    for i in range(d):
        for j in range(i + 1, d):
            for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                p = theta.copy()
                p[i] += si * h[i]
                p[j] += sj * h[j]
                pts.append(p)
    return pts


def _derivatives(values: list[float], h: np.ndarray):
    d = len(h)
    f0 = values[0]
    g = np.zeros(d)
    H = np.zeros((d, d))
    for i in range(d):
        fp, fm = values[1 + 2 * i], values[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h[i])
        H[i, i] = (fp - 2 * f0 + fm) / (h[i] ** 2)
    k = 1 + 2 * d
    for i in range(d):
        for j in range(i + 1, d):
            fpp, fpm, fmp, fmm = values[k:k + 4]
            k += 4
            H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h[i] * h[j])
    return f0, g, H


def newton_minimize(evaluate: Callable[[list[np.ndarray]], list[float]], theta0: Sequence[float],
                    max_iter: int = 60, tol: float = 1e-8) -> tuple[np.ndarray, float, bool]:
    """Minimise ``f`` where ``evaluate`` maps a list of points to their values in one batch.

    Returns the minimiser, the minimum and whether the step criterion was met.
    """
    theta = np.asarray(theta0, dtype=float)
    converged = False
    f_best = None
    for _ in range(max_iter):
        h = 1e-4 * np.maximum(1.0, np.abs(theta))
        vals = evaluate(_stencil(theta, h))
        f0, g, H = _derivatives(vals, h)
        f_best = f0
        eigval, eigvec = np.linalg.eigh((H + H.T) / 2)
        eigval = np.maximum(np.abs(eigval), 1e-6 * max(1.0, np.max(np.abs(eigval))))
        step = -eigvec @ ((eigvec.T @ g) / eigval)
        alphas = [1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001]
        cands = [theta + a * step for a in alphas]
        cvals = evaluate(cands)
        best = int(np.nanargmin(cvals))
        if not cvals[best] < f0:
            converged = bool(np.max(np.abs(g * h)) < 1e-6 or np.max(np.abs(step)) < 1e-6)
            break
        improvement = f0 - cvals[best]
        theta, f_best = cands[best], cvals[best]
        if improvement < tol and np.max(np.abs(alphas[best] * step)) < 1e-5:
            converged = True
            break
    return theta, float(f_best), converged


# --------------------------------------------------------------------------------------------
# Mixed models
# --------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class MixedSpec:
    """Model columns: response, fixed terms (intercept first) and random terms, per group.

    ``fixed`` and ``random`` hold column names or ``"1"`` for the intercept.  ``scale`` divides a
    random column internally to keep the optimiser well conditioned; reported variances are in
    the column's own units.
    """

    response: str
    group: str
    fixed: tuple = ("1",)
    random: tuple = ("1",)
    scale: dict = field(default_factory=dict)


def _term(name: str, scale: float = 1.0):
    return F.lit(1.0) if name == "1" else qcol(name).cast("double") / F.lit(float(scale))


def group_cross_products(df: DataFrame, spec: MixedSpec) -> DataFrame:
    """One row per group: n and the flattened Z'Z, Z'W and W'W (W = [X y])."""
    zs = [_term(c, spec.scale.get(c, 1.0)) for c in spec.random]
    ws = [_term(c) for c in spec.fixed] + [_term(spec.response)]
    q, pw = len(zs), len(ws)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(zs[i] * zs[j]).alias(f"zz{i}_{j}") for i in range(q) for j in range(q)]
    aggs += [F.sum(zs[i] * ws[j]).alias(f"zw{i}_{j}") for i in range(q) for j in range(pw)]
    aggs += [F.sum(ws[i] * ws[j]).alias(f"ww{i}_{j}") for i in range(pw) for j in range(pw)]
    return df.groupBy(qcol(spec.group).alias("group")).agg(*aggs)


def _lower(theta: np.ndarray, q: int) -> np.ndarray:
    L = np.zeros((q, q))
    L[np.tril_indices(q)] = theta
    return L


def _batch_arrays(pdf: pd.DataFrame, q: int, pw: int):
    zz = pdf[[f"zz{i}_{j}" for i in range(q) for j in range(q)]].to_numpy().reshape(-1, q, q)
    zw = pdf[[f"zw{i}_{j}" for i in range(q) for j in range(pw)]].to_numpy().reshape(-1, q, pw)
    ww = pdf[[f"ww{i}_{j}" for i in range(pw) for j in range(pw)]].to_numpy().reshape(-1, pw, pw)
    return zz, zw, ww


def _evaluate_partition(batches, thetas: list[np.ndarray], q: int, pw: int):
    """Per candidate: the sums of log det M_g and A_g over one partition, then their derivatives by each parameter.

    ``sums`` holds, for the value and then for each parameter, the log determinant and the flattened matrix.
    """
    places = list(zip(*np.tril_indices(q)))
    sums = np.zeros((len(thetas), 1 + len(places), 1 + pw * pw))
    n_total = 0
    for pdf in batches:
        if pdf.empty:
            continue
        zz, zw, ww = _batch_arrays(pdf, q, pw)
        n_total += int(pdf["n"].sum())
        for c, theta in enumerate(thetas):
            L = _lower(theta, q)
            zl = zz @ L
            M = np.eye(q) + L.T @ zl
            U = L.T @ zw
            inverse = np.linalg.inv(M)
            sol = inverse @ U
            sums[c, 0, 0] += np.linalg.slogdet(M)[1].sum()
            sums[c, 0, 1:] += (ww - U.transpose(0, 2, 1) @ sol).sum(axis=0).ravel()
            for k, (i, j) in enumerate(places, 1):
                # L changes in one place, so L'Z'ZL changes in row and column j by row i of Z'ZL.
                sums[c, k, 0] += 2 * np.einsum("gb,gb->", inverse[:, j], zl[:, i])
                half = sol[:, j, :, None] * (np.einsum("gb,gbw->gw", zl[:, i], sol) - zw[:, i])[:, None, :]
                sums[c, k, 1:] += (half + half.transpose(0, 2, 1)).sum(axis=0).ravel()
    yield pd.DataFrame({"cand": np.arange(len(thetas), dtype=np.int32), "n": np.full(len(thetas), n_total, dtype=np.int64),
                        **{f"s{i}": column for i, column in enumerate(sums.reshape(len(thetas), -1).T)}})


def _criterion(logdet: float, A: np.ndarray, n: int, p: int):
    Axx, Axy, Ayy = A[:p, :p], A[:p, p], A[p, p]
    try:
        beta = np.linalg.solve(Axx, Axy)
    except np.linalg.LinAlgError:
        return math.inf, None, None
    rss = Ayy - Axy @ beta
    sigma2 = rss / (n - p)
    if not sigma2 > 0:
        return math.inf, None, None
    sign, ld_x = np.linalg.slogdet(Axx)
    crit = logdet + ld_x + (n - p) * (1.0 + LOG_2PI + math.log(sigma2))
    return crit, beta, sigma2


def _criterion_point(sums: np.ndarray, n: int, p: int) -> Point:
    """The criterion with its gradient, from the sums and their derivatives; (beta, sigma^2, A, n) are its details."""
    A, *slopes = sums[:, 1:].reshape(-1, p + 1, p + 1)
    crit, beta, sigma2 = _criterion(sums[0, 0], A, n, p)
    if beta is None:
        return Point(math.inf, np.zeros(len(slopes)))
    against = np.append(-beta, 1.0)
    gradient = [logdet + np.trace(np.linalg.solve(A[:p, :p], slope[:p, :p])) + against @ slope @ against / sigma2
                for logdet, slope in zip(sums[1:, 0], slopes)]
    return Point(crit, np.array(gradient), (beta, sigma2, A, n))


@dataclass
class MixedFit:
    """A fitted model: the spec, parameters and the per-group cross-product table it used."""

    spec: MixedSpec
    theta: np.ndarray
    beta: np.ndarray
    sigma2: float
    cov_beta: np.ndarray
    criterion: float
    converged: bool
    singular: bool
    n: int
    groups: DataFrame

    @property
    def q(self) -> int:
        return len(self.spec.random)

    def random_cov(self, scaled: bool = False) -> np.ndarray:
        """Covariance of the random effects, in the random columns' own units."""
        L = _lower(self.theta, self.q)
        cov = self.sigma2 * L @ L.T
        if not scaled:
            s = np.array([self.spec.scale.get(c, 1.0) for c in self.spec.random])
            cov = cov / np.outer(s, s)
        return cov


# Groups per partition of the checkpointed sums table.  Every optimiser step is a job over this
# table, and a group is one small row, so a partition per hundred thousand groups keeps each job's
# task count proportional to the data rather than to the shuffle that built it.
GROUPS_PER_PARTITION = 100_000


def merged_partitions(groups: DataFrame) -> DataFrame:
    """Merge checkpointed per-group rows into as few partitions as their count needs."""
    count = groups.count()
    if not count:
        raise ValueError("no rows to fit a model to")
    wanted = -(-count // GROUPS_PER_PARTITION)
    current = groups.rdd.getNumPartitions()
    return groups.coalesce(wanted) if wanted < current else groups


def fit_mixed(df: DataFrame, spec: MixedSpec, max_iter: int = 60) -> MixedFit:
    """Fit the model by REML (see the module notes for the plan)."""
    spark = df.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    groups = merged_partitions(group_cross_products(df, spec).checkpoint(eager=True))
    q, p = len(spec.random), len(spec.fixed)
    pw = p + 1
    size = (1 + q * (q + 1) // 2) * (1 + pw * pw)
    schema = ", ".join(["cand int", "n bigint", *[f"s{i} double" for i in range(size)]])

    def evaluate(thetas: list[np.ndarray]) -> list[Point]:
        parts = groups.mapInPandas(lambda it: _evaluate_partition(it, thetas, q, pw), schema)
        rows = parts.groupBy("cand").agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(size)]).collect()
        return [_criterion_point(np.array(row[2:]).reshape(-1, 1 + pw * pw), int(row[1]), p) for row in sorted(rows)]

    theta, best, converged = minimize(evaluate, np.eye(q)[np.tril_indices(q)], max_steps=max_iter)
    # Canonical sign: a column of L and its negation give the same covariance.
    L = _lower(theta, q)
    L = L * np.where(np.diag(L) < 0, -1.0, 1.0)[None, :]
    theta = L[np.tril_indices(q)]
    crit, (beta, sigma2, A, n) = best.value, best.details
    cov_beta = sigma2 * np.linalg.inv(A[:p, :p])
    singular = bool(np.any(np.abs(np.diag(L)) < 1e-4))
    return MixedFit(spec, theta, beta, float(sigma2), cov_beta, float(crit), converged, singular,
                    n, groups)


def _name(col: str) -> str:
    return "(Intercept)" if col == "1" else col


def mixed_terms(fit: MixedFit, random_names: Sequence[str]) -> pd.DataFrame:
    """Fixed-effect rows, then variance components and the REML criterion, as a small table."""
    rows = []
    se = np.sqrt(np.diag(fit.cov_beta))
    for name, b, s in zip(fit.spec.fixed, fit.beta, se):
        rows.append((_name(name), float(b), float(s), float(b / s) if s > 0 else None))
    cov = fit.random_cov()
    for i, rn in enumerate(random_names):
        rows.append((f"var_subject_{rn}", float(cov[i, i]), None, None))
    if len(random_names) == 2:
        denom = math.sqrt(cov[0, 0] * cov[1, 1])
        rows.append(("cor_subject", float(cov[0, 1] / denom) if denom > 0 else None, None, None))
    rows.append(("var_residual", fit.sigma2, None, None))
    rows.append(("reml_criterion", fit.criterion, None, None))
    out = pd.DataFrame(rows, columns=["term", "estimate", "std_error", "t_value"])
    out["converged"] = fit.converged
    out["singular"] = fit.singular
    return out


def _effects_partition(batches, theta: np.ndarray, beta: np.ndarray, q: int, pw: int,
                       scale: np.ndarray):
    L = _lower(theta, q)
    p = pw - 1
    for pdf in batches:
        if pdf.empty:
            continue
        zz, zw, _ = _batch_arrays(pdf, q, pw)
        M = np.eye(q) + np.einsum("ji,gjk,kl->gil", L, zz, L)
        r = zw[:, :, p] - np.einsum("gjk,k->gj", zw[:, :, :p], beta)
        x = np.linalg.solve(M, np.einsum("ji,gj->gi", L, r)[..., None])[..., 0]
        b = np.einsum("ij,gj->gi", L, x)
        b = b / scale[None, :]
        out = pd.DataFrame({"group": pdf["group"].to_numpy(), "n_trials": pdf["n"].to_numpy()})
        for i in range(q):
            out[f"b{i}"] = b[:, i]
        yield out


def subject_effects(fit: MixedFit) -> DataFrame:
    """Each group's conditional modes ``b_g = L M_g^-1 L^T (Z'y - Z'X beta)_g`` at the fit.

    The fitted parameters are a few numbers captured in the task closure; the work is a map
    over the per-group table.
    """
    q, pw = fit.q, len(fit.spec.fixed) + 1
    gtype = fit.groups.schema["group"].dataType.simpleString()
    schema = ", ".join([f"group {gtype}", "n_trials bigint"] + [f"b{i} double" for i in range(q)])
    theta, beta = fit.theta.copy(), fit.beta.copy()
    scale = np.array([fit.spec.scale.get(c, 1.0) for c in fit.spec.random])
    return fit.groups.mapInPandas(
        lambda it: _effects_partition(it, theta, beta, q, pw, scale), schema)


def scaled_residuals(df: DataFrame, fit: MixedFit) -> DataFrame:
    """``(y - X beta - z b_g) / sigma`` per row, joining each group's effects back by key."""
    effects = subject_effects(fit)
    fixed = F.lit(0.0)
    for name, b in zip(fit.spec.fixed, fit.beta):
        fixed = fixed + _term(name) * F.lit(float(b))
    rand = F.lit(0.0)
    for i, name in enumerate(fit.spec.random):
        rand = rand + _term(name) * F.col(f"b{i}")
    joined = df.join(effects.withColumnRenamed("group", "_g"),
                     qcol(fit.spec.group) == F.col("_g"), "inner")
    resid = (_term(fit.spec.response) - fixed - rand) / F.lit(math.sqrt(fit.sigma2))
    return joined.select(resid.alias("residual"))


def variance_shares(df: DataFrame, fit: MixedFit) -> DataFrame:
    """Adjusted and unadjusted ICC: random-part variance against residual and fixed variance.

    ``vr`` is the mean of ``z' Sigma z`` over rows and ``vf`` the sample variance of the fixed
    prediction; both are one aggregate over the model's rows.
    """
    cov = fit.random_cov()
    zs = [_term(c) for c in fit.spec.random]
    quad = F.lit(0.0)
    for i in range(len(zs)):
        for j in range(len(zs)):
            quad = quad + zs[i] * zs[j] * F.lit(float(cov[i, j]))
    fixed = F.lit(0.0)
    for name, b in zip(fit.spec.fixed, fit.beta):
        fixed = fixed + _term(name) * F.lit(float(b))
    s2 = F.lit(fit.sigma2)
    agg = df.agg(F.avg(quad).alias("vr"), F.var_samp(fixed).alias("vf"))
    return agg.select((F.col("vr") / (F.col("vr") + s2)).alias("icc_adjusted"),
                      (F.col("vr") / (F.coalesce(F.col("vf"), F.lit(0.0)) + F.col("vr") + s2))
                      .alias("icc_unadjusted"))


# --------------------------------------------------------------------------------------------
# Generalised least squares with a free correlation matrix over a few occasions
# --------------------------------------------------------------------------------------------

def _corr_from_params(params: np.ndarray, k: int) -> np.ndarray:
    """A correlation matrix from unconstrained parameters (normalised lower-triangular rows)."""
    C = np.eye(k)
    C[np.tril_indices(k, -1)] = params
    C = C / np.linalg.norm(C, axis=1, keepdims=True)
    return C @ C.T


def pattern_sums(df: DataFrame, group: str, occasion: str, occasions: Sequence,
                 response: str, fixed: Sequence[str]) -> DataFrame:
    """Per missingness pattern: group count and sums of w_a w_b' for observed occasion pairs.

    One row per group and occasion is required.  The groups are pivoted to one row each (the
    occasion set is small and fixed), then summed per pattern; no pairs are materialised.
    """
    k = len(occasions)
    ws = [_term(c) for c in fixed] + [_term(response)]
    pw = len(ws)
    occ = qcol(occasion)
    aggs = [F.max(F.when(occ == F.lit(o), F.lit(1)).otherwise(F.lit(0))).alias(f"o{a}")
            for a, o in enumerate(occasions)]
    aggs += [F.max(F.when(occ == F.lit(o), ws[i])).alias(f"w{a}_{i}")
             for a, o in enumerate(occasions) for i in range(pw)]
    per_group = df.groupBy(qcol(group)).agg(*aggs)
    pattern = F.lit(0)
    for a in range(k):
        pattern = pattern + F.col(f"o{a}") * F.lit(1 << a)
    sums = [F.count(F.lit(1)).alias("groups")]
    for a in range(k):
        for b in range(k):
            for i in range(pw):
                for j in range(pw):
                    prod = F.coalesce(F.col(f"w{a}_{i}") * F.col(f"w{b}_{j}"), F.lit(0.0))
                    sums.append(F.sum(prod).alias(f"s{a}_{b}_{i}_{j}"))
    return per_group.groupBy(pattern.alias("pattern")).agg(*sums)


@dataclass
class GlsFit:
    beta: np.ndarray
    cov_beta: np.ndarray
    sigma2: float
    corr: np.ndarray
    criterion: float
    converged: bool
    n: int


def _gls_criterion(rows: list[dict], R: np.ndarray, k: int, pw: int):
    p = pw - 1
    A = np.zeros((pw, pw))
    logdet = 0.0
    n = 0
    for row in rows:
        obs = [a for a in range(k) if row["pattern"] >> a & 1]
        if not obs:
            continue
        Rg = R[np.ix_(obs, obs)]
        sign, ld = np.linalg.slogdet(Rg)
        if sign <= 0:
            return math.inf, None, None, None
        Ri = np.linalg.inv(Rg)
        logdet += row["groups"] * ld
        n += row["groups"] * len(obs)
        for x, a in enumerate(obs):
            for y, b in enumerate(obs):
                S = np.array([[row[f"s{a}_{b}_{i}_{j}"] for j in range(pw)] for i in range(pw)])
                A += Ri[x, y] * S
    crit, beta, sigma2 = _criterion(logdet, A, n, p)
    return crit, beta, sigma2, (A, n)


def fit_gls(df: DataFrame, group: str, occasion: str, occasions: Sequence, response: str,
            fixed: Sequence[str]) -> GlsFit:
    """REML fit of ``response ~ fixed`` with a free error correlation over ``occasions``.

    One Spark job produces the per-pattern sums (at most 2^k rows of fixed width); the search
    over the correlation parameters runs on those sums.
    """
    k, pw = len(occasions), len(fixed) + 1
    rows = [r.asDict() for r in pattern_sums(df, group, occasion, occasions, response,
                                             fixed).collect()]

    def evaluate(points):
        return [_gls_criterion(rows, _corr_from_params(np.asarray(pt), k), k, pw)[0]
                for pt in points]

    n_par = k * (k - 1) // 2
    params, crit, converged = newton_minimize(evaluate, np.zeros(n_par))
    R = _corr_from_params(params, k)
    crit, beta, sigma2, (A, n) = _gls_criterion(rows, R, k, pw)
    p = pw - 1
    cov_beta = sigma2 * np.linalg.inv(A[:p, :p])
    return GlsFit(beta, cov_beta, float(sigma2), R, float(crit), converged, n)


def exchangeable_trial_sums(df: DataFrame, block: str, response: str, fixed: Sequence[str]
                            ) -> DataFrame:
    """Per block: size m, W'W and W'1 (W = [X y]), the sums an exchangeable correlation needs."""
    ws = [_term(c) for c in fixed] + [_term(response)]
    pw = len(ws)
    aggs = [F.count(F.lit(1)).alias("m")]
    aggs += [F.sum(ws[i] * ws[j]).alias(f"ww{i}_{j}") for i in range(pw) for j in range(pw)]
    aggs += [F.sum(ws[i]).alias(f"w1_{i}") for i in range(pw)]
    return df.groupBy(qcol(block)).agg(*aggs)


def fit_gls_exchangeable(df: DataFrame, block: str, response: str, fixed: Sequence[str]
                         ) -> GlsFit:
    """REML fit with errors of equal correlation rho inside each block (e.g. a trial number).

    With R = (1 - rho) I + rho J of size m, ``R^-1`` and ``log det R`` have closed forms, so each
    block contributes through m, W'W and W'1 only.  Blocks are few (bounded by the design), so
    their sums are collected and rho is searched on them.
    """
    pw = len(fixed) + 1
    p = pw - 1
    rows = [r.asDict() for r in exchangeable_trial_sums(df, block, response, fixed).collect()]
    blocks = [(r["m"], np.array([[r[f"ww{i}_{j}"] for j in range(pw)] for i in range(pw)]),
               np.array([r[f"w1_{i}"] for i in range(pw)])) for r in rows]
    n = int(sum(b[0] for b in blocks))

    def parts(rho: float):
        A = np.zeros((pw, pw))
        logdet = 0.0
        for m, WW, W1 in blocks:
            denom = 1.0 + (m - 1) * rho
            if not (1.0 - rho > 0 and denom > 0):
                return None
            A += (WW - rho / denom * np.outer(W1, W1)) / (1.0 - rho)
            logdet += (m - 1) * math.log(1.0 - rho) + math.log(denom)
        return logdet, A

    def to_rho(t: float) -> float:
        m_max = max(b[0] for b in blocks)
        low = -1.0 / (m_max - 1) if m_max > 1 else -0.999
        return low + (1.0 - low) / (1.0 + math.exp(-t))

    def evaluate(points):
        out = []
        for pt in points:
            got = parts(to_rho(float(pt[0])))
            out.append(math.inf if got is None else _criterion(got[0], got[1], n, p)[0])
        return out

    t, crit, converged = newton_minimize(evaluate, np.array([0.0]))
    rho = to_rho(float(t[0]))
    logdet, A = parts(rho)
    crit, beta, sigma2 = _criterion(logdet, A, n, p)
    cov_beta = sigma2 * np.linalg.inv(A[:p, :p])
    return GlsFit(beta, cov_beta, float(sigma2), np.array([[1.0, rho], [rho, 1.0]]), float(crit),
                  converged, n)


def gls_terms(fit: GlsFit, fixed: Sequence[str]) -> pd.DataFrame:
    se = np.sqrt(np.diag(fit.cov_beta))
    rows = [(_name(c), float(b), float(s), float(b / s) if s > 0 else None)
            for c, b, s in zip(fixed, fit.beta, se)]
    rows.append(("sigma2", fit.sigma2, None, None))
    rows.append(("rho", float(fit.corr[0, 1]), None, None))
    rows.append(("reml_criterion", fit.criterion, None, None))
    return pd.DataFrame(rows, columns=["term", "estimate", "std_error", "t_value"])
