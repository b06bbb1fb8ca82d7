"""Beta and chi-square numerics for small per-variant tables.

Spark has no Beta quantile, Beta tail or chi-square tail function, so these
run with NumPy inside Arrow-batched pandas functions. Their inputs are a few
rows per group (one per variant), so the Python work stays bounded.
"""

from __future__ import annotations

import math

import numpy as np

GRID_POINTS = 20001
SPREAD_SD = 12.0
_EDGE = 1e-12


def _log_beta_fn(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def beta_sd(a: float, b: float) -> float:
    s = a + b
    return math.sqrt(a * b / (s * s * (s + 1)))


def beta_range(a: float, b: float) -> tuple[float, float]:
    """An interval holding all but a negligible part of Beta(a, b)'s mass."""
    m = a / (a + b)
    sd = beta_sd(a, b)
    return max(_EDGE, m - SPREAD_SD * sd), min(1 - _EDGE, m + SPREAD_SD * sd)


def beta_pdf(x: np.ndarray, a: float, b: float) -> np.ndarray:
    la = 0.0 if a == 1 else (a - 1) * np.log(x)
    lb = 0.0 if b == 1 else (b - 1) * np.log1p(-x)
    return np.exp(la + lb - _log_beta_fn(a, b)) * np.ones_like(x)


def _cumtrapz(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    out = np.zeros_like(y)
    out[1:] = np.cumsum((y[1:] + y[:-1]) * np.diff(x) / 2.0)
    return out


def beta_cdf_on(x: np.ndarray, a: float, b: float) -> np.ndarray:
    """CDF of Beta(a, b) on an increasing grid that covers its mass."""
    cdf = _cumtrapz(beta_pdf(x, a, b), x)
    return cdf / cdf[-1] if cdf[-1] > 0 else cdf


def beta_quantile(q: float, a: float, b: float) -> float:
    """Quantile of Beta(a, b) by inverting a fine numerical CDF."""
    lo, hi = beta_range(a, b)
    x = np.linspace(lo, hi, GRID_POINTS)
    cdf = beta_cdf_on(x, a, b)
    return float(np.interp(q, cdf, x))


def prob_best(alphas: list[float], betas: list[float]) -> list[float]:
    """P(X_i > X_j for all j != i) for independent X_i ~ Beta(alpha_i, beta_i).

    Integrates pdf_i * prod_j cdf_j over a grid covering every
    distribution's mass; the results are renormalised to sum to 1.
    """
    k = len(alphas)
    if k == 0:
        return []
    if k == 1:
        return [1.0]
    # Every distribution places points over its own mass, so a narrow one next
    # to a wide one is not stepped over.
    ranges = [beta_range(a, b) for a, b in zip(alphas, betas)]
    x = np.unique(np.concatenate([np.linspace(lo, hi, GRID_POINTS) for lo, hi in ranges]))
    pdfs = [beta_pdf(x, a, b) for a, b in zip(alphas, betas)]
    cdfs = []
    for p in pdfs:
        c = _cumtrapz(p, x)
        cdfs.append(c / c[-1] if c[-1] > 0 else c)
    out = []
    for i in range(k):
        others = np.ones_like(x)
        for j in range(k):
            if j != i:
                others = others * cdfs[j]
        # Weights are steps of the CDF, which stay exact where the density is steep.
        out.append(float(np.sum(np.diff(cdfs[i]) * (others[1:] + others[:-1]) / 2.0)))
    total = sum(out)
    return [v / total for v in out] if total > 0 else out


def chi2_sf(x: float, df: int) -> float | None:
    """Upper-tail probability of a chi-square variable with integer df >= 1."""
    if df < 1 or x is None or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    h = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= h / i
            total += term
        return min(1.0, math.exp(-h) * total)
    total = math.erfc(math.sqrt(h))
    term = math.sqrt(h) / math.gamma(1.5)
    acc = 0.0
    for i in range((df - 1) // 2):
        if i > 0:
            term *= h / (i + 0.5)
        acc += term
    return min(1.0, total + math.exp(-h) * acc)
