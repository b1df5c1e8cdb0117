"""Distribution functions for the significance tests, in NumPy.

Spark has no studentized range or F distribution and SciPy is not a
dependency, so these evaluate them directly. They run inside Spark tasks
(``mapInPandas``) on the handful of rows a test produces: one per pair of
groups, or one per analysis.

Studentized range (Tukey): for k groups and ``dof`` error degrees of
freedom,

    P(Q <= q) = integral f(s) * P_k(q s) ds,
    P_k(w)    = k * integral phi(z) [Phi(z) - Phi(z - w)]^(k-1) dz,

where f is the density of sqrt(chi2(dof) / dof) (Copenhaver and Holland,
1988; Kramer, 1956, for unequal group sizes). Both integrals use
Gauss-Legendre quadrature; the density is normalised in log space.

F distribution: the upper tail is a regularised incomplete beta function,
evaluated with its continued fraction (modified Lentz method).
"""

from __future__ import annotations

import math

import numpy as np

_NODES = 160
_GL_X, _GL_W = np.polynomial.legendre.leggauss(_NODES)
_Z_LO, _Z_HI = -8.0, 8.0
_Z = 0.5 * (_Z_HI - _Z_LO) * _GL_X + 0.5 * (_Z_HI + _Z_LO)
_ZW = 0.5 * (_Z_HI - _Z_LO) * _GL_W


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF, elementwise, from math.erfc (full double accuracy)."""
    arr = np.asarray(x, dtype=float)
    flat = [0.5 * math.erfc(-v / math.sqrt(2.0)) for v in arr.ravel().tolist()]
    return np.array(flat, dtype=float).reshape(arr.shape)


_PHI_Z = np.exp(-0.5 * _Z * _Z) / math.sqrt(2.0 * math.pi)
_CDF_Z = _norm_cdf(_Z)


def _range_cdf_normal(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w) for each w (vector)."""
    w = np.atleast_1d(np.asarray(w, dtype=float))
    inner = _CDF_Z[None, :] - _norm_cdf(_Z[None, :] - w[:, None])
    inner = np.clip(inner, 0.0, 1.0)
    vals = k * (inner ** (k - 1)) * _PHI_Z[None, :]
    return np.clip(vals @ _ZW, 0.0, 1.0)


def _scale_nodes(dof: float) -> tuple[np.ndarray, np.ndarray]:
    """Quadrature nodes and normalised weights for s = sqrt(chi2(dof)/dof)."""
    half = 10.0 / math.sqrt(2.0 * dof)
    lo, hi = max(0.0, 1.0 - half), 1.0 + half
    s = 0.5 * (hi - lo) * _GL_X + 0.5 * (hi + lo)
    w = 0.5 * (hi - lo) * _GL_W
    logf = (dof - 1.0) * np.log(s) - 0.5 * dof * s * s
    logw = logf + np.log(w)
    logw -= logw.max()
    weights = np.exp(logw)
    return s, weights / weights.sum()


def studentized_range_cdf(q: float, k: int, dof: float) -> float:
    """P(Q <= q) for the studentized range with ``k`` groups and ``dof``
    degrees of freedom (``math.inf`` for a known variance)."""
    if q is None or not np.isfinite(q):
        return float("nan") if q is None or np.isnan(q) else 1.0
    if q <= 0:
        return 0.0
    if math.isinf(dof):
        return float(_range_cdf_normal(np.array([q]), k)[0])
    s, weights = _scale_nodes(dof)
    return float(np.clip(weights @ _range_cdf_normal(q * s, k), 0.0, 1.0))


def studentized_range_sf(q: float, k: int, dof: float) -> float:
    """P(Q > q): the adjusted p-value of a Tukey comparison."""
    return max(0.0, 1.0 - studentized_range_cdf(q, k, dof))


def studentized_range_ppf(p: float, k: int, dof: float) -> float:
    """The q with P(Q <= q) = p, by bisection."""
    lo, hi = 0.0, 1.0
    while studentized_range_cdf(hi, k, dof) < p:
        hi *= 2.0
        if hi > 1e4:
            return float("inf")
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, dof) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-10:
            break
    return 0.5 * (lo + hi)


def _log_gamma_ratio(a: float, b: float) -> float:
    """log Gamma(a) - log Gamma(a + b), stable for very large ``a``."""
    if a < 1e6:
        return math.lgamma(a) - math.lgamma(a + b)
    # Stirling series difference; avoids cancelling two huge lgamma values.
    lead = -(a - 0.5) * math.log1p(b / a) - b * math.log(a + b) + b
    corr = 1.0 / (12.0 * a) - 1.0 / (12.0 * (a + b))
    return lead + corr


def _beta_cf(a: float, b: float, x: float, max_iter: int = 1_000_000) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_regularized(a: float, b: float, x: float, one_minus_x: float | None = None) -> float:
    """Regularised incomplete beta I_x(a, b); ``one_minus_x`` may be given
    exactly when x is close to 1."""
    y = 1.0 - x if one_minus_x is None else one_minus_x
    if x <= 0.0:
        return 0.0
    if y <= 0.0:
        return 1.0
    if x <= (a + 1.0) / (a + b + 2.0):
        # x^a (1-x)^b / (a B(a, b)) times the continued fraction
        log_front = a * math.log(x) + b * math.log(y) - _lbeta(a, b)
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    # Here y < (b + 1) / (a + b + 2), so the swapped call takes the branch above.
    return 1.0 - betainc_regularized(b, a, y, x)


def _lbeta(a: float, b: float) -> float:
    big, small = (a, b) if a >= b else (b, a)
    return math.lgamma(small) + _log_gamma_ratio(big, small)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0.0:
        return 1.0
    if math.isinf(f):
        return 0.0
    x = d2 / (d2 + d1 * f)
    y = d1 * f / (d2 + d1 * f)
    return betainc_regularized(d2 / 2.0, d1 / 2.0, x, y)
