"""Student t and F tail probabilities without scipy.

Both tails come from the regularised incomplete beta function I_x(a, b),
evaluated by its continued fraction with the modified Lentz method. These run
on executors inside the grouped solvers, on a handful of numbers per group.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 500


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((qam + m2) * (a + m2)),
                    -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + num / c
            c = c if abs(c) > _TINY else _TINY
            step = c * d
            h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if not (a > 0 and b > 0) or math.isnan(x):
        return float("nan")
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t, df) -> np.ndarray:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    t = np.atleast_1d(np.asarray(t, dtype=float))
    df = np.broadcast_to(np.asarray(df, dtype=float), t.shape)
    out = np.full(t.shape, np.nan)
    for i, (tv, dv) in enumerate(zip(t.flat, df.flat)):
        if np.isfinite(tv) and dv > 0:
            out.flat[i] = incomplete_beta(dv / 2.0, 0.5, dv / (dv + tv * tv))
        elif np.isinf(tv) and dv > 0:
            out.flat[i] = 0.0
    return out


def f_upper_p(f, d1, d2) -> np.ndarray:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    f = np.atleast_1d(np.asarray(f, dtype=float))
    d1 = np.broadcast_to(np.asarray(d1, dtype=float), f.shape)
    d2 = np.broadcast_to(np.asarray(d2, dtype=float), f.shape)
    out = np.full(f.shape, np.nan)
    for i, (fv, a, b) in enumerate(zip(f.flat, d1.flat, d2.flat)):
        if a > 0 and b > 0 and np.isfinite(fv):
            out.flat[i] = 1.0 if fv <= 0 else incomplete_beta(b / 2.0, a / 2.0, b / (b + a * fv))
        elif a > 0 and b > 0 and np.isinf(fv):
            out.flat[i] = 0.0
    return out


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF (Acklam's rational approximation refined by
    one Newton step on math.erfc)."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    a = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
    b = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
         3.754408661907416e00)
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p <= 1 - lo:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    else:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    err = 0.5 * math.erfc(-x / math.sqrt(2)) - p
    u = err * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)
