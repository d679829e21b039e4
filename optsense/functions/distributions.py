"""Tail probabilities of statistical tests, computed for whole columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_TINY = 1e-300
_MAX_TERMS = 100_000


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function, evaluated from its front.

    Numerators alternate between two forms; ``ahead`` and ``behind`` are the ratios of successive
    numerators and denominators of its convergents, whose product is the value.
    """

    def nonzero(v: np.ndarray) -> np.ndarray:
        return np.where(np.abs(v) < _TINY, _TINY, v)

    behind = 1 / nonzero(1 - (a + b) * x / (a + 1))
    ahead, value = np.ones_like(x), behind
    for m in range(1, _MAX_TERMS):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        step = np.ones_like(x)
        for term in (even, odd):
            behind = 1 / nonzero(1 + term * behind)
            ahead = nonzero(1 + term / ahead)
            step = behind * ahead
            value = value * step
        if np.all(np.abs(step - 1) < 1e-14):
            return value
    raise ArithmeticError("the incomplete beta function has not converged")


def incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function I_x(a, b), for a and b above 0 and x in [0, 1]."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    mirrored = x > (a + 1) / (a + b + 2)  # the fraction converges fast on the other side
    p, q, y = np.where(mirrored, b, a), np.where(mirrored, a, b), np.where(mirrored, 1 - x, x)
    inside = np.clip(y, _TINY, 1 - 1e-16)
    log_front = p * np.log(inside) + q * np.log1p(-inside) + _log_gamma(p + q) - _log_gamma(p) - _log_gamma(q)
    part = np.where(y <= 0, 0.0, np.exp(log_front) * _beta_fraction(p, q, inside) / p)
    return np.clip(np.where(mirrored, 1 - part, part), 0.0, 1.0)


def f_tail(f: Column, between: Column, within: Column) -> Column:
    """Probability of an F value of at least ``f`` with ``between`` and ``within`` degrees of freedom.

    NULL where any of them is. Meant for result rows, one per test.
    """

    @F.pandas_udf("double")
    def tail(f: pd.Series, between: pd.Series, within: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"f": f, "n": between, "d": within}).astype(float)
        known = rows.dropna()
        share = known["d"] / (known["d"] + known["n"] * known["f"])
        found = incomplete_beta(known["d"] / 2, known["n"] / 2, share) if len(known) else []
        return pd.Series(found, index=known.index, dtype=float).reindex(rows.index)

    return tail(f, between, within)
