"""The Beta distribution function, its inverse, and the share of one density above another.

Column expressions cannot solve equations, so these are Pandas UDFs over whole batches.
Integrals are taken over the log odds of x, where the density is smooth and has one peak.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(128)


def _log_density(u, a, b):
    """Logarithm of the density at log odds u, but for a constant."""
    return -a * np.logaddexp(0, -u) - b * np.logaddexp(0, u)


def _ends(a, b):
    """Log odds between which all but a negligible part of the distribution lies, and its peak."""
    peak = np.log(a / b)
    width = 10 * np.sqrt((a + b) / (a * b))
    return peak - width - 45 / a, peak, peak + width + 45 / b


def _area(low, high, a, b):
    half = (high - low) / 2
    at = (low + half)[..., None] + half[..., None] * _NODES
    peak = _log_density(np.log(a / b), a, b)
    return half * (np.exp(_log_density(at, a[..., None], b[..., None]) - peak[..., None]) @ _WEIGHTS)


def cdf(u: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability of log odds up to u."""
    low, peak, high = _ends(a, b)
    u = np.clip(u, low, high)
    left, right = _area(low, peak, a, b), _area(peak, high, a, b)
    part = np.where(u < peak, _area(low, np.minimum(u, peak), a, b), left + right - _area(np.maximum(u, peak), high, a, b))
    return part / (left + right)


def quantile(p: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The value below which a share p of each distribution lies."""
    low, _, high = _ends(a, b)
    for _ in range(60):
        middle = (low + high) / 2
        under = cdf(middle, a, b) < p
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return 1 / (1 + np.exp(-low))


def share_above(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, log_ratio: np.ndarray) -> np.ndarray:
    """Share of each Beta(a, b) where its density exceeds that of Beta(c, d); log_ratio = ln B(a, b) - ln B(c, d).

    The logarithm of the densities' ratio has one turning point at most, so they cross at most
    once on each side of it.
    """
    low, peak, high = _ends(a, b)
    above = lambda u: _log_density(u, a - c, b - d) - log_ratio
    with np.errstate(divide="ignore", invalid="ignore"):
        turn = np.log((a - c) / (b - d))  # not a number where there is none
    turn = np.clip(np.where(np.isfinite(turn), turn, peak), low, high)
    total = np.zeros(len(a))
    for left, right in ((low, turn), (turn, high)):
        begin, end, first = left, right, above(left) > 0
        for _ in range(60):
            middle = (begin + end) / 2
            same = (above(middle) > 0) == first
            begin, end = np.where(same, middle, begin), np.where(same, end, middle)
        until = np.where((above(right) > 0) == first, right, begin)
        start, crossing, stop = (cdf(u, a, b) for u in (left, until, right))
        total += np.where(first, crossing - start, stop - crossing)
    return np.where((a == c) & (b == d), 0.0, np.clip(total, 0, 1))


def beta_quantile(p: float, alpha: str, beta: str):
    """Column of the p quantile of Beta(alpha, beta)."""
    @F.pandas_udf(DoubleType())
    def solve(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(quantile(p, a.to_numpy(), b.to_numpy()))

    return solve(alpha, beta)


@F.pandas_udf(DoubleType())
def beta_share_above(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series, log_ratio: pd.Series) -> pd.Series:
    """Column form of ``share_above``."""
    return pd.Series(share_above(*(s.to_numpy() for s in (a, b, c, d, log_ratio))))
