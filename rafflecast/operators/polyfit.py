"""Least-squares polynomial fits for many pools at once.

Each group of rows is one request's pool: its size follows the listed campaigns and their
selling days. A fit builds polynomials that are orthogonal on its points, one degree after
the other, which serves every degree at once. Other points are evaluated by the same steps,
so high degrees keep the digits that powers or fixed bases lose on evenly spaced points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from rafflecast.session import ship_package

MAX_DEGREE = 49


def centred(x: np.ndarray) -> np.ndarray:
    """2x - 1 for model inputs, which must lie in 0..1."""
    if len(x) and not (-1e-9 <= x.min() and x.max() <= 1 + 1e-9):
        raise ValueError("model inputs must lie between 0 and 1")
    return 2 * np.clip(x, 0, 1) - 1


class Fits:
    """Fits of every degree up to ``top`` (at most the distinct x less one) to points."""

    def __init__(self, x: np.ndarray, y: np.ndarray, top: int):
        self.top = min(top, len(np.unique(x)) - 1)
        if self.top < 0:
            return
        u = centred(x)
        basis = np.empty((self.top + 1, len(u)))
        basis[0] = self._level = 1 / np.sqrt(len(u))
        self._steps = []
        for k in range(self.top):
            new, known = u * basis[k], basis[:k + 1]
            overlap = known @ new
            new -= overlap @ known
            rest = known @ new  # what rounding left over
            new -= rest @ known
            length = np.sqrt(new @ new)
            self._steps.append((overlap + rest, length))
            basis[k + 1] = new / length
        self.basis, self._weights = basis, basis @ y

    def values(self, x: np.ndarray) -> np.ndarray:
        """The fit of each degree 0 to ``top`` (rows) at points x."""
        if self.top < 0:
            return np.empty((0, len(x)))
        u = centred(x)
        basis = np.empty((self.top + 1, len(u)))
        basis[0] = self._level
        for k, (overlap, length) in enumerate(self._steps):
            basis[k + 1] = (u * basis[k] - overlap @ basis[:k + 1]) / length
        return np.cumsum(self._weights[:, None] * basis, axis=0)

    def coefficients(self, degree: int) -> np.ndarray:
        """Chebyshev coefficients, on 2x - 1, of the fit of one degree."""
        return np.polynomial.chebyshev.chebinterpolate(
            lambda u: self.values((u + 1) / 2)[degree], degree)

    def squared_errors(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Sum of squared errors on points, for degrees 0 to ``top``."""
        return ((self.values(x) - y) ** 2).sum(axis=1)


class Holdouts:
    """Fits to many parts of the same points, each tested on the points left out.

    Polynomials orthogonal on all points are nearly so on most parts of them, and the few points
    left out tell how nearly. Parts on which they almost depend on each other get a basis of their own.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, top: int):
        self._x, self._y, self._top = x, y, top
        self._basis = Fits(x, y, top).basis
        self._sums = self._basis @ y

    def squared_errors(self, train: np.ndarray, test: np.ndarray) -> np.ndarray:
        """Sum of squared errors on ``test``, all points but ``train``, for each degree that those allow."""
        x, y = self._x, self._y
        size = min(len(self._basis), len(np.unique(x[train])))
        left_out = self._basis[:size, test]
        try:
            factor = np.linalg.cholesky(np.eye(size) - left_out @ left_out.T)
        except np.linalg.LinAlgError:
            factor = np.zeros((1, 1))
        if not size or factor.diagonal().min() < 0.05:
            return Fits(x[train], y[train], self._top).squared_errors(x[test], y[test])
        solved = np.linalg.solve(factor, np.column_stack([self._sums[:size] - left_out @ y[test], left_out]))
        return ((np.cumsum(solved[:, :1] * solved[:, 1:], axis=0) - y[test]) ** 2).sum(axis=1)


def r2_values(sse: np.ndarray, y: np.ndarray) -> np.ndarray:
    """1 - SSE/SST; SST = 0 gives 1 for an exact fit else 0; fewer than two points give NaN."""
    if len(y) < 2:
        return np.full(len(sse), np.nan)
    sst = 0.0 if y.min() == y.max() else float(((y - y.mean()) ** 2).sum())
    if sst <= 0.0:
        return np.where(sse <= 1e-12 * max(1.0, float(y @ y)), 1.0, 0.0)
    return 1.0 - sse / sst


def r2_value(sse: float, y: np.ndarray) -> float | None:
    """``r2_values`` of a single fit, with null for NaN."""
    return float(r2_values(np.array([sse]), y)[0]) if len(y) >= 2 else None


def cheb_to_monomial(coef: np.ndarray) -> np.ndarray:
    """Coefficients of x^0..x^d of sum_k coef[k] T_k(2x - 1)."""
    in_u = np.polynomial.chebyshev.cheb2poly(np.asarray(coef, dtype=float))
    in_x = np.polynomial.Polynomial(in_u)(np.polynomial.Polynomial([-1.0, 2.0])).coef
    out = np.zeros(len(coef))
    out[:min(len(out), len(in_x))] = in_x[:len(out)]
    return out


FIT_SCHEMA = StructType([
    StructField("spec_id", LongType()), StructField("degree", IntegerType()),
    StructField("n", LongType()), StructField("distinct_x", LongType()),
    StructField("sse", DoubleType()), StructField("r2_fit", DoubleType()),
    StructField("cheb", ArrayType(DoubleType())), StructField("coef", ArrayType(DoubleType())),
])


def fit_pools(pool: DataFrame, degrees: Sequence[int]) -> DataFrame:
    """Fit every degree to each request's pool (spec_id, x, y).

    Degrees that reach the number of distinct x values have no unique fit and
    give null sse, r2_fit and coefficients.
    """
    degrees = sorted(set(int(d) for d in degrees))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
        fits = Fits(x, y, degrees[-1])
        errors = fits.squared_errors(x, y)
        head, out = (pdf["spec_id"].iloc[0], len(x), len(np.unique(x))), []
        for d in degrees:
            fit = [None] * 4
            if d <= fits.top:
                beta = fits.coefficients(d)
                r2 = r2_value(errors[d], y) if y.min() != y.max() else None
                fit = [float(errors[d]), r2, beta.tolist(), cheb_to_monomial(beta).tolist()]
            out.append((head[0], d, *head[1:], *fit))
        return pd.DataFrame(out, columns=FIT_SCHEMA.fieldNames())

    ship_package(pool.sparkSession)
    return pool.select("spec_id", "x", "y").groupBy("spec_id").applyInPandas(run, FIT_SCHEMA)
