"""Polynomial terms as column expressions.

Models are stored as Chebyshev coefficients on u = 2x - 1, which maps the
time share x in [0, 1] onto [-1, 1]; T_k(u) = cos(k * acos(u)). The basis
keeps high-degree fits well conditioned where raw powers of x are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def theta(x) -> Column:
    """acos(2x - 1), clamped to the domain of acos."""
    u = F.lit(2.0) * _col(x) - F.lit(1.0)
    return F.acos(F.least(F.greatest(u, F.lit(-1.0)), F.lit(1.0)))


def chebyshev_term(k: int, theta_col) -> Column:
    """T_k(u) given theta = acos(u)."""
    if k == 0:
        return F.lit(1.0)
    return F.cos(F.lit(float(k)) * _col(theta_col))


def chebyshev_eval(coef, x) -> Column:
    """sum_k coef[k] * T_k(2x - 1), evaluated inside the JVM."""
    th = theta(x)
    terms = F.transform(_col(coef), lambda c, k: c * F.cos(k.cast("double") * th))
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


def powers(x, degree: int) -> Column:
    """[x^0, x^1, ..., x^degree] as doubles (x^0 = 1, also for x = 0)."""
    return F.transform(F.sequence(F.lit(0), F.lit(degree)),
                       lambda k: F.pow(_col(x), k.cast("double")))
