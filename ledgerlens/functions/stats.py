"""Distribution functions as Spark Columns.

Spark SQL has no ``erf``; the special functions come from Apache Commons Math,
which ships with Spark, through ``try_reflect``.  They are meant for
aggregated rows (one per experiment or segment), never per input row.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# two-sided 95% critical value of the standard normal, Phi^-1(0.975)
Z_975 = 1.959963984540054


def _d(c: Column | float) -> Column:
    return (c if isinstance(c, Column) else F.lit(float(c))).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function (NULL in, NULL out)."""
    return F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Erf"),
                           F.lit("erfc"), _d(x)).cast("double")


def normal_cdf(x: Column | float) -> Column:
    """Standard normal distribution function Phi(x)."""
    return erfc(-_d(x) / math.sqrt(2.0)) / 2


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return erfc(F.abs(_d(z)) / math.sqrt(2.0))


def chi2_1df_sf(x: Column) -> Column:
    """P(X > x) for a chi-square variable with one degree of freedom."""
    return erfc(F.sqrt(_d(x) / 2))


def regularized_beta(x: Column, a: Column, b: Column | float) -> Column:
    return F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided tail probability of Student's t: I_{v/(v+t^2)}(v/2, 1/2)."""
    t, dof = _d(t), _d(dof)
    return regularized_beta(dof / (dof + t * t), dof / 2, 0.5)


def power_two_sided(d: Column | float, z: float = Z_975) -> Column:
    """Power of a two-sided z-test whose statistic has mean ``d``."""
    d = _d(d)
    return normal_cdf(d - z) + normal_cdf(-d - z)


def _py_phi(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def _py_power(d: float, z: float) -> float:
    return _py_phi(d - z) + _py_phi(-d - z)


def power_root(power: float = 0.8, z: float = Z_975) -> float:
    """The mean ``d`` at which a two-sided z-test reaches ``power`` (bisection).

    It does not depend on the data, so it is computed once and used as a
    literal.
    """
    lo, hi = 0.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if _py_power(mid, z) < power:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def rounded_ratio(part: Column, whole: Column, places: int) -> Column:
    """``part / whole`` of amounts in cents, rounded once, half away from zero.

    Decimal division keeps only some digits, and rounding those again can tip
    a value over; integer division of the doubled amounts cannot.  NULL where
    ``whole`` is zero.
    """
    a, b = (F.round(x * 100, 0).cast("decimal(30,0)") for x in (part, whole))
    doubled = F.abs(a) * (2 * 10 ** places) + F.abs(b)
    units = F.call_function("div", doubled, F.nullif(F.abs(b) * 2, F.lit(0)))
    return units * F.signum(a).cast("int") * F.signum(b).cast("int") * F.lit(Decimal(1).scaleb(-places))
