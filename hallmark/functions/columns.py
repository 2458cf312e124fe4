"""Scalar column helpers.

Money is summed as decimals, so totals do not depend on partitioning; a
ratio casts both sides to double only at the end. Means and standard
deviations of decimal columns are built from exact decimal sums for the
same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three customer types the chain prices for, in their canonical spelling.
CUSTOMER_TYPES = ("Walk-in", "Wedding", "Wholesale")
# The two metals, canonical spelling.
METALS = ("Gold", "Silver")


def _canonical(col: Column | str, values) -> Column:
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    expr = None
    for value in values:
        cond = F.lower(text) == value.lower()
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(text)


def canonical_customer_type(col: Column | str = "customer_type") -> Column:
    """Trimmed type; Walk-in, Wedding and Wholesale in that spelling whatever the case."""
    return _canonical(col, CUSTOMER_TYPES)


def canonical_metal(col: Column | str = "metal") -> Column:
    """Trimmed metal; Gold and Silver in that spelling whatever the case."""
    return _canonical(col, METALS)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when the denominator is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as double; NULL when the denominator is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, F.lit(100.0) * num.cast("double") / d)


def exact_mean(col: Column | str) -> Column:
    """Mean of a decimal column from its exact sum: order-free, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double") / F.count(c).cast("double")


def exact_stddev_samp(col: Column | str) -> Column:
    """Sample standard deviation of a decimal column, NULL for fewer than two values.

    ``n * sum(x^2) - sum(x)^2`` is formed exactly in decimals, so the result
    does not depend on the order of summation.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    num = (n * F.sum(c * c) - F.sum(c) * F.sum(c)).cast("double")
    return F.when(n > 1, F.sqrt(F.greatest(num, F.lit(0.0)) / (n * (n - 1)).cast("double")))


def ceil_div(num: Column, den: int) -> Column:
    """Exact ceiling of ``num / den`` for an integral ``num`` and a positive integer ``den``.

    ``pmod`` gives the non-negative remainder, so ``(n - pmod(n, d)) / d`` is
    the exact floor; whole quotients are never rounded up.
    """
    n = num.cast("long")
    d = F.lit(int(den)).cast("long")
    rem = F.pmod(n, d)
    floor_div = ((n - rem) / d).cast("long")
    return floor_div + F.when(rem != 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def snap_whole(x: Column, tol: float = 1e-9) -> Column:
    """``x`` replaced by the nearest whole number when it lies within ``tol`` of it."""
    r = F.round(x, 0)
    return F.when(F.abs(x - r) <= F.lit(tol), r).otherwise(x)


def ceil_snapped(x: Column, tol: float = 1e-9) -> Column:
    """Ceiling after :func:`snap_whole`, as a long."""
    return F.ceil(snap_whole(x, tol)).cast("long")


def line_number(line_id: Column | str = "line_id") -> Column:
    """The line number inside a bill: the part of ``line_id`` after the last '-'."""
    c = F.col(line_id) if isinstance(line_id, str) else line_id
    return F.substring_index(c, "-", -1).cast("long")


# Acklam's rational approximation to the inverse standard normal CDF
# (relative error below 1.2e-9): coefficients a1..a6, b1..b5, c1..c6, d1..d4.
_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00)
_P_LOW = 0.02425


def _poly(coefs, x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def inv_norm_cdf(p: Column) -> Column:
    """Inverse standard normal CDF of a probability column, JVM-side."""
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    q = p - F.lit(0.5)
    r = q * q
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + F.lit(1.0))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + F.lit(1.0))
    mid = _poly(_A, r) * q / (_poly(_B, r) * r + F.lit(1.0))
    return (F.when(p < F.lit(_P_LOW), low)
            .when(p > F.lit(1.0 - _P_LOW), high)
            .otherwise(mid))
