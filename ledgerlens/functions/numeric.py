"""Rounding, ratios and totals as JVM-side column expressions.

Reports round half away from zero. Three cases:

- ratios of counts are rounded exactly in integer arithmetic
  (:func:`count_ratio`), so a percentage never depends on how a double
  happens to represent it;
- decimal money is rounded with Spark's decimal ``round`` (half up, which
  for decimals is away from zero) (:func:`round_decimal`);
- everything else is a double and uses one fixed formula,
  ``sign(x) * floor(|x| * 10^d + 0.5 + 1e-9) / 10^d`` (:func:`round_double`).
  The tiny epsilon keeps values such as 0.285, stored just below the
  half-way point, rounding up as they would in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def round_double(col: Column, digits: int) -> Column:
    """Round a numeric column half away from zero to ``digits`` places, as double."""
    x = col.cast("double")
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5 + 1e-9) / scale + 0.0


def round_decimal(col: Column, digits: int, precision: int = 38) -> Column:
    """Round a decimal column half away from zero to ``digits`` places."""
    return F.round(col, digits).cast(f"decimal({precision},{digits})")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative bigint ``a`` and positive bigint ``b``."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def count_ratio(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` for counts, rounded half away from zero to ``digits``.

    Exact: works on integers, so 1/8 = 0.125 becomes 0.13 every time.
    NULL when ``den`` is 0 or NULL.
    """
    k = scale * 10**digits
    n = num.cast("long")
    d = den.cast("long")
    units = _floor_div(n * (2 * k) + d, d * 2)
    return F.when(d > 0, units.cast("double") / float(10**digits))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 (ANSI division would fail)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def grand_total(col: Column) -> Column:
    """Total of ``col`` over all rows of an already aggregated report.

    Only for report rows whose number is bounded by a fixed domain
    (regions, segments, product groups, scores): the unpartitioned window
    gathers them in one task, which is cheap for a few hundred rows.
    """
    return F.sum(col).over(Window.partitionBy())
