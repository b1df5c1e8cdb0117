"""Customer grades and tiers from the unweighted RFM total (3 to 12).

Thresholds are inclusive lower bounds of the total score. Grades and tiers
are paired by position: the top grade is the top tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the total score for the four upper classes, lowest first;
# totals below the first bound fall into the bottom class.
DEFAULT_THRESHOLDS = (4, 6, 9, 12)

# Grade labels, bottom class first: total 3, 4-5, 6-8, 9-11, 12.
GRADE_LABELS = ("dormant", "new", "regular", "excellent", "vip")

# Tier labels in the same order; tier_order is the 1-based position.
TIER_LABELS = ("White", "Bronze", "Silver", "Gold", "VIP")


def _class_index(total: Column, thresholds: Sequence[int]) -> Column:
    """0 for the bottom class up to len(thresholds) for the top one: the
    number of lower bounds the total reaches."""
    expr = F.lit(0)
    for bound in thresholds:
        expr = expr + F.when(total >= bound, F.lit(1)).otherwise(F.lit(0))
    return expr


def _label(total: Column, labels: Sequence[str], thresholds: Sequence[int]) -> Column:
    names = F.array(*[F.lit(label) for label in labels])
    return F.element_at(names, _class_index(total, thresholds) + 1)


def grade_of(total: Column, thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
             labels: Sequence[str] = GRADE_LABELS) -> Column:
    """Grade label for a total score."""
    return _label(total, labels, thresholds)


def tier_of(total: Column, thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
            labels: Sequence[str] = TIER_LABELS) -> Column:
    """Tier label for a total score."""
    return _label(total, labels, thresholds)


def tier_order_of(total: Column, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> Column:
    """Tier position, 1 (bottom) to 5 (top), for a total score."""
    return (_class_index(total, thresholds) + 1).cast("int")
