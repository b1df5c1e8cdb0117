"""Column expressions shared by the reports, and small numeric helpers."""

from ledgerlens.functions.labels import (
    GRADE_LABELS,
    TIER_LABELS,
    grade_of,
    tier_of,
    tier_order_of,
)
from ledgerlens.functions.numeric import (
    count_ratio,
    grand_total,
    round_double,
    round_decimal,
    safe_ratio,
)

__all__ = [
    "GRADE_LABELS",
    "TIER_LABELS",
    "count_ratio",
    "grade_of",
    "grand_total",
    "round_decimal",
    "round_double",
    "safe_ratio",
    "tier_of",
    "tier_order_of",
]
