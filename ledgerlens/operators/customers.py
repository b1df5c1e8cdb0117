"""Customer reports: cohorts, first purchases, and reports by tier
(discount sensitivity, delivery mode, repurchase intervals).

Scale: a report by tier needs each line's customer tier. Instead of joining
every line to the tier table on customer_id (one customer holds a tenth of
all lines, which would make one hot join task), lines are first reduced to
one row per customer (and report key) with map-side combine, and only those
small rows are joined to the tiers. Repurchase intervals use the fact that
the gaps between a customer's consecutive dates add up to last date minus
first date, so no per-customer sort or window is needed at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import DEFAULT_THRESHOLDS, TIER_LABELS
from ledgerlens.functions.numeric import count_ratio, grand_total, round_double

# Segment values of the tier-by-segment table and their column names.
DEFAULT_SEGMENTS = (("Consumer", "consumer"), ("Corporate", "corporate"), ("Home Office", "home_office"))

# Weekday column names, Monday first (Spark's weekday(): Monday = 0).
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def cohort_retention(lines: DataFrame, net: DataFrame) -> DataFrame:
    """Per (cohort month, activity month), both 'yyyy-MM': distinct customers
    with a net line in the activity month. The cohort is the month of the
    customer's earliest line in ``lines`` (callers pass all lines, returns
    included). Empty cells have no row; sorted by cohort month."""
    cohorts = lines.groupBy("customer_id").agg(
        F.date_format(F.min("order_ts"), "yyyy-MM").alias("cohort_month")
    )
    active = net.select(
        "customer_id", F.date_format("order_ts", "yyyy-MM").alias("activity_month")
    ).distinct()
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy("cohort_month", "activity_month")
    )


def first_purchase_hour_weekday(net: DataFrame) -> DataFrame:
    """Hour by weekday table: customers counted once, at the local time of
    their earliest net line. Only hours holding a first purchase; sorted."""
    firsts = net.groupBy("customer_id").agg(F.min("order_ts").alias("_ts"))
    return firsts.groupBy(F.hour("_ts").cast("int").alias("hour")).agg(
        *[F.count(F.when(F.weekday("_ts") == i, F.lit(1))).alias(day) for i, day in enumerate(WEEKDAYS)]
    ).orderBy("hour")


def _sensitivity_parts(net: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Per customer and ``keys``: sum and count of quantity / discount over
    lines with a non-zero, non-null discount."""
    ratio = F.when(
        F.col("discount") != 0,
        F.col("quantity").cast("decimal(24,14)") / F.col("discount"),
    )
    return net.groupBy("customer_id", *keys).agg(
        F.sum(ratio).alias("_sum"), F.count(ratio).alias("_cnt")
    )


def _mean_2(sum_col: Column, cnt_col: Column) -> Column:
    return F.round(F.try_divide(sum_col, cnt_col.cast("decimal(38,0)")), 2).cast("double")


def _tier_rows(tiers: DataFrame) -> DataFrame:
    return tiers.select("customer_id", "tier", "tier_order")


def discount_sensitivity_by_tier(net: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per tier present: mean quantity / discount over the tier's net lines
    with a non-zero discount [2] (NULL if none); sorted by tier order."""
    parts = _sensitivity_parts(net, [])
    return (
        _tier_rows(tiers).join(parts, "customer_id", "left")
        .groupBy("tier", "tier_order")
        .agg(_mean_2(F.sum("_sum"), F.sum("_cnt")).alias("sensitivity"))
        .orderBy("tier_order")
    )


def discount_sensitivity_by_subcategory(net: DataFrame, tiers: DataFrame,
                                        tier_labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """Product group by tier table of discount sensitivity (NULL if none);
    sorted by the top tier's value, then the next, all descending."""
    parts = _sensitivity_parts(net, ["category", "sub_category"]).join(
        _tier_rows(tiers), "customer_id"
    )
    order = list(reversed(tier_labels))
    per = parts.groupBy("category", "sub_category").agg(
        *[
            _mean_2(F.sum(F.when(F.col("tier") == t, F.col("_sum"))),
                    F.sum(F.when(F.col("tier") == t, F.col("_cnt")))).alias(f"sens_{t.lower()}")
            for t in order
        ]
    )
    return per.orderBy(*[F.col(f"sens_{t.lower()}").desc() for t in order])


def discount_sensitivity_by_segment(net: DataFrame, tiers: DataFrame,
                                    segments: Sequence[tuple[str, str]] = DEFAULT_SEGMENTS) -> DataFrame:
    """Tier by segment table of discount sensitivity; segments match exactly
    as stored, other spellings count nowhere. One row per tier present;
    sorted by tier order."""
    values = [v for v, _ in segments]
    parts = _sensitivity_parts(net.where(F.col("segment").isin(*values)), ["segment"])
    joined = _tier_rows(tiers).join(parts, "customer_id", "left")
    return joined.groupBy("tier", "tier_order").agg(
        *[
            _mean_2(F.sum(F.when(F.col("segment") == v, F.col("_sum"))),
                    F.sum(F.when(F.col("segment") == v, F.col("_cnt")))).alias(name)
            for v, name in segments
        ]
    ).orderBy("tier_order")


def delivery_mode_by_tier(net: DataFrame, tiers: DataFrame,
                          tier_labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """Per delivery mode (NULL its own row): net lines of each tier and the
    mode's fraction of that tier's lines [2] (NULL if the tier has none)."""
    parts = net.groupBy("customer_id", "delivery_mode").agg(F.count(F.lit(1)).alias("_n"))
    joined = parts.join(_tier_rows(tiers), "customer_id")
    order = list(reversed(tier_labels))
    per = joined.groupBy("delivery_mode").agg(
        *[F.sum(F.when(F.col("tier") == t, F.col("_n")).otherwise(0)).cast("long").alias(f"n_{t.lower()}")
          for t in order]
    )
    ratios = [
        count_ratio(F.col(f"n_{t.lower()}"), grand_total(F.col(f"n_{t.lower()}")), 2).alias(f"ratio_{t.lower()}")
        for t in order
    ]
    return per.select("delivery_mode", *[f"n_{t.lower()}" for t in order], *ratios)


def repurchase_interval_by_tier(net: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per tier present: mean calendar days from each net line to the same
    customer's next line, pooled over the tier's customers (lines of one
    order or day give 0; a customer's last line has no gap).

    The gaps of a customer add up to (last date - first date) over
    (lines - 1) gaps, so one aggregation per customer gives the exact pooled
    mean without sorting any customer's lines.
    """
    per = net.groupBy("customer_id").agg(
        F.datediff(F.max(F.to_date("order_ts")), F.min(F.to_date("order_ts"))).alias("_days"),
        (F.count(F.lit(1)) - 1).alias("_gaps"),
    )
    return (
        _tier_rows(tiers).join(per, "customer_id", "left")
        .groupBy("tier")
        .agg(F.try_divide(F.sum("_days").cast("double"),
                          F.when(F.sum("_gaps") > 0, F.sum("_gaps")).cast("double")).alias("avg_interval_days"))
    )


def order_repurchase_interval_by_tier(net: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per tier present: mean days between a customer's consecutive net
    orders (each order once, at the date of its earliest net line), pooled,
    with the number of gaps.

    As in :func:`repurchase_interval_by_tier`, the gaps add up to last
    order date minus first order date, over (orders - 1) gaps.
    """
    orders = net.groupBy("customer_id", "order_id").agg(F.min(F.to_date("order_ts")).alias("_d"))
    per = orders.groupBy("customer_id").agg(
        F.datediff(F.max("_d"), F.min("_d")).alias("_days"),
        (F.count(F.lit(1)) - 1).alias("_gaps"),
    )
    return (
        _tier_rows(tiers).join(per, "customer_id", "left")
        .groupBy("tier")
        .agg(
            F.try_divide(F.sum("_days").cast("double"),
                         F.when(F.sum("_gaps") > 0, F.sum("_gaps")).cast("double")).alias("avg_interval_days"),
            F.coalesce(F.sum("_gaps"), F.lit(0)).cast("long").alias("n_gaps"),
        )
    )


def upsell_targets(net: DataFrame, tiers: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
                   tier_labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """Every customer below the top tier: the next tier, the score points
    missing to it, and when the next order is due: the mean interval between
    orders of the customer's tier after their last order, in whole days."""
    intervals = order_repurchase_interval_by_tier(net, tiers).select(
        "tier", round_double(F.col("avg_interval_days"), 0).cast("int").alias("_days"))
    place = F.col("tier_order")

    def at_place(values: Sequence, position: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), position)

    below_top = tiers.where(place < len(tier_labels))
    # One row per tier: at most len(tier_labels) rows to broadcast.
    return below_top.join(F.broadcast(intervals), "tier", "left").select(
        "customer_id", "tier",
        at_place(tier_labels, place + 1).alias("next_tier"),
        (at_place(thresholds, place) - F.col("total_score")).cast("int").alias("points_missing"),
        F.date_add(F.to_date("last_order_ts"), F.col("_days")).alias("due_date"),
    )


def rolling_customer_sales(net: DataFrame, days: int = 90) -> DataFrame:
    """Per customer and purchase date: sales of the day, of the last ``days``
    days up to it, and of as many days before those (0 if none).

    Lines are summed per day first, so even the largest customer has no more
    rows in a window than there are calendar days.
    """
    none = F.lit(0).cast("decimal(38,4)")
    per_day = net.groupBy("customer_id", F.to_date("order_ts").alias("order_date")).agg(
        F.sum("sales").cast("decimal(38,4)").alias("sales"))
    dates = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date"))

    def sales_between(first: int, last: int) -> Column:
        return F.coalesce(F.sum("sales").over(dates.rangeBetween(first, last)), none).cast("decimal(38,4)")

    return per_day.select(
        "customer_id", "order_date", "sales",
        sales_between(1 - days, 0).alias(f"sales_{days}d"),
        sales_between(1 - 2 * days, -days).alias(f"sales_prior_{days}d"),
    )
