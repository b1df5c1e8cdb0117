"""Sales overview: totals, segment and region summaries, monthly tables,
top and bottom product groups, manager workload.

All reports start from net order lines (returned orders dropped). Each is
one aggregation with map-side combine; shares are taken over the already
aggregated report rows, whose number is bounded by the grouping domain
(segments, regions, months, product groups).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import count_ratio, grand_total, round_decimal, safe_ratio

# Calendar years of the month-by-year tables.
DEFAULT_YEARS = (2017, 2018, 2019, 2020)



def _money_sums(with_amount: bool = False) -> list:
    cols = [F.count(F.lit(1)).alias("n_lines")]
    if with_amount:
        cols.append(round_decimal(F.sum(F.col("sales") * F.col("discount")), 0).alias("discount_amount"))
    cols += [
        round_decimal(F.sum("sales"), 0).alias("sales"),
        F.sum("quantity").cast("long").alias("quantity"),
        round_decimal(F.sum("discount"), 2).alias("discount"),
        round_decimal(F.sum("profit"), 0).alias("profit"),
    ]
    return cols


def sales_totals(net: DataFrame) -> DataFrame:
    """One row: lines, and sums of sales [0], quantity, discount rates [2]
    (the rates themselves, not amounts) and profit [0]."""
    return net.agg(*_money_sums()).select("n_lines", "sales", "quantity", "discount", "profit")


def segment_share(net: DataFrame) -> DataFrame:
    """Per segment as stored: distinct orders and the percentage of net lines
    (from lines, not orders) [2]; sorted by segment."""
    per = net.groupBy("segment").agg(
        F.count_distinct("order_id").alias("n_orders"), F.count(F.lit(1)).alias("_lines")
    )
    return per.select(
        "segment",
        "n_orders",
        count_ratio(F.col("_lines"), grand_total(F.col("_lines")), 2, scale=100).alias("line_pct"),
    ).orderBy("segment")


def region_summary(net: DataFrame) -> DataFrame:
    """Per region as stored (case and spaces matter): lines, their percentage
    [2], and sums of sales [0], quantity, discount rates [2], profit [0];
    sorted by region."""
    per = net.groupBy("region").agg(*_money_sums())
    return per.select(
        "region",
        "n_lines",
        count_ratio(F.col("n_lines"), grand_total(F.col("n_lines")), 2, scale=100).alias("line_pct"),
        "sales", "quantity", "discount", "profit",
    ).orderBy("region")


def _month_year(net: DataFrame) -> DataFrame:
    return net.select(
        F.date_format("order_ts", "MM").alias("month"),
        F.year("order_ts").alias("year"),
        "order_id",
    )


def monthly_orders_yoy(net: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per two-digit month with a net line: distinct orders in each of
    ``years`` (0 if none) and each year's count indexed to the previous
    year (100 = same) [2], NULL on a zero divisor. Sorted by month.

    Distinct orders are counted per (month, year) first, then folded into
    columns, so there is one distinct aggregation instead of one per year.
    """
    per = _month_year(net).groupBy("month", "year").agg(F.count_distinct("order_id").alias("_n"))
    folded = per.groupBy("month").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("_n")).otherwise(0)).cast("long").alias(f"n_{y}")
          for y in years]
    )
    idx = [
        count_ratio(F.col(f"n_{cur}"), F.col(f"n_{prev}"), 2, scale=100).alias(f"idx_{cur}")
        for prev, cur in zip(years, years[1:])
    ]
    return folded.select("month", *[f"n_{y}" for y in years], *idx).orderBy("month")


def monthly_lines_by_year(net: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Month by year table of net lines (0 if none); sorted by month."""
    df = _month_year(net)
    return df.groupBy("month").agg(
        *[F.count(F.when(F.col("year") == y, F.lit(1))).alias(f"n_{y}") for y in years]
    ).orderBy("month")


def _subcategory_table(net: DataFrame) -> DataFrame:
    per = net.groupBy("category", "sub_category").agg(*_money_sums(with_amount=True))
    return per.select(
        "category", "sub_category", "n_lines",
        count_ratio(F.col("n_lines"), grand_total(F.col("n_lines")), 2, scale=100).alias("line_pct"),
        "discount_amount", "quantity", "discount", "profit",
    )


def top_subcategories(net: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product groups with most net lines; shares over all groups;
    ties broken by category, then sub-category."""
    return _subcategory_table(net).orderBy(
        F.col("n_lines").desc(), "category", "sub_category"
    ).limit(k)


def bottom_subcategories(net: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product groups with fewest net lines; shares over all groups;
    ties broken by category, then sub-category."""
    return _subcategory_table(net).orderBy(
        F.col("n_lines").asc(), "category", "sub_category"
    ).limit(k)


def monthly_average_sales(net: DataFrame) -> DataFrame:
    """Per 'yy-MM' month: mean line sales and mean profit (nulls skipped),
    unrounded; sorted by mean sales descending.

    Means are exact decimal sums divided by counts in double.
    """
    per = net.groupBy(F.date_format("order_ts", "yy-MM").alias("month")).agg(
        F.sum("sales").alias("_s"), F.count("sales").alias("_ns"),
        F.sum("profit").alias("_p"), F.count("profit").alias("_np"),
    )
    return per.select(
        "month",
        safe_ratio(F.col("_s"), F.col("_ns")).alias("avg_sales"),
        safe_ratio(F.col("_p"), F.col("_np")).alias("avg_profit"),
    ).orderBy(F.col("avg_sales").desc())


def orders_per_region(net: DataFrame) -> DataFrame:
    """Per region as stored: distinct net orders."""
    return net.groupBy("region").agg(F.count_distinct("order_id").alias("n_orders"))


def reps_per_area(managers: DataFrame) -> DataFrame:
    """Per area: distinct non-null representative names (0 for vacant only)."""
    return managers.groupBy("area").agg(F.count_distinct("sales_rep").alias("n_reps"))


def area_workload(managers: DataFrame, net: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Per managed area: branches, net orders and customers, and both per
    branch [0]; sorted by orders, then customers per branch, descending.

    Both sides are aggregated to one row per area before the join, so the
    roster never fans out over the order lines (a plain line-to-manager
    join would repeat each line once per representative). Areas without
    orders appear only with ``keep_empty=True`` (with zero counts).
    """
    staff = managers.where(F.col("area").isNotNull()).groupBy("area").agg(
        F.count_distinct("branch").alias("n_branches")
    )
    work = net.where(F.col("region").isNotNull()).groupBy(F.col("region").alias("area")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    joined = staff.join(work, "area", "left" if keep_empty else "inner").fillna(
        0, subset=["n_orders", "n_customers"]
    )
    return joined.select(
        "area", "n_branches", "n_orders",
        count_ratio(F.col("n_orders"), F.col("n_branches"), 0).alias("orders_per_branch"),
        "n_customers",
        count_ratio(F.col("n_customers"), F.col("n_branches"), 0).alias("customers_per_branch"),
    ).orderBy(F.col("orders_per_branch").desc(), F.col("customers_per_branch").desc())


def returns_by_reason(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per return reason and sub-category: returned orders, their lines and sales.

    Reasons are compared in lower case and without trailing spaces; a null
    reason is one of its own. An order logged under several reasons counts
    in full under each.
    """
    reasons = returns.select("order_id", F.rtrim(F.lower("return_reason")).alias("reason")).distinct()
    per_order = lines.groupBy("order_id", "category", "sub_category").agg(F.count("*").alias("n_lines"), F.sum("sales").alias("sales"))
    return (
        per_order.join(reasons, "order_id").groupBy("reason", "category", "sub_category")
        .agg(F.count("*").alias("n_orders"), F.sum("n_lines").alias("n_lines"), F.sum("sales").cast("decimal(38,4)").alias("sales"))
    )


CUBE_COLUMNS = ("region", "segment", "sub_category")


def sales_cube(net: DataFrame) -> DataFrame:
    """Net orders, lines, sales and profit by region, segment and sub-category
    with every subtotal and the grand total.

    ``all_regions``, ``all_segments`` and ``all_sub_categories`` tell which
    columns a row totals; a null elsewhere is a stored null.

    Orders are distinct per row, so subtotals cannot be added up from finer
    rows. Instead each order's parts, one per combination of the three columns,
    are marked with the groupings in which they are the first of their order.
    These marks add up, so lines are summed once, to the finest groups, and all
    subtotals come from those. ``net`` should be partitioned by ``order_id``:
    then only group totals are shuffled.
    """
    totals = [F.sum("n_lines").alias("n_lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit")]
    parts = net.groupBy("order_id", *CUBE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    flags = ["all_regions", "all_segments", "all_sub_categories"]
    groupings = range(2 ** len(flags))

    def is_first(part: Column, place: Column, number: int) -> Column:
        kept = [c for i, c in enumerate(CUBE_COLUMNS) if not number >> i & 1]
        same = lambda other: reduce(and_, [other[c].eqNullSafe(part[c]) for c in kept], F.lit(True))
        return (~F.exists(F.slice("_parts", F.lit(1), place), same)).cast("long").alias(f"_orders{number}")

    orders = parts.groupBy("order_id").agg(F.collect_list(F.struct(*CUBE_COLUMNS, "n_lines", "sales", "profit")).alias("_parts"))
    marked = orders.select(F.inline(F.transform("_parts", lambda part, place: F.struct(
        *[part[c].alias(c) for c in (*CUBE_COLUMNS, "n_lines", "sales", "profit")],
        *[is_first(part, place, number) for number in groupings]))))
    finest = marked.groupBy(*CUBE_COLUMNS).agg(*totals, *[F.sum(f"_orders{number}").alias(f"_orders{number}") for number in groupings])
    spread = finest.select("*", F.inline(F.array(*[
        F.struct(*[F.lit(bool(number >> i & 1)).alias(flag) for i, flag in enumerate(flags)], F.col(f"_orders{number}").alias("n_orders"))
        for number in groupings
    ]))).withColumns({c: F.when(~F.col(flag), F.col(c)) for c, flag in zip(CUBE_COLUMNS, flags)})
    cube = spread.groupBy(*flags, *CUBE_COLUMNS).agg(F.sum("n_orders").alias("n_orders"), *totals)
    return cube.withColumns({c: F.col(c).cast("decimal(38,4)") for c in ("sales", "profit")})
