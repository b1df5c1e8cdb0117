"""One runnable report per function, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``order_lines.parquet``,
``order_returns.parquet`` and ``managers.parquet``. Every function reads
the whole tables, drops returned orders where the report calls for it, and
returns a DataFrame; nothing is collected. Reports built on customer scores
write the customer metrics to the shared folder when called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx, clusters, customer_value, customers, delays, forecast, funnel, history, products, recommendations, rfm, sales, sales_forecast as monthly_forecast, stats
from ledgerlens.operators.net import exclude_returns
from ledgerlens.session import apply_runtime_defaults, materialize
from ledgerlens.sources import read_events, read_managers, read_order_lines, read_order_returns


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_runtime_defaults(spark)
    return read_order_lines(spark, data_dir)


def load_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of ``data_dir`` whose order was never returned."""
    lines = load_lines(spark, data_dir)
    return exclude_returns(lines, read_order_returns(spark, data_dir))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer metrics, written once: ranking reads them twice, for the
    ranks and to look them up, and re-deriving them would rescan the lines."""
    return materialize(spark, rfm.rfm_metrics(load_net(spark, data_dir)))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer scores."""
    return rfm.rfm_scores(load_metrics(spark, data_dir))


def load_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_tiers(load_scores(spark, data_dir))


# Sales overview


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of net lines: count and sums."""
    return sales.sales_totals(load_net(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct net orders and share of net lines per segment."""
    return sales.segment_share(load_net(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net lines, share and sums per delivery region."""
    return sales.region_summary(load_net(spark, data_dir))


def monthly_orders_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct net orders per month for 2017 to 2020 with year-on-year indexes."""
    return sales.monthly_orders_yoy(load_net(spark, data_dir))


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product groups with most net lines."""
    return sales.top_subcategories(load_net(spark, data_dir), 10)


def bottom_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product groups with fewest net lines."""
    return sales.bottom_subcategories(load_net(spark, data_dir), 10)


def monthly_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line sales and profit per 'yy-MM' month."""
    return sales.monthly_average_sales(load_net(spark, data_dir))


def orders_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct net orders per region."""
    return sales.orders_per_region(load_net(spark, data_dir))


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned orders, lines and sales per return reason and sub-category."""
    return sales.returns_by_reason(read_order_lines(spark, data_dir), read_order_returns(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net orders, lines, sales and profit with every subtotal."""
    lines = load_lines(spark, data_dir).select("order_id", *sales.CUBE_COLUMNS, "sales", "profit")
    return sales.sales_cube(exclude_returns(lines.repartition("order_id"), read_order_returns(spark, data_dir)))


def monthly_lines_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net lines per month and year, 2017 to 2020."""
    return sales.monthly_lines_by_year(load_net(spark, data_dir))


def reps_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct representatives per area."""
    apply_runtime_defaults(spark)
    return sales.reps_per_area(read_managers(spark, data_dir))


def area_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches, orders and customers per managed area."""
    return sales.area_workload(read_managers(spark, data_dir), load_net(spark, data_dir))


# RFM model


def latest_order_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order time over all lines, returned orders included."""
    return rfm.latest_order_ts(load_lines(spark, data_dir))


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: last net order time, distinct orders and sales."""
    return rfm.rfm_base(load_net(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: recency to 2020-12-31, frequency and monetary value."""
    return rfm.rfm_metrics(load_net(spark, data_dir))


def rfm_percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: RFM values and rounded percent ranks."""
    return rfm.rfm_percent_ranks(load_metrics(spark, data_dir))


def frequency_cume_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: frequency and fraction of customers at or below it."""
    return rfm.frequency_cume_dist(load_metrics(spark, data_dir))


def frequency_value_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers bucketed by raw order count with cuts 0.25, 0.5, 0.75."""
    return rfm.frequency_value_groups(rfm.rfm_metrics(load_net(spark, data_dir)))


def frequency_rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers bucketed by frequency percent rank, returns included."""
    return rfm.frequency_rank_groups(load_lines(spark, data_dir))


def monetary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, quartiles and max of customer monetary values."""
    return rfm.monetary_quartiles(load_metrics(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: RFM values, rounded ranks and 1-4 scores."""
    return load_scores(spark, data_dir)


def recency_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and revenue shares per recency score."""
    return rfm.recency_contribution(load_scores(spark, data_dir))


def frequency_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and revenue shares per frequency score."""
    return rfm.frequency_contribution(load_scores(spark, data_dir))


def monetary_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and revenue shares per monetary score."""
    return rfm.monetary_contribution(load_scores(spark, data_dir))


def recency_effect_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the per-recency-score revenue effects."""
    return rfm.recency_effect_total(load_scores(spark, data_dir))


def frequency_effect_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the per-frequency-score revenue effects."""
    return rfm.frequency_effect_total(load_scores(spark, data_dir))


def monetary_effect_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the per-monetary-score revenue effects."""
    return rfm.monetary_effect_total(load_scores(spark, data_dir))


def rfm_cell_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (r, f, m) score combination."""
    return rfm.rfm_cell_distribution(load_scores(spark, data_dir))


def rfm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary weights from the effect totals."""
    return rfm.rfm_weights(load_scores(spark, data_dir))


def rfm_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: scores and the 0.32/0.35/0.33 weighted score."""
    return rfm.rfm_weighted_score(load_scores(spark, data_dir))


def rfm_grade_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct RFM value and score combinations with total and grade."""
    return rfm.rfm_grade_profiles(load_scores(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percentage per grade."""
    return rfm.grade_distribution(load_tiers(spark, data_dir))


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: scores, total score, grade, tier and tier order."""
    return load_tiers(spark, data_dir)


# Statistical tests


def tukey_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-Kramer pair statistics of total score between grades."""
    return stats.tukey_pair_stats(load_tiers(spark, data_dir), "total_score", "grade")


def tukey_hsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-Kramer HSD table of total score between grades at 5%."""
    return stats.tukey_hsd(load_tiers(spark, data_dir), "total_score", "grade", 0.05)


def tier_significance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-Kramer HSD table of total score between tiers at 5%."""
    return stats.tukey_hsd(load_tiers(spark, data_dir), "total_score", "tier", 0.05)


def anova_total_score_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of total score across tiers."""
    return stats.one_way_anova(load_tiers(spark, data_dir), "total_score", "tier")


def profit_discount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of profit margin on discount rate."""
    return stats.profit_discount_regression(load_net(spark, data_dir))


# Products and discounts


def subcategory_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group: orders, lines and mean unit values with ranks."""
    return products.subcategory_unit_economics(load_net(spark, data_dir))


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group and discount band: lines, share and unit values."""
    return products.discount_bands(load_net(spark, data_dir))


def discount_bands_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount bands of Stationery, Desks and Bookcases, shares within them."""
    return products.discount_bands_focus(load_net(spark, data_dir))


def quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group: mean, min, max and population variance of quantity."""
    return products.quantity_stats(load_net(spark, data_dir))


def discount_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact discount rate: orders, quantity and mean sales and profit."""
    return products.discount_level_summary(load_net(spark, data_dir))


def subcategory_buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group: buyers and means of their average purchases."""
    return products.subcategory_buyer_profile(load_net(spark, data_dir))


def first_vs_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group: first-order versus repeat-order line measures."""
    return products.first_vs_repeat_orders(load_net(spark, data_dir))


def discount_profit_by_band_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and discount band: lines, sales, profit and margin."""
    return products.discount_profit_by_region(load_net(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs found in one order, with their lift."""
    return products.products_bought_together(materialize(spark, products.order_products(load_net(spark, data_dir))))


# Customers and tiers


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per first-purchase month and activity month."""
    lines = load_lines(spark, data_dir)
    net = exclude_returns(lines, read_order_returns(spark, data_dir))
    return customers.cohort_retention(lines, net)


def first_purchase_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by hour and weekday of their first net purchase."""
    return customers.first_purchase_hour_weekday(load_net(spark, data_dir))


def rolling_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and purchase date: sales over the last 90 days and the 90 before."""
    return customers.rolling_customer_sales(load_net(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who get from signing up to a purchase within a day, step by step."""
    apply_runtime_defaults(spark)
    return funnel.event_funnel(read_events(spark, data_dir))


def _net_and_tiers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    net = load_net(spark, data_dir)
    return net, rfm.customer_tiers(rfm.rfm_scores(materialize(spark, rfm.rfm_metrics(net))))


def discount_sensitivity_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity per discount rate, per customer tier."""
    return customers.discount_sensitivity_by_tier(*_net_and_tiers(spark, data_dir))


def discount_sensitivity_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product group by tier table of discount sensitivity."""
    return customers.discount_sensitivity_by_subcategory(*_net_and_tiers(spark, data_dir))


def discount_sensitivity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier by segment table of discount sensitivity."""
    return customers.discount_sensitivity_by_segment(*_net_and_tiers(spark, data_dir))


def delivery_mode_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery mode: lines of each tier and share of the tier's lines."""
    return customers.delivery_mode_by_tier(*_net_and_tiers(spark, data_dir))


def repurchase_interval_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from each net line to the customer's next line, per tier."""
    return customers.repurchase_interval_by_tier(*_net_and_tiers(spark, data_dir))


def order_repurchase_interval_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between consecutive net orders, per tier."""
    return customers.order_repurchase_interval_by_tier(*_net_and_tiers(spark, data_dir))


def upsell_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers below VIP: next tier, missing points, next order due.

    The tiers are written first: filtering them would otherwise repeat the
    rank lookups behind each score."""
    net, tiers = _net_and_tiers(spark, data_dir)
    return customers.upsell_targets(net, materialize(spark, tiers))


def rfm_weighted_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per grade by the weighted score and by the plain total."""
    return rfm.weighted_grades(load_scores(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in five clusters of similar recency, frequency and value."""
    return clusters.rfm_clusters(materialize(spark, rfm_percent_ranks(spark, data_dir)))


# Past and future


def scores_as_of(spark: SparkSession, data_dir: str, *dates: dt.date) -> DataFrame:
    """Customer scores at each of ``dates``, from what was known by then."""
    lines = load_lines(spark, data_dir)
    metrics = history.metrics_as_of(lines, read_order_returns(spark, data_dir), dates)
    return rfm.rfm_scores(materialize(spark, metrics), by="as_of")


def points_as_of(spark: SparkSession, data_dir: str, *dates: dt.date) -> DataFrame:
    """The three scores alone, at each of ``dates``: what tiers are made of."""
    lines = load_lines(spark, data_dir)
    metrics = history.metrics_as_of(lines, read_order_returns(spark, data_dir), dates)
    return rfm.rfm_points(materialize(spark, metrics.drop("last_order_ts")), by="as_of")


def rfm_scores_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """RFM scores rebuilt for a past day."""
    return scores_as_of(spark, data_dir, as_of).drop("as_of")


def tier_migration(spark: SparkSession, data_dir: str, old: dt.date = dt.date(2019, 12, 31),
                   new: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Customers per pair of tiers held at two dates."""
    return history.tier_migration(points_as_of(spark, data_dir, old, new), old, new)


def monthly_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's net sales changed as lines and returns became known."""
    return history.sales_revisions(load_lines(spark, data_dir), read_order_returns(spark, data_dir))


def open_return_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders bought but not yet logged as returned, with their sales."""
    return delays.open_return_windows(load_lines(spark, data_dir), read_order_returns(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the days until lines are loaded and returns are logged."""
    counts = delays.delay_counts(load_lines(spark, data_dir), read_order_returns(spark, data_dir))
    return delays.delay_percentiles(counts)


def repurchase_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 9, 30)) -> DataFrame:
    """Probability of buying in the next three months, and what happened."""
    lines, returns = load_lines(spark, data_dir), read_order_returns(spark, data_dir)
    known = materialize(spark, forecast.order_history(lines, returns, as_of))
    return forecast.with_outcome(forecast.buying_probability(known), lines, returns, as_of)


def customer_value_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Expected sales per customer in the next twelve months, and what they spent."""
    lines, returns = load_lines(spark, data_dir), read_order_returns(spark, data_dir)
    known = materialize(spark, customer_value.purchase_history(lines, returns, as_of))
    return customer_value.with_actual_sales(customer_value.expected_sales(known, as_of), lines, returns, as_of)


def sales_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Expected sales per sub-category in each of the next twelve months, and what was sold."""
    lines, returns = load_lines(spark, data_dir), read_order_returns(spark, data_dir)
    known = materialize(spark, monthly_forecast.monthly_history(lines, returns, as_of))
    return monthly_forecast.with_actual_sales(monthly_forecast.expected_sales(known, as_of), lines, returns, as_of)


def product_recommendations(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 9, 30)) -> DataFrame:
    """Five products new to each customer, and whether they bought them in the next three months."""
    lines, returns = load_lines(spark, data_dir), read_order_returns(spark, data_dir)
    places = materialize(spark, recommendations.product_places(lines, as_of))
    return recommendations.with_purchases(recommendations.recommend(lines, returns, places, as_of), lines, returns, as_of)


# Approximate reports


def approx_monetary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of customer monetary values."""
    return approx.approx_monetary_quartiles(rfm.rfm_metrics(load_net(spark, data_dir)))


def approx_orders_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct net orders per region."""
    return approx.approx_orders_per_region(load_net(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with a net line per month."""
    return approx.approx_monthly_active_customers(load_net(spark, data_dir))
