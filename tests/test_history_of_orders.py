"""Reports about what was known, open or bought when, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import customers, delays, funnel, history, reconciliation, sales

LINES = (
    "row_id long, order_id long, customer_id long, order_ts string, region string, segment string, sub_category string, "
    "sales decimal(18,4), profit decimal(18,4), loaded_at string"
)


def _lines(spark, *rows):
    """Order lines from (order_id, customer_id, day, region, sales, loaded); other columns are filled in."""
    full = [(i, o, c, day, r, "Consumer", "Desks" if i % 2 else "Phones", Decimal(s), None, loaded) for i, (o, c, day, r, s, loaded) in enumerate(rows)]
    return spark.createDataFrame(full, LINES).withColumns(
        {"order_ts": F.col("order_ts").cast("timestamp_ntz"), "loaded_at": F.col("loaded_at").cast("timestamp")})


def _returns(spark, *rows):
    return spark.createDataFrame(list(rows), "order_id long, logged_at string").withColumn("logged_at", F.col("logged_at").cast("timestamp"))


def test_an_order_takes_the_tier_of_the_month_end_before(spark):
    days = ["2020-01-31", "2020-02-01", "2020-02-29", "2020-03-01", "2021-08-15"]
    lines = _lines(spark, *[(i, 7, f"{d} 10:00:00", "East", 1, d) for i, d in enumerate(days)], (9, 8, "2020-03-01", "East", 1, days[0]))
    tiers = spark.createDataFrame(
        [(dt.date(2020, 1, 31), 7, "Gold"), (dt.date(2020, 2, 29), 7, "VIP")], "as_of date, customer_id long, tier string")
    found = history.tier_when_ordered(lines, tiers, dt.date(2020, 2, 29))
    assert {r.order_id: r.tier for r in found.collect()} == {0: None, 1: "Gold", 2: "Gold", 3: "VIP", 4: "VIP", 9: None}
    assert found.columns == [*lines.columns, "tier"]


def test_returns_are_open_until_they_are_logged(spark):
    lines = _lines(
        spark, (1, 7, "2020-01-01 23:00:00", "East", 5, "2020-01-01"), (1, 7, "2020-01-02", "East", 1, "2020-01-01"),
        (2, 7, "2020-01-02", "East", 2, "2020-01-01"), (3, 7, "2020-01-06", "East", 3, "2020-01-01"),
        (4, 7, "2020-01-03", "East", 9, "2020-01-01"), (5, 7, "2020-01-03", "East", 9, "2020-01-01"))
    returns = _returns(spark, (1, "2020-01-04"), (1, "2020-01-09"), (2, "2020-01-03"), (3, "2020-01-07"), (4, "2020-01-03"), (99, "2020-01-01"))
    found = delays.open_return_windows(lines, returns)
    assert {r.day.day: (r.n_open, r.sales_open) for r in found.collect()} == {1: (1, 6), 2: (2, 8), 3: (1, 6), 4: (0, 0), 5: (0, 0), 6: (1, 3)}
    assert delays.open_return_windows(lines, returns.where("order_id = 99")).count() == 0


def test_delay_counts_of_two_deliveries_add_up(spark):
    lines = _lines(spark, *[(i, i, "2020-05-01", "East" if i % 3 else None, 1, f"2020-05-{1 + i:02}") for i in range(21)])
    returns = _returns(spark, (1, "2020-05-31"), (2, "2020-04-30"))
    whole = delays.delay_percentiles(delays.delay_counts(lines, returns))
    parts = [delays.delay_counts(lines.where(F.col("row_id") % 2 == k), returns) for k in (0, 1)]
    rows = {r.region: tuple(r)[1:] for r in whole.collect()}
    assert rows == {
        "East": ("2020-05", 14, 10, 17, 19, 2, -1, -1, -1),
        None: ("2020-05", 7, 9, 15, 15, 0, None, None, None),
    }
    assert {r.region: tuple(r)[1:] for r in delays.delay_percentiles(parts[0].union(parts[1])).collect()} == rows


def test_cube_tells_stored_nulls_from_totals(spark):
    lines = _lines(
        spark, (1, 7, "2020-01-01", None, 5, "2020-01-01"), (1, 7, "2020-01-01", None, 2, "2020-01-01"),
        (1, 7, "2020-01-01", "East", 1, "2020-01-01"), (2, 7, "2020-01-01", "East", 1, "2020-01-01"))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in sales.sales_cube(lines).collect()}
    assert found[True, True, True, None, None, None] == (2, 4, 9, None)
    assert found[False, True, True, None, None, None] == (1, 2, 7, None)
    assert found[False, True, True, "East", None, None] == (2, 2, 2, None)
    assert found[True, True, False, None, None, "Desks"] == (2, 2, 3, None)
    assert len(found) == 1 + 2 + 1 + 2 + 2 + 4 + 2 + 4


def test_cube_expands_totals_not_lines(spark):
    lines = _lines(spark, *[(i, 7, "2020-01-01", region, 1, "2020-01-01") for i in range(50) for region in ("East", None, "West")])
    cube = sales.sales_cube(lines)
    assert {tuple(r)[6:8] for r in cube.where("all_regions and all_segments and all_sub_categories").collect()} == {(50, 150)}
    # The eight groupings are spread over sums of all orders, below no grouping by order.
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [order_id" not in plan[:plan.index("Generate inline")]


def test_rolling_sales_are_counted_in_days(spark):
    first = dt.date(2020, 1, 1)
    days = [first + dt.timedelta(days=n) for n in (0, 0, 89, 90, 179, 180)]
    lines = _lines(spark, *[(i, 7, str(d), "East", 10**i, "2020-01-01") for i, d in enumerate(days)], (9, 8, "2020-03-01", "East", 1, "2020-01-01"))
    found = {(r.order_date - first).days: tuple(r)[2:] for r in customers.rolling_customer_sales(lines).where("customer_id = 7").collect()}
    assert found == {0: (11, 11, 0), 89: (100, 111, 0), 90: (1000, 1100, 11), 179: (10000, 11000, 111), 180: (100000, 110000, 1100)}


def test_deliveries_are_compared_with_repeats(spark):
    schema = "row_id long, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (2, None, 2), (3, "x", None), (4, "same", 4), (4, "same", 4), (5, "x", 5), (None, "x", 1)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, "y", 3), (3, None, 3), (4, "same", 4), (4, "same", 4), (6, "x", 5), (None, "x", 1)], schema)
    expected = {1: ("recounted", 2, 1, None), 2: ("changed", 1, 1, "a,b"), 3: ("changed", 1, 1, "a,b"), 5: ("removed", 1, 0, None), 6: ("added", 0, 1, None)}
    assert {r.row_id: tuple(r)[1:] for r in reconciliation.compare_deliveries(old, new).collect()} == expected
    turned = {"added": "removed", "removed": "added"}
    assert {r.row_id: tuple(r)[1:] for r in reconciliation.compare_deliveries(new, old).collect()} == {
        k: (turned.get(change, change), n_new, n_old, names) for k, (change, n_old, n_new, names) in expected.items()}
    assert reconciliation.compare_deliveries(old, old.repartition(3)).count() == 0


def test_funnel_steps_follow_each_other_in_time(spark):
    signup, view, click, purchase = funnel.DEFAULT_STEPS
    events = [
        (1, "01 00:00", signup), (1, "01 01:00", view), (1, "01 02:00", click), (1, "02 00:00", purchase),
        (2, "01 23:00", signup), (2, "01 23:00", view), (2, "02 23:00", view), (2, "02 23:00", click),
        (3, "01 00:00", signup), (3, "01 12:00", signup), (3, "02 06:00", view), (3, "02 12:01", click),
        (4, "05 00:00", view), (4, "05 01:00", signup), (4, None, view), (None, "05 02:00", view), (4, "05 03:00", "error"),
    ]
    table = spark.createDataFrame([(u, t and f"2024-01-{t}:00", e) for u, t, e in events] * 2, "user_id long, ts string, event_type string")
    table = table.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    assert [tuple(r) for r in funnel.event_funnel(table).collect()] == [(1, signup, 4), (2, view, 3), (3, click, 1), (4, purchase, 1)]
    assert [r.n_users for r in funnel.event_funnel(table.limit(0)).collect()] == [0, 0, 0, 0]
