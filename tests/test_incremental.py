"""Incremental refresh and streaming rollups on small batches built here.

The rows below are made up for the test: a few customers and orders with a
repeated line, a line arriving long after its order, a return logged after
its order's lines were counted, a return logged twice, a return of an
order that has no lines, and a customer whose every order is returned.
Every table after all batches must equal a brute-force recomputation in
plain Python, and applying a batch twice must not change it.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.plans import incremental
from ledgerlens.sources.schemas import ORDER_LINES_SCHEMA, ORDER_RETURNS_SCHEMA
from ledgerlens.streaming import jobs as streams


def _line(row_id, order_id, ts, customer, region, sales, qty, profit, loaded):
    return (row_id, order_id, dt.datetime.fromisoformat(ts), customer, "Consumer", region,
            1000001, "Furniture", "Desks", "desk, oak", Decimal(sales), qty, Decimal("0.10"),
            None if profit is None else Decimal(profit), "Standard Class",
            dt.datetime.fromisoformat(loaded))


# (batch, lines, returns): batches in arrival order.
LINES = [
    [
        _line(1, 10, "2019-01-05 10:00:00", 1, "East", "10.5000", 1, "2.0000", "2019-01-05 12:00:00"),
        _line(2, 10, "2019-01-05 10:00:00", 1, "East", "5.2500", 2, None, "2019-01-05 12:00:00"),
        _line(2, 10, "2019-01-05 10:00:00", 1, "East", "5.2500", 2, None, "2019-01-05 12:00:00"),
        _line(3, 11, "2019-01-06 09:00:00", 2, "West", "99.9900", 3, "-4.0000", "2019-01-06 12:00:00"),
        _line(4, 12, "2019-02-01 08:00:00", 3, None, "1.0000", 0, "0.0000", "2019-02-01 12:00:00"),
    ],
    [
        _line(5, 13, "2019-06-01 08:00:00", 2, "West", "20.0000", 1, "1.0000", "2019-06-01 12:00:00"),
        # Arrives long after its order was placed.
        _line(6, 11, "2019-01-06 09:00:00", 2, "West", "7.0000", 1, "1.5000", "2019-09-30 12:00:00"),
    ],
    [
        _line(7, 14, "2020-03-03 03:03:03", 1, "East", "3.3300", 1, "0.3300", "2020-03-04 12:00:00"),
    ],
]
RETURNS = [
    [],
    # Order 12 was counted in the first batch; customer 3 loses every order.
    [(12, "Yes", "damaged", dt.datetime(2019, 10, 1)), (999, "Yes", None, dt.datetime(2019, 10, 1))],
    [(13, "Yes", "Damaged ", dt.datetime(2020, 4, 1)), (13, "Yes", None, dt.datetime(2020, 4, 2))],
]


def _batches(spark):
    return [
        (i, spark.createDataFrame(lines, ORDER_LINES_SCHEMA),
         spark.createDataFrame(returns, ORDER_RETURNS_SCHEMA))
        for i, (lines, returns) in enumerate(zip(LINES, RETURNS))
    ]


def _net_lines():
    returned = {r[0] for batch in RETURNS for r in batch}
    return [ln for batch in LINES for ln in batch if ln[1] not in returned]


def _expected_customers():
    rows = defaultdict(lambda: [None, set(), Decimal(0), 0])
    for ln in _net_lines():
        acc = rows[ln[3]]
        acc[0] = ln[2] if acc[0] is None else max(acc[0], ln[2])
        acc[1].add(ln[1])
        acc[2] += ln[10]
        acc[3] += 1
    return {c: (a[0], len(a[1]), a[2], a[3]) for c, a in rows.items()}


def _expected_daily():
    rows = defaultdict(lambda: [set(), 0, Decimal(0), None])
    for ln in _net_lines():
        acc = rows[ln[2].date()]
        acc[0].add(ln[1])
        acc[1] += 1
        acc[2] += ln[10]
        if ln[13] is not None:
            acc[3] = ln[13] if acc[3] is None else acc[3] + ln[13]
    return {d: (len(a[0]), a[1], a[2], a[3]) for d, a in rows.items()}


def _customers(df):
    return {r.customer_id: (r.last_order_ts, r.frequency, r.monetary, r.n_lines) for r in df.collect()}


def _daily(df):
    return {r.order_date: (r.n_orders, r.n_lines, r.sales, r.profit) for r in df.collect()}


def test_customer_refresh_equals_recomputation(spark, tmp_path):
    got = incremental.rfm_incremental_refresh(spark, str(tmp_path / "state"), _batches(spark))
    assert _customers(got) == _expected_customers()
    assert 3 not in _customers(got)


def test_customer_refresh_after_each_batch(spark, tmp_path):
    """After every batch the table equals a recomputation of the input so far."""
    state = str(tmp_path / "state")
    for i, batch in enumerate(_batches(spark)):
        got = _customers(incremental.rfm_incremental_refresh(spark, state, [batch]))
        returned = {r[0] for b in RETURNS[: i + 1] for r in b}
        seen = [ln for b in LINES[: i + 1] for ln in b if ln[1] not in returned]
        assert set(got) == {ln[3] for ln in seen}


def test_batch_applied_twice_counts_once(spark, tmp_path):
    state = str(tmp_path / "state")
    batches = _batches(spark)
    incremental.rfm_incremental_refresh(spark, state, batches)
    # Re-applying an already committed batch id is skipped; forcing it
    # through the batch step overwrites its own logs and gives the same table.
    incremental.apply_batch(spark, incremental.CUSTOMER_METRICS, state, batches[1][1],
                            batches[1][2], 1)
    again = incremental.rfm_incremental_refresh(spark, state, batches)
    assert _customers(again) == _expected_customers()


def test_restart_after_partial_run(spark, tmp_path):
    state = str(tmp_path / "state")
    batches = _batches(spark)
    incremental.rfm_incremental_refresh(spark, state, batches[:2])
    resumed = incremental.rfm_incremental_refresh(spark, state, batches)
    assert _customers(resumed) == _expected_customers()


def test_monthly_backfill_rewrites_returned_month(spark, tmp_path):
    got = incremental.monthly_sales_backfill(spark, str(tmp_path / "state"), _batches(spark))
    months = {(r.year, r.month): (r.n_orders, r.n_lines) for r in got.collect()}
    # February 2019 only had order 12, returned later: the month is empty.
    assert months.get((2019, 2)) is None
    assert months[(2019, 1)] == (2, 5)
    assert months.get((2019, 6)) is None
    assert months[(2020, 3)] == (1, 1)


@pytest.fixture
def landing(spark, tmp_path):
    lines_dir, returns_dir = str(tmp_path / "lines"), str(tmp_path / "returns")
    for _, lines, returns in _batches(spark):
        lines.coalesce(1).write.mode("append").parquet(lines_dir)
        returns.coalesce(1).write.mode("append").parquet(returns_dir)
    return lines_dir, returns_dir


def test_daily_stream_equals_recomputation(spark, tmp_path, landing):
    lines_dir, returns_dir = landing
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    streams.daily_net_sales_stream(spark, lines_dir, returns_dir, state, checkpoint).awaitTermination()
    got = streams.read_stream_table(spark, incremental.DAILY_NET_SALES, state)
    assert _daily(got) == _expected_daily()


def test_stream_restart_from_checkpoint(spark, tmp_path, landing):
    """A second run on the same checkpoint processes nothing twice."""
    lines_dir, returns_dir = landing
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    for _ in range(2):
        streams.customer_metrics_stream(spark, lines_dir, returns_dir, state, checkpoint).awaitTermination()
    got = streams.read_stream_table(spark, incremental.CUSTOMER_METRICS, state)
    assert _customers(got) == _expected_customers()


def test_stream_ingest_keeps_each_row_once(spark, tmp_path, landing):
    lines_dir, _ = landing
    # The same file delivered again later: its rows are copies.
    spark.createDataFrame(LINES[0], ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(lines_dir)
    clean_q, bad_q = streams.order_lines_stream_ingest(
        spark, lines_dir, str(tmp_path / "clean"), str(tmp_path / "bad"), str(tmp_path / "cp"))
    clean_q.awaitTermination()
    bad_q.awaitTermination()
    clean = spark.read.parquet(str(tmp_path / "clean"))
    ids = [r.row_id for r in clean.collect()]
    assert sorted(ids) == sorted(set(ids))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert set(ids) | {r.row_id for r in bad.collect()} == {ln[0] for b in LINES for ln in b}


@pytest.mark.parametrize("before", [True, False])
@pytest.mark.parametrize("refresh, step", [
    (incremental.rfm_incremental_refresh, "write_table"),
    (incremental.rfm_incremental_refresh, "_note_applied"),
    (incremental.monthly_sales_backfill, "overwrite_partitions"),
    (incremental.monthly_sales_backfill, "_note_applied"),
])
def test_a_stop_at_any_step_loses_nothing(spark, tmp_path, monkeypatch, refresh, step, before):
    """Stops before or after a step: readers see a whole table, old or new,
    and a restart gives the table of an uninterrupted run."""
    def table(df):
        return sorted(map(str, df.collect()))

    state = str(tmp_path / "state")
    batches = _batches(spark)[:2]
    old = table(refresh(spark, state, batches[:1]))
    whole = table(refresh(spark, str(tmp_path / "whole"), batches))
    real = getattr(incremental, step)

    def stopped(*args):
        if not before:
            real(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, step, stopped)
    with pytest.raises(RuntimeError):
        refresh(spark, state, batches)
    monkeypatch.setattr(incremental, step, real)
    seen = table(refresh(spark, state, []))
    if step == "write_table":  # the first write is to the log
        assert seen == old
    elif refresh is incremental.monthly_sales_backfill:  # partitions are replaced before the batch is noted
        assert seen == (old if before and step == "overwrite_partitions" else whole)
    else:
        assert seen == (old if before else whole)
    assert table(refresh(spark, state, batches)) == whole


def test_a_batch_leaves_other_months_alone(spark, tmp_path):
    state = tmp_path / "state"
    batches = _batches(spark)
    incremental.monthly_sales_backfill(spark, str(state), batches[:1])
    january = {f: f.stat().st_mtime_ns for f in (state / "table" / "year=2019" / "month=1").glob("*.parquet")}
    march = (2, batches[2][1], batches[0][2])
    incremental.monthly_sales_backfill(spark, str(state), [march])
    assert january and all(f.stat().st_mtime_ns == at for f, at in january.items())
    assert list((state / "table" / "year=2020" / "month=3").glob("*.parquet"))


def test_batches_may_be_numbered_in_any_order(spark, tmp_path):
    batches = [(9 - i, lines, returns) for i, lines, returns in _batches(spark)]
    assert _customers(incremental.rfm_incremental_refresh(spark, str(tmp_path / "state"), batches)) == _expected_customers()


def test_first_batch_may_hold_only_returns(spark, tmp_path):
    batches = _batches(spark)
    nothing = batches[0][1].limit(0)
    early = [(0, nothing, batches[0][2].limit(0).union(batches[-1][2]))] + [(i + 1, lines, returns) for i, lines, returns in batches]
    got = incremental.rfm_incremental_refresh(spark, str(tmp_path / "state"), early)
    assert _customers(got) == _expected_customers()


def test_bursts_join_when_a_line_comes_between(spark, tmp_path):
    """One file per batch; the second joins two spells, and holds a line that comes too late."""
    def line(row_id, order_id, ts, loaded):
        return _line(row_id, order_id, ts, 1, "East", "1.0000", 1, None, loaded)

    files = [
        [line(1, 1, "2019-01-01 00:00:00", "2019-01-01 00:00:00"), line(2, 2, "2019-01-10 00:00:00", "2019-01-10 00:00:00"),
         line(3, 3, "2019-01-17 00:00:01", "2019-01-18 00:00:00")],
        [line(4, 1, "2019-01-08 00:00:00", "2019-02-07 00:00:00"), line(5, 4, "2019-01-13 00:00:00", "2019-02-12 00:00:01")],
    ]
    lines_dir, state, checkpoint = (str(tmp_path / name) for name in ("lines", "state", "checkpoint"))
    seen = []
    for rows in files:
        spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(lines_dir)
        for _ in range(2):  # the second run finds nothing new
            streams.purchase_bursts_stream(spark, lines_dir, state, checkpoint).awaitTermination()
        table = streams.read_stream_table(spark, incremental.PURCHASE_BURSTS, state)
        seen.append(sorted((r.burst_start.day, r.burst_end.day, r.n_orders, r.n_lines) for r in table.collect()))
    assert seen == [[(1, 1, 1, 1), (10, 10, 1, 1), (17, 17, 1, 1)], [(1, 10, 2, 3), (17, 17, 1, 1)]]
    assert [r.row_id for r in spark.read.parquet(f"{state}/too_late").collect()] == [5]
