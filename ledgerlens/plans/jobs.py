"""Batch jobs that write tables, each runnable as ``job(spark, data_dir)``.

Every job reads the raw tables of ``data_dir`` (or tables an earlier job
wrote), writes its tables below a job folder (by default a stable folder
below the session's ``spark.checkpoint.dir``), and returns its headline
table read back from storage. Written tables cut the lineage between
jobs, so a lost executor recomputes from the last written table, not from
the raw input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import customers, feed_checks, history, products, rfm, sales, stats
from ledgerlens.operators.net import exclude_returns
from ledgerlens.plans.reports import points_as_of
from ledgerlens.plans.tables import default_job_dir, read_table, try_read, write_table
from ledgerlens.session import apply_runtime_defaults, materialize, new_run_dir
from ledgerlens.sources import ingest
from ledgerlens.sources.tables import read_managers, read_order_lines, read_order_returns


# What the sales and tier reports read of an order line.
REPORT_COLUMNS = (
    "order_id", "order_ts", "customer_id", "segment", "region", "category", "sub_category",
    "sales", "quantity", "discount", "profit", "delivery_mode",
)


def _dir(spark: SparkSession, data_dir: str, job_dir: str | None, name: str) -> str:
    apply_runtime_defaults(spark)
    return job_dir or f"{default_job_dir(spark, data_dir)}/{name}"


def _publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(spark, path)


def order_lines_ingest(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Validate delivered order lines: quarantine invalid rows with a reason,
    write one clean row per row_id. Returns the clean table."""
    out = _dir(spark, data_dir, job_dir, "order_lines_ingest")
    clean, bad = ingest.clean_order_lines(read_order_lines(spark, data_dir))
    write_table(bad, f"{out}/order_lines_quarantine")
    return _publish(spark, clean, f"{out}/order_lines_clean")


def returned_orders_ingest(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """One row per returned order with its first log time and log count."""
    out = _dir(spark, data_dir, job_dir, "returned_orders_ingest")
    return _publish(spark, ingest.returned_orders(read_order_returns(spark, data_dir)),
                    f"{out}/returned_orders")


def managers_ingest(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Quarantine roster rows without area or branch; one row per distinct
    assignment. Returns the roster table."""
    out = _dir(spark, data_dir, job_dir, "managers_ingest")
    clean, bad = ingest.clean_managers(read_managers(spark, data_dir))
    write_table(bad, f"{out}/managers_quarantine")
    return _publish(spark, clean, f"{out}/managers")


def feed_quality_report(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Check a delivery for gaps, repeats and contradictions. Writes the rows
    behind each finding, with the check's name; returns the rows found per check."""
    out = _dir(spark, data_dir, job_dir, "feed_quality_report")
    lines, returns = read_order_lines(spark, data_dir), read_order_returns(spark, data_dir)
    in_lines = _publish(spark, feed_checks.line_findings(lines, read_managers(spark, data_dir)), f"{out}/order_line_findings")
    in_returns = _publish(spark, feed_checks.return_findings(returns, lines), f"{out}/order_return_findings")
    counts = feed_checks.finding_counts(in_lines, lines, "order_lines").unionByName(
        feed_checks.finding_counts(in_returns, returns, "order_returns"))
    return _publish(spark, counts, f"{out}/feed_quality")


def _returned_ids(spark: SparkSession, data_dir: str, out: str, reuse: bool) -> DataFrame:
    """Returned order ids: the returned-order table an earlier job of the same
    run wrote (``reuse``), the raw returns log otherwise."""
    table = try_read(spark, f"{out}/returned_orders") if reuse else None
    return table.select("order_id") if table is not None else read_order_returns(spark, data_dir)


def net_order_lines(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Write the order lines of orders never returned (all 16 columns, every
    row, repeated rows kept). Returns the written table."""
    out = _dir(spark, data_dir, job_dir, "net_order_lines")
    net = exclude_returns(read_order_lines(spark, data_dir), _returned_ids(spark, data_dir, out, reuse))
    return _publish(spark, net, f"{out}/net_order_lines")


def _net(spark: SparkSession, data_dir: str, out: str, reuse: bool) -> DataFrame:
    table = try_read(spark, f"{out}/net_order_lines") if reuse else None
    if table is not None:
        return table
    return exclude_returns(read_order_lines(spark, data_dir), read_order_returns(spark, data_dir))


def _written_net(spark: SparkSession, data_dir: str, out: str, reuse: bool) -> DataFrame:
    """Net lines as a written table: the one an earlier job of the run wrote
    (``reuse``), else written here once. Jobs that derive many reports from
    net lines scan this table (column-pruned) instead of repeating the
    anti join against the returns, a full shuffle of the lines at scale."""
    table = try_read(spark, f"{out}/net_order_lines") if reuse else None
    if table is not None:
        return table
    net = exclude_returns(read_order_lines(spark, data_dir), _returned_ids(spark, data_dir, out, reuse))
    return _publish(spark, net.select(*REPORT_COLUMNS), f"{out}/report_lines")


def _scored(spark: SparkSession, net: DataFrame) -> DataFrame:
    """Scores from net lines; the metrics are written once because the three
    rank computations each read them."""
    return rfm.rfm_scores(materialize(spark, rfm.rfm_metrics(net)))


def rfm_score_snapshot(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Score every customer (RFM values, rounded ranks, 1-4 scores) and
    replace the customer score table whole. Returns the score table."""
    out = _dir(spark, data_dir, job_dir, "rfm_score_snapshot")
    scores = _scored(spark, _net(spark, data_dir, out, reuse))
    return _publish(spark, scores, f"{out}/rfm_scores")


def _scores(spark: SparkSession, data_dir: str, out: str, reuse: bool) -> DataFrame:
    table = try_read(spark, f"{out}/rfm_scores") if reuse else None
    return table if table is not None else _scored(spark, _net(spark, data_dir, out, reuse))


def customer_tiers(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Write the per-customer tier table (scores, total, grade, tier)."""
    out = _dir(spark, data_dir, job_dir, "customer_tiers")
    return _publish(spark, rfm.customer_tiers(_scores(spark, data_dir, out, reuse)), f"{out}/customer_tiers")


def customer_tier_history(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False, first: dt.date = dt.date(2017, 1, 31),
        last: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Write each customer's tier at every month-end from ``first`` to
    ``last`` as dated spans. Returns the written table."""
    out = _dir(spark, data_dir, job_dir, "customer_tier_history")
    scores = points_as_of(spark, data_dir, *history.month_ends(first, last))
    return _publish(spark, history.tier_spans(scores), f"{out}/customer_tier_history")


def tier_at_purchase(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False, first: dt.date = dt.date(2017, 1, 31),
        last: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Write every net order line with the tier its customer held when
    ordering: that of the latest month-end from ``first`` to ``last`` before
    the order's date. Returns the written table."""
    out = _dir(spark, data_dir, job_dir, "tier_at_purchase")
    tiers = history.with_tier(points_as_of(spark, data_dir, *history.month_ends(first, last)))
    net = _net(spark, data_dir, out, reuse).select("row_id", "order_id", "customer_id", "order_ts", "sales")
    return _publish(spark, history.tier_when_ordered(net, tiers, last), f"{out}/tier_at_purchase")


def _tiers(spark: SparkSession, data_dir: str, out: str, reuse: bool) -> DataFrame:
    table = try_read(spark, f"{out}/customer_tiers") if reuse else None
    return table if table is not None else rfm.customer_tiers(_scores(spark, data_dir, out, reuse))


def customer_grade_report(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Headline job: grade every customer, write the per-customer grade table
    and the customers-per-grade report. Returns the report."""
    out = _dir(spark, data_dir, job_dir, "customer_grade_report")
    grades = _publish(spark, _tiers(spark, data_dir, out, reuse).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        "total_score", "grade"), f"{out}/customer_grades")
    return _publish(spark, rfm.grade_distribution(grades), f"{out}/grade_distribution")


def sales_eda_report(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Sales overview job: write totals, segment shares, monthly orders by
    year, top and bottom product groups and the region summary. Returns the
    region summary."""
    out = _dir(spark, data_dir, job_dir, "sales_eda_report")
    net = _written_net(spark, data_dir, out, reuse)
    write_table(sales.sales_totals(net), f"{out}/eda/sales_totals")
    write_table(sales.segment_share(net), f"{out}/eda/segment_share")
    write_table(sales.monthly_orders_yoy(net), f"{out}/eda/monthly_orders_yoy")
    write_table(sales.top_subcategories(net), f"{out}/eda/top_subcategories")
    write_table(sales.bottom_subcategories(net), f"{out}/eda/bottom_subcategories")
    return _publish(spark, sales.region_summary(net), f"{out}/eda/region_summary").orderBy("region")


def tier_action_report(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Tier analysis job: write the tier table and the reports by tier
    (delivery mode, repurchase intervals, discount sensitivity), plus
    sub-category, cohort and first-purchase reports. Returns discount
    sensitivity per tier."""
    out = _dir(spark, data_dir, job_dir, "tier_action_report")
    net = _written_net(spark, data_dir, out, reuse)
    tiers = try_read(spark, f"{out}/customer_tiers") if reuse else None
    if tiers is None:
        tiers = _publish(spark, rfm.customer_tiers(_scored(spark, net)), f"{out}/customer_tiers")
    lines = read_order_lines(spark, data_dir)
    reports = {
        "delivery_mode_by_tier": customers.delivery_mode_by_tier(net, tiers),
        "repurchase_interval_by_tier": customers.repurchase_interval_by_tier(net, tiers),
        "order_repurchase_interval_by_tier": customers.order_repurchase_interval_by_tier(net, tiers),
        "discount_sensitivity_by_subcategory": customers.discount_sensitivity_by_subcategory(net, tiers),
        "discount_sensitivity_by_segment": customers.discount_sensitivity_by_segment(net, tiers),
        "discount_level_summary": products.discount_level_summary(net),
        "subcategory_unit_economics": products.subcategory_unit_economics(net),
        "subcategory_buyer_profile": products.subcategory_buyer_profile(net),
        "cohort_retention": customers.cohort_retention(lines, net),
        "first_purchase_hour_weekday": customers.first_purchase_hour_weekday(net),
        "first_vs_repeat_orders": products.first_vs_repeat_orders(net),
    }
    for name, df in reports.items():
        write_table(df, f"{out}/tiers/{name}")
    result = customers.discount_sensitivity_by_tier(net, tiers)
    return _publish(spark, result, f"{out}/tiers/discount_sensitivity_by_tier").orderBy("tier_order")


def tier_significance_test(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Tukey-Kramer comparison of total score between tiers at 5%; writes and
    returns the pair table."""
    out = _dir(spark, data_dir, job_dir, "tier_significance_test")
    table = stats.tukey_hsd(_tiers(spark, data_dir, out, reuse), "total_score", "tier", 0.05)
    return _publish(spark, table, f"{out}/tier_significance_test")


def _publish_named(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the catalog table ``name``, whose files live at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def rfm_effect_views(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Publish the score table and the three effect totals as the catalog
    tables ``rfm_scores`` and ``rfm_effect_totals``, which later sessions on
    the same catalog read by name; re-publishing replaces both. Returns the
    effect totals."""
    out = _dir(spark, data_dir, job_dir, "rfm_effect_views")
    scores = _publish_named(_scored(spark, _net(spark, data_dir, out, reuse)),
                            "rfm_scores", new_run_dir(spark, "published/rfm_scores"))
    return _publish_named(rfm.rfm_effect_totals(scores),
                          "rfm_effect_totals", new_run_dir(spark, "published/rfm_effect_totals"))


# Jobs of the nightly refresh, in dependency order: no job reads a table
# before the job that writes it has run.
REFRESH_ORDER = (
    ("order_lines_ingest", order_lines_ingest),
    ("returned_orders_ingest", returned_orders_ingest),
    ("managers_ingest", managers_ingest),
    ("net_order_lines", net_order_lines),
    ("rfm_score_snapshot", rfm_score_snapshot),
    ("customer_tiers", customer_tiers),
    ("customer_grade_report", customer_grade_report),
    ("sales_eda_report", sales_eda_report),
    ("tier_action_report", tier_action_report),
    ("tier_significance_test", tier_significance_test),
)


def _open_run(spark: SparkSession, progress: str) -> int:
    """Number of the refresh to work on: the last one if unfinished, else a new one."""
    recorded = try_read(spark, progress)
    last = None if recorded is None else recorded.groupBy("run").agg(F.collect_set("job").alias("jobs")).orderBy(F.desc("run")).first()
    if last is None:
        return 0
    return last["run"] + int({name for name, _ in REFRESH_ORDER} <= set(last["jobs"]))


def nightly_refresh(spark: SparkSession, data_dir: str, job_dir: str | None = None,
        reuse: bool = False) -> DataFrame:
    """Run every batch job in dependency order and return (job, n_rows).

    After each job its row count is recorded under ``_refresh/run=N``. A run
    that was stopped is resumed: recorded jobs are skipped and the unfinished
    one runs again from scratch (its writes overwrite). Once all jobs of a run
    are recorded, the next call starts a new run over the current input.
    """
    out = _dir(spark, data_dir, job_dir, "nightly_refresh")
    progress = f"{out}/_refresh/run={_open_run(spark, f'{out}/_refresh')}"
    for name, job in REFRESH_ORDER:
        marker = try_read(spark, f"{progress}/job={name}")
        if marker is not None and marker.count() > 0:
            continue
        n_rows = job(spark, data_dir, out, True).count()
        record = spark.createDataFrame([(n_rows,)], "n_rows bigint")
        write_table(record, f"{progress}/job={name}")
    done = read_table(spark, progress).select(F.col("job").cast("string"), F.col("n_rows").cast("long"))
    return done.where(F.col("job").isin([n for n, _ in REFRESH_ORDER]))
