"""Compare a Spark report with its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from ledgerlens.plans import report_sql, reports

# Report name -> reference SQL constant of the same report.
ORACLES = {
    name.removesuffix("_SQL").lower(): getattr(report_sql, name)
    for name in dir(report_sql)
    if name.endswith("_SQL")
}
ORACLES.pop("net_order_lines", None)
ORACLES.pop("returned_orders", None)
ORACLES.pop("rfm_effect_views", None)

TABLES = ("order_lines", "order_returns", "managers", "events")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows, ordered: bool = False) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems


# Columns that sorted reports are in order of; True for descending.
SORTED = {
    "segment_share": {"segment": False}, "region_summary": {"region": False}, "monthly_orders_yoy": {"month": False},
    "monthly_lines_by_year": {"month": False}, "top_subcategories": {"n_lines": True}, "bottom_subcategories": {"n_lines": False},
    "monthly_average_sales": {"avg_sales": True}, "area_workload": {"orders_per_branch": True, "customers_per_branch": True},
    "discount_bands": {"unit_profit": True}, "discount_bands_focus": {"unit_profit": True}, "quantity_stats": {"avg_quantity": True},
    "discount_level_summary": {"discount": True}, "subcategory_buyer_profile": {"buyer_ratio": True, "avg_sales": True},
    "cohort_retention": {"cohort_month": False}, "first_purchase_hour_weekday": {"hour": False},
    "frequency_rank_groups": {"f_group": False}, "recency_contribution": {"r_score": False}, "grade_distribution": {"grade": False},
}


def out_of_order(df, rows: list, keys: dict[str, bool]) -> list[str]:
    """Neighbouring rows that are not in the order of ``keys``; nulls may be anywhere."""
    problems = []
    for a, b in zip(rows, rows[1:]):
        for column, descending in keys.items():
            x, y = (r[df.columns.index(column)] for r in (a, b))
            if x is None or y is None or (x > y if descending else x < y):
                break
            if x != y:
                problems.append(f"not sorted by {column}: {a} before {b}")
                break
    return problems


def check(spark, data_dir: str, name: str, ordered: bool = False) -> list[str]:
    df = getattr(reports, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    if name in SORTED and (problems := out_of_order(df, rows, SORTED[name])):
        return problems
    cols, drows = duckdb_rows(data_dir, ORACLES[name])
    return compare(df.columns, rows, cols, drows, ordered)
