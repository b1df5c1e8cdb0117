"""Is a delivery of the three tables fit to build reports on?

Each finding is kept with the row behind it, so that whoever mends the feed
sees what to mend. Repeated rows count each time, as they were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Keys of a lookup that every task may hold.
_FEW = 100_000

_NULLABLE = ("segment", "region", "discount", "profit", "delivery_mode")

#: Every check, by the table whose rows it looks at.
CHECKS = {
    "order_lines": (*(f"null_{c}" for c in _NULLABLE), "repeated_line", "region_variant", "unknown_region",
                    "unsteady_customer", "unsteady_product"),
    "order_returns": ("repeated_return", "unmatched_return"),
}


def _beyond_first(rows: DataFrame, key: str) -> DataFrame:
    """All but one of the rows of every value of ``key``.

    Only rows of repeated values are sorted."""
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    order = Window.partitionBy(key).orderBy(*[c for c in rows.columns if c != key])
    return rows.join(repeated, key, "left_semi").withColumn("_copy", F.row_number().over(order)).where("_copy > 1").select(*rows.columns)


def _unsteady(lines: DataFrame, key: str, *columns: str) -> DataFrame:
    """Values of ``key`` whose rows differ in ``columns``, rows with nulls apart."""
    kinds = lines.dropna(subset=list(columns)).select(key, *columns).distinct()
    return kinds.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key, F.lit(True).alias(f"_unsteady_{key}"))


def _lookup(keys: DataFrame) -> DataFrame:
    """``keys`` written once, to be joined to all lines.

    A few are sent to every task, so that lines stay where they are: a region or a
    customer can hold a large part of them. A join with more keys can split such a
    part over tasks, as nothing is aggregated after the writing.
    """
    written = materialize(keys.sparkSession, keys)
    return F.broadcast(written) if written.limit(_FEW + 1).count() <= _FEW else written


def line_findings(lines: DataFrame, managers: DataFrame) -> DataFrame:
    """``check_name`` and the order line behind each finding.

    A region is known if it is a manager's area; one that is known only
    without regard to case and trailing spaces is a variant.
    """
    areas = managers.where(F.col("area").isNotNull())
    exact = areas.select(F.col("area").alias("region"), F.lit(True).alias("_exact")).distinct()
    loose = areas.select(F.lower(F.rtrim("area")).alias("_plain"), F.lit(True).alias("_loose")).distinct()
    marked = (
        lines.join(_lookup(_unsteady(lines, "customer_id", "segment")), "customer_id", "left")
        .join(_lookup(_unsteady(lines, "product_id", "category", "sub_category", "product_name")), "product_id", "left")
        .join(_lookup(exact), "region", "left")
        .withColumn("_plain", F.lower(F.rtrim("region"))).join(_lookup(loose), "_plain", "left")
    )
    strange = F.col("region").isNotNull() & F.col("_exact").isNull()
    found = {f"null_{c}": F.col(c).isNull() for c in _NULLABLE} | {
        "region_variant": strange & F.col("_loose").isNotNull(),
        "unknown_region": strange & F.col("_loose").isNull(),
        "unsteady_customer": F.col("_unsteady_customer_id").isNotNull(),
        "unsteady_product": F.col("_unsteady_product_id").isNotNull(),
    }
    names = F.array_compact(F.array(*[F.when(is_so, F.lit(name)) for name, is_so in found.items()]))
    repeats = _beyond_first(lines, "row_id").select(F.lit("repeated_line").alias("check_name"), *lines.columns)
    return marked.select(F.explode(names).alias("check_name"), *lines.columns).unionByName(repeats)


def return_findings(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """``check_name`` and the log entry behind each finding."""
    unmatched = returns.join(lines.select("order_id"), "order_id", "left_anti")
    return _beyond_first(returns, "order_id").select(F.lit("repeated_return").alias("check_name"), *returns.columns).unionByName(
        unmatched.select(F.lit("unmatched_return").alias("check_name"), *returns.columns))


def finding_counts(findings: DataFrame, checked: DataFrame, table: str) -> DataFrame:
    """Rows found by every check of ``table``, 0 included, next to all rows ``checked``."""
    spark = findings.sparkSession
    checks = spark.createDataFrame([(table, name) for name in CHECKS[table]], "table_name string, check_name string")
    counts = findings.groupBy("check_name").agg(F.count(F.lit(1)).alias("_n"))
    return checks.join(counts, "check_name", "left").select(
        "table_name", "check_name", F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"), F.lit(checked.count()).cast("long").alias("n_checked"))
