"""Raise an alert when too many of a sub-category's orders of one month come back.

Both tables are read as streams. Orders and returns are noted with the day they
arrived on, in a log per batch. A day counts once a later one has begun, so the
order of arrival within it does not matter; :func:`raise_alerts` closes the last
day when nothing more is to come. Alerts are kept per batch too. A batch that is
run again after a stop replaces its own, and repeats none of the others.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.history import utc_date
from ledgerlens.plans.tables import write_table
from ledgerlens.sources.schemas import ORDER_LINES_SCHEMA, ORDER_RETURNS_SCHEMA

DEFAULT_LIMIT = Decimal("0.08")

_PAIR = ["sub_category", "order_month"]
_ORDERS = "sub_category string, order_month string, order_id bigint, day date, batch_id int"
_RETURNS = "order_id bigint, day date, batch_id int"
_ALERTS = "sub_category string, order_month string, alert_date date, n_orders bigint, n_returned bigint"

#: Batch id of alerts that are raised by hand.
CLOSING = -1


def first_breaches(orders: DataFrame, returns: DataFrame, limit: Decimal = DEFAULT_LIMIT,
                   through: dt.date | None = None) -> DataFrame:
    """The first day on which more than ``limit`` of a pair's orders had come back.

    ``orders`` has sub_category, order_month, order_id and the ``day`` it was
    loaded; ``returns`` order_id and the ``day`` it was logged; the earliest
    rows count. Returns a row per sub-category and month ever in breach, up to
    ``through``: alert_date, and the orders and returned ones known by then.

    Orders are added up per day before days are put in order, so a pair has a
    row per day at most.
    """
    loaded = orders.groupBy(*_PAIR, "order_id").agg(F.min("day").alias("day"))
    back = returns.groupBy("order_id").agg(F.min("day").alias("back"))
    events = loaded.join(back, "order_id", "left").select(*_PAIR, F.inline(F.array(
        F.struct("day", F.lit(1).alias("ordered"), F.lit(0).alias("returned")),
        F.struct(F.when(F.col("back").isNotNull(), F.greatest("day", "back")).alias("day"), F.lit(0).alias("ordered"), F.lit(1).alias("returned")),
    ))).where("day is not null")
    if through is not None:
        events = events.where(F.col("day") <= F.lit(through))
    so_far = Window.partitionBy(*_PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = events.groupBy(*_PAIR, "day").agg(F.sum("ordered").alias("ordered"), F.sum("returned").alias("returned")).select(
        *_PAIR, F.col("day").alias("alert_date"), F.sum("ordered").over(so_far).alias("n_orders"), F.sum("returned").over(so_far).alias("n_returned"))
    breaches = days.where(F.col("n_returned") > F.lit(limit) * F.col("n_orders"))
    first = breaches.groupBy(*_PAIR).agg(F.min(F.struct("alert_date", "n_orders", "n_returned")).alias("first"))
    return first.select(*_PAIR, "first.*")


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(f"{_ALERTS}, batch_id int").parquet(f"{state_dir}/alerts").drop("batch_id")


def raise_alerts(spark: SparkSession, state_dir: str, limit: Decimal = DEFAULT_LIMIT,
                 through: dt.date | None = None, batch_id: int = CLOSING) -> None:
    """Write the alerts of all days up to ``through`` (by default the last one
    with any data) that no other batch has raised."""
    orders = spark.read.schema(_ORDERS).parquet(f"{state_dir}/orders")
    returns = spark.read.schema(_RETURNS).parquet(f"{state_dir}/returns")
    found = first_breaches(orders, returns, limit, through)
    # Makes the folder, so that the first batch can look for others' alerts.
    write_table(spark.createDataFrame([], _ALERTS), f"{state_dir}/alerts/batch_id={batch_id}")
    raised = spark.read.schema(f"{_ALERTS}, batch_id int").parquet(f"{state_dir}/alerts").where(F.col("batch_id") != batch_id)
    write_table(found.join(raised, _PAIR, "left_anti"), f"{state_dir}/alerts/batch_id={batch_id}")


def return_rate_alerts_stream(spark: SparkSession, lines_dir: str, returns_dir: str, state_dir: str, checkpoint_dir: str,
                              limit: Decimal = DEFAULT_LIMIT, files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream that raises alerts into ``state_dir``."""
    def landed(schema, folder):
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)

    lines = landed(ORDER_LINES_SCHEMA, lines_dir).select(
        "sub_category", F.date_format("order_ts", "yyyy-MM").alias("order_month"), "order_id", utc_date(F.col("loaded_at")).alias("day"), F.lit(True).alias("ordered"))
    returns = landed(ORDER_RETURNS_SCHEMA, returns_dir).select("order_id", utc_date(F.col("logged_at")).alias("day"), F.lit(False).alias("ordered"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        write_table(batch.where("ordered").groupBy(*_PAIR, "order_id").agg(F.min("day").alias("day")), f"{state_dir}/orders/batch_id={batch_id}")
        write_table(batch.where("not ordered").groupBy("order_id").agg(F.min("day").alias("day")), f"{state_dir}/returns/batch_id={batch_id}")
        latest = batch.agg(F.max("day")).first()[0]
        batch.unpersist()
        if latest is not None:
            raise_alerts(session, state_dir, limit, latest - dt.timedelta(days=1), batch_id)

    writer = lines.unionByName(returns, allowMissingColumns=True).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
