"""Streaming jobs: landing folders in, continuously updated tables out.

Both landing folders are read as file streams with the declared schemas,
tagged and unioned into one event stream. Each micro-batch is handed to
:func:`ledgerlens.plans.incremental.apply_batch` through ``foreachBatch``:
the stream checkpoint records which files each batch id covered, and the
batch step is idempotent per batch id, so a restart from the checkpoint
neither loses nor double-counts rows. Late lines and returns (hundreds of
days) are handled by recomputing the touched partitions, not by
watermarks, so nothing is ever dropped as late.

The order-line ingest stream de-duplicates on row_id in the streaming
state store (RocksDB-backed), so a copy delivered much
later is still recognised, and appends through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.operators.bursts import is_too_late
from ledgerlens.plans import incremental
from ledgerlens.plans.incremental import Rollup
from ledgerlens.plans.tables import write_table
from ledgerlens.session import use_disk_backed_state
from ledgerlens.sources.ingest import ORDER_LINE_RULES, split_valid
from ledgerlens.sources.schemas import ORDER_LINES_SCHEMA, ORDER_RETURNS_SCHEMA


def _landed(spark: SparkSession, schema: StructType, folder: str, files_per_batch: int | None) -> DataFrame:
    """Stream of the files in ``folder``: all new ones at once unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _events(spark: SparkSession, lines_dir: str, returns_dir: str, files_per_batch: int | None) -> DataFrame:
    lines = (
        _landed(spark, ORDER_LINES_SCHEMA, lines_dir, files_per_batch)
        .withColumn("_kind", F.lit("line"))
    )
    returns = (
        _landed(spark, ORDER_RETURNS_SCHEMA, returns_dir, files_per_batch)
        .select("order_id", F.lit("return").alias("_kind"))
    )
    return lines.unionByName(returns, allowMissingColumns=True)


def start_rollup_stream(spark: SparkSession, rollup: Rollup, lines_dir: str, returns_dir: str,
                        state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start a stream keeping ``rollup`` current in ``state_dir``.

    ``available_now`` processes everything that has landed and stops;
    otherwise the query keeps running and picks up new files.
    """
    line_cols = [f.name for f in ORDER_LINES_SCHEMA.fields]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = batch.where(F.col("_kind") == "line").select(*line_cols)
        returns = batch.where(F.col("_kind") == "return").select("order_id")
        incremental.apply_batch(batch.sparkSession, rollup, state_dir, lines, returns, batch_id)
        batch.unpersist()

    writer = (
        _events(spark, lines_dir, returns_dir, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_net_sales_stream(spark: SparkSession, lines_dir: str, returns_dir: str, state_dir: str,
                           checkpoint_dir: str, **kw) -> StreamingQuery:
    """Daily order, line, sales and profit totals of unreturned orders."""
    return start_rollup_stream(spark, incremental.DAILY_NET_SALES, lines_dir, returns_dir,
                               state_dir, checkpoint_dir, **kw)


def customer_metrics_stream(spark: SparkSession, lines_dir: str, returns_dir: str, state_dir: str,
                            checkpoint_dir: str, **kw) -> StreamingQuery:
    """Per-customer latest net order time, orders, sales and lines."""
    return start_rollup_stream(spark, incremental.CUSTOMER_METRICS, lines_dir, returns_dir,
                               state_dir, checkpoint_dir, **kw)


def region_sales_stream(spark: SparkSession, lines_dir: str, returns_dir: str, state_dir: str,
                        checkpoint_dir: str, **kw) -> StreamingQuery:
    """Per-region lines, sales, quantity and profit of unreturned orders."""
    return start_rollup_stream(spark, incremental.REGION_SALES, lines_dir, returns_dir,
                               state_dir, checkpoint_dir, **kw)


def purchase_bursts_stream(spark: SparkSession, lines_dir: str, state_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep customers' buying spells current in ``state_dir``, and set lines
    that come too late aside in its folder ``too_late``.

    A line between two spells joins them whenever it comes, so a batch works
    out the spells of its customers anew. Both tables are written per batch
    id: a batch that is run again after a stop replaces its own rows.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_late", is_too_late()).persist()
        write_table(batch.where("_late").drop("_late"), f"{state_dir}/too_late/batch_id={batch_id}")
        no_returns = batch.select("order_id").limit(0)
        incremental.apply_batch(batch.sparkSession, incremental.PURCHASE_BURSTS, state_dir,
                                batch.where("not _late").drop("_late"), no_returns, batch_id)
        batch.unpersist()

    writer = (
        _landed(spark, ORDER_LINES_SCHEMA, lines_dir, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_lines_stream_ingest(spark: SparkSession, lines_dir: str, clean_dir: str, quarantine_dir: str,
                              checkpoint_dir: str, files_per_batch: int | None = None,
                              available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest landing order-line files: quarantine invalid rows with a reason
    and append each valid row_id once, however late a copy arrives.

    Returns the (clean, quarantine) streaming queries. The row_id state
    grows with every distinct line, so it is kept in RocksDB
    (:func:`ledgerlens.session.use_disk_backed_state`).
    """
    use_disk_backed_state(spark)
    raw = _landed(spark, ORDER_LINES_SCHEMA, lines_dir, files_per_batch)
    valid, invalid = split_valid(raw, ORDER_LINE_RULES)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    clean_q = (
        valid.dropDuplicates(["row_id"])
        .writeStream.format("parquet").outputMode("append")
        .option("path", clean_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .trigger(**trigger)
        .start()
    )
    bad_q = (
        invalid.writeStream.format("parquet").outputMode("append")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return clean_q, bad_q


def read_stream_table(spark: SparkSession, rollup: Rollup, state_dir: str) -> DataFrame:
    """The current table a rollup stream maintains."""
    return incremental.read_rollup(spark, rollup, state_dir)
