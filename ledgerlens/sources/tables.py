"""Readers for the raw tables.

Each reader scans Parquet with the declared schema and projects the
declared columns in declared order, so column pruning and filter pushdown
reach the scan for whatever a report selects later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import (
    EVENTS_SCHEMA,
    MANAGERS_SCHEMA,
    ORDER_LINES_SCHEMA,
    ORDER_RETURNS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.schema(schema).parquet(path), schema)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact table of ``data_dir`` with its declared schema."""
    return _read(spark, table_path(data_dir, "order_lines"), ORDER_LINES_SCHEMA)


def read_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returns log of ``data_dir`` with its declared schema."""
    return _read(spark, table_path(data_dir, "order_returns"), ORDER_RETURNS_SCHEMA)


def read_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manager roster of ``data_dir`` with its declared schema."""
    return _read(spark, table_path(data_dir, "managers"), MANAGERS_SCHEMA)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web shop's events of ``data_dir`` with their declared schema."""
    return _read(spark, table_path(data_dir, "events"), EVENTS_SCHEMA)


def read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and returns of ``data_dir``, the inputs of most reports."""
    return read_order_lines(spark, data_dir), read_order_returns(spark, data_dir)
