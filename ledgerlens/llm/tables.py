"""Helpers shared by the corpus operators: reading tables, sized broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir

#: Largest number of narrow rows that a plan may broadcast.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    ``df`` should be a written (checkpointed) narrow table, so that counting
    it is cheap. A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder as compressed Parquet, and read back.

    For large intermediate tables: smaller than a checkpoint, and later steps
    read only the columns they need.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
