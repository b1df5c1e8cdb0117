"""Writing and reading job output tables.

Output tables are Parquet folders below a job folder. Writes overwrite
the whole table (or, for partitioned tables, only the partitions a write
touches), so re-running a job replaces its output instead of adding to it.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import shared_dir


def default_job_dir(spark: SparkSession, data_dir: str) -> str:
    """A stable folder for the tables derived from ``data_dir``, below the
    session's shared folder (the same input always maps to the same folder,
    so a re-run overwrites its own earlier output)."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/ledgerlens/{digest}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it was never written.

    A folder without files counts as never written: that is what a write
    stopped before its end leaves.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
