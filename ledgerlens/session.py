"""Session settings the jobs rely on.

The library never creates a session on its own; callers pass one. The
helpers below only fill in settings that are still unset, so a cluster's
own configuration always wins.
"""

from __future__ import annotations

import uuid
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the plans are designed around: adaptive execution
# re-plans joins from real sizes (a size-checked broadcast of small sides),
# splits skewed join partitions (one customer holds a tenth of all lines)
# and coalesces small shuffle partitions.
_RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the adaptive-execution settings where the session leaves them unset."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    De-duplicating on row_id without a watermark keeps every key seen so
    far; the default provider holds all of them in executor memory, while
    RocksDB keeps them on local disk and checkpoints them to the stream's
    checkpoint folder. Takes effect for queries started afterwards (a
    restarted query keeps the provider recorded in its checkpoint).
    """
    current = spark.conf.get(_STATE_STORE_KEY, None)
    if current in (None, "", _DEFAULT_STATE_STORE):
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_STATE_STORE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and streaming checkpoints.

    Read from ``spark.checkpoint.dir`` (the folder every executor can
    reach). Raises when the session does not name one: a machine-local
    fallback would lose data when an executor goes away.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return value.rstrip("/")


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for tables that several branches of one plan read (the customer
    metrics feed three rank computations and their joins back): every
    branch then scans the written table instead of recomputing it from the
    order lines, and a lost executor restarts from the written files.

    A session that names no shared folder gets ``df`` back unchanged: the
    same result, recomputed per branch, rather than a machine-local copy.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None):
            return df
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ship_by_value(*modules: ModuleType) -> None:
    """Serialise functions of ``modules`` by value when Spark sends them to
    Python workers, so task-side code runs on executors where this package
    is not installed."""
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
