"""Checkpoint and scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()

# Maximum fraction of run time spent on forced GC to clean up unused shuffles.
_SWEEP_SHARE = 0.05


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster must name a shared
    one, because no machine's own disk is visible to the others.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                CHECKPOINT_SETTING, None
            ) or _create_local_temp_folder(spark)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.mkdtemp(prefix="shoptrail-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, for reuse or to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return the result with its row count."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.count()


def checkpoint_with_shuffle_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Checkpoint `df`, using `num_partitions` partitions for every shuffle that Spark plans.

    Unlike calling `repartition` before an aggregation, this preserves map-side partial aggregation.
    Runs in a separate session so that the settings of concurrent jobs are unaffected.
    """
    spark = df.sparkSession
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    # AQE coalesces partitions by compressed size, which is a fraction of their in-memory size.
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return _bind_to_session(checkpoint(_bind_to_session(df, isolated_session)), spark)


def _bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"step_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, giving the optimizer accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative joins those estimates are
    multiplied on every iteration, until query planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession, seconds: float = 5.0) -> Iterator[None]:
    """Trigger periodic driver GC so Spark removes unused shuffle files during a long iterative step.

    Spark only detects unused shuffles on garbage collection, which it triggers every 30 minutes.
    `spark.cleaner.periodicGC.interval` cannot be shortened once a session has started.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        interval = seconds
        while not stop_event.wait(interval):
            start = time.monotonic()
            spark.sparkContext._jvm.System.gc()
            interval = max(seconds, (time.monotonic() - start) / _SWEEP_SHARE)

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()
