"""SparkSession builder with recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs rerun the same few hundred small plans per day or batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Listing a few thousand local directories is faster than scheduling a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Opening a local file is cheap, so split even inputs of a few megabytes across cores.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "shoptrail",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: local if `local_cores` is set, else as configured by `spark-submit`."""
    conf = dict(DEFAULT_SETTINGS)
    if local_cores is not None:
        conf |= LOCAL_SETTINGS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf |= settings or {}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
