"""Builds a Spark session with the library's recommended settings. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Loops checkpoint every few iterations; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A job with several loops generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing each Column's call site costs several JVM calls, in every iteration of a loop.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state, which grows with the log, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "graphweft",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
