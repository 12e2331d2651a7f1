"""A SparkSession configured the way these jobs are meant to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffles, split skewed join
    # partitions, broadcast sides that turn out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state lives in RocksDB, so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Event times are wall-clock values; pin the session zone so that derived
    # timestamps do not depend on the machine.
    "spark.sql.session.timeZone": "UTC",
    # Report plans are built from many Column objects; capturing a Python call
    # site for each is a debugging aid that costs milliseconds apiece.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tidemark",
    checkpoint_dir: str | None = None,
    master: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """A session with ``RECOMMENDED_CONF``; ``checkpoint_dir`` must be shared by all executors."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
