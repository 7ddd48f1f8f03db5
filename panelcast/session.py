"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column dominates the planning time of wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by `spark-submit`, with `settings` overriding the defaults."""
    return (
        SparkSession.builder.appName("panelcast")
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for a single machine."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
            # Daily sales compress to about three bytes per row, so even a small file is worth splitting.
            "spark.sql.files.openCostInBytes": "256k",
            **(settings or {}),
        }
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that aren't already set on the session, and unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def without_batch_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that disables the Arrow batch byte limit, unless the session already sets one.

    Use it only when sending narrow rows to Python, where the row limit alone is enough to bound a batch.
    With any lower byte limit, Spark measures the batch after each row, which takes longer than sending the row.
    """
    return unless_set(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    )
