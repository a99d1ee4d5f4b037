"""Spark session setup with the library's default settings. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # One revolving loan can account for a third of all instalments; its skewed join partition must be split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark records only average block sizes above 2,000 partitions and would not detect the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The tape builds generate several hundred classes, and reuse many of them between stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, which the tapes' wide rows would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "70",
    # Books are partitioned by month, giving too few directories to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Recording the Python call site of every expression costs more than planning small reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("lendlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap generated method size at the JVM's JIT limit, unless the session already sets a limit."""
    if spark.conf.get(_HUGE_METHOD_LIMIT_SETTING, None):
        yield
        return
    spark.conf.set(_HUGE_METHOD_LIMIT_SETTING, SETTINGS[_HUGE_METHOD_LIMIT_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(_HUGE_METHOD_LIMIT_SETTING)
