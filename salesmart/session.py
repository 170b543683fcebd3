"""Spark session setup and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode with ``local_cores`` cores, or on the cluster specified by ``spark-submit``."""
    builder = SparkSession.builder.appName("salesmart").config(map=SPARK_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                SHUFFLE_PARTITIONS_KEY: local_cores,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": local_cores,
                "spark.sql.files.openCostInBytes": "1m",
            }
        )
    return builder.config(map=dict(extra_config or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value within a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
