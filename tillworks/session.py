"""Recommended Spark configuration for these jobs. It affects only performance and disk usage, never results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Options that can be changed in a running session.
TUNING_OPTIONS = {
    # Split join partitions skewed by best sellers and the shared guest account, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, so whole-stage codegen on a wide mart would run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Loads and streams repeat the same stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # A build runs many writes in sequence, whose shuffle files would otherwise accumulate until JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Line items take about 10x their on-disk size in memory, so larger splits would spill in the pre-write sort.
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Options for sessions created by this library.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # AQE regenerates the plan description after every stage, which is slow in the default explain mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``options`` override the recommended defaults."""
    builder = SparkSession.builder.appName("tillworks").config(
        map={**STARTUP_OPTIONS, **(options or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any tuning options that are not already set on the session."""
    for option, value in TUNING_OPTIONS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark
