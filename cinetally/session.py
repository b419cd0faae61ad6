"""Spark session settings. They improve performance and reliability but do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes to only a few output partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Otherwise, each streaming query gets its own class loader and recompiles the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring their previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_conf(
    spark: SparkSession, options: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `configured`, but apply only the options that are not already set on the session."""
    return configured(
        spark,
        {
            name: value
            for name, value in options.items()
            if spark.conf.get(name, None) is None
        },
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by input bytes and would coalesce such a stage into too few tasks.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))
