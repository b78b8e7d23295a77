"""SparkSession configuration tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Flight rows and payloads compress well, so even small shuffle partitions are costly to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A feature build generates about 200 classes. Cache them to avoid recompiling on every run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Plans have over 100 columns. Reduce the overhead of explaining and annotating them.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flightlens").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config that does not affect results.

    Only the context that changed the value restores it on exit.
    """
    if (previous_value := spark.conf.get(key)) == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
