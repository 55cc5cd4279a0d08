"""Spark session setup for the CLI and tests, plus context managers for temporary settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One micro-batch can generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SPLITS_PER_CORE = 4


def get_session(
    app_name: str = "ledgerspark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit --conf`` override ``DEFAULT_SETTINGS``."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys the user has not set."""
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that defaults to smaller partitions, for CPU-bound actions.

    Spark targets one task per core. Unevenly sized files or partitions add a few extra tasks, which double
    the runtime while most cores sit idle. Running several tasks per core keeps that last wave short.
    """
    partition_settings = {
        "spark.sql.files.minPartitionNum": str(
            SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return with_defaults(spark, partition_settings)
