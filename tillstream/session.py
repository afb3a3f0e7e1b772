"""Build and configure the Spark session used by the CLI."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A micro-batch compiles more plans than the default cache of 100 can keep for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Cluster and caller settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let adaptive query execution resize the partitions of cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "tillstream", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``.

    They affect only performance and display: results are the same in any session and time zone.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    changed = {
        name: value for name, value in settings.items() if previous[name] != value
    }
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])
