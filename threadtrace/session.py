"""SparkSession creation and configuration. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Optimize skewed joins even if doing so introduces an extra shuffle downstream.
_DEFAULT_SPARK_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("threadtrace")
        # Recording a Python call site for every column expression slows down building plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").config(
            map=dict(settings or {})
        )
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_unset_settings(spark, _DEFAULT_SPARK_CONF).items():
        spark.conf.set(key, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``settings`` that are not already set in the Spark configuration."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous configuration on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
