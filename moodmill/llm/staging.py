"""Staging of intermediate tables for jobs whose shuffles are about as large as the corpus."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.scratch import materialize, materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage(df: DataFrame, until: ExitStack | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. Spark deletes the upstream shuffle files immediately.

    The staged files are kept until the application exits or, if provided, the ``until`` stack is closed.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return until.enter_context(materialized(df)) if until else materialize(df)
