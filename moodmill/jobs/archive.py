"""Archive predictions that are past their retention period while preserving aggregate statistics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.operators.stats import daily_class_counts
from moodmill.sources.store import PredictionStore, open_existing_store
from moodmill.sources.table import Table

logger = logging.getLogger(__name__)


class Archive(PredictionStore):
    """Store of archived documents, tagged with their cutoff date (``archived_by``), plus a daily class counts table."""

    EXTRA_COLUMNS = f"{PredictionStore.EXTRA_COLUMNS}, archived_by date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._counts = Table(
            spark, f"{self.path}_counts", "day string, prediction string, n_docs long"
        )

    def counts(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return the precomputed ``daily_class_counts`` for a date range without scanning any documents."""
        return self._counts.read().filter(
            F.col("day").between(
                str(days.first or date.min), str(days.last or date.max)
            )
        )

    def recount(self, days: list[str]) -> None:
        unchanged_counts = self._counts.read_for_rewrite().filter(
            ~F.col("day").isin(days)
        )
        self._counts.replace(
            unchanged_counts.unionByName(daily_class_counts(self.read(days))).hint(
                "rebalance"
            )
        )


def archive_before(
    spark: SparkSession, store_path: str, archive_path: str, cutoff: date
) -> int:
    """Move documents dated before ``cutoff`` to the archive and return the number newly archived.

    Documents without a timestamp stay in the store, and other partitions are untouched. A partition is deleted only
    after it has been archived and counted, so the job is safe to rerun after an interruption at any point.
    """
    store = open_existing_store(spark, store_path)
    archive = Archive(spark, archive_path)
    if store.path == archive.path:
        raise ValueError("a store cannot be its own archive")
    store.complete_rewrite()
    expired = store.read(
        day for day in store.partitions() if day and day < cutoff.isoformat()
    )
    expired_days = [
        row.day.isoformat() for row in expired.select("day").distinct().collect()
    ]
    if not expired_days:
        return 0
    unarchived = expired.join(archive.read(expired_days), "storage_id", "left_anti")
    n_archived = archive.append(unarchived.withColumn("archived_by", F.lit(cutoff)))
    archive.recount(expired_days)
    store.rewrite(expired, expired.limit(0))
    logger.info("Archived %d documents of %d days", n_archived, len(expired_days))
    return n_archived
