"""The predictions table, written by backfills and streaming jobs and read by all reports."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill import schemas
from moodmill.functions.storage_ids import generate_storage_id
from moodmill.functions.times import utc_day
from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.sources.daily import DailyTable
from moodmill.sources.table import RefreshedTable


class PredictionStore(DailyTable):
    """Prediction documents, partitioned by the UTC ``day`` of ``ingested_at``.

    Missing storage ids are generated on write. ``batch_id`` and ``row_no`` trace a document to its
    source micro-batch, and are null for backfilled documents.
    """

    EXTRA_COLUMNS = "batch_id long, row_no long"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.PREDICTIONS, self.EXTRA_COLUMNS)

    def start_afresh(self, documents_df: DataFrame) -> int:
        """Overwrite all documents and clear the index of stored line ids."""
        n_documents = self.replace(documents_df)
        StoredLineIds(self).clear()
        return n_documents

    def _arrange(self, df: DataFrame, is_micro_batch: bool) -> DataFrame:
        partitioned_df = self._by_day(df, utc_day("ingested_at"), is_micro_batch)
        sorted_df = partitioned_df.sortWithinPartitions(
            "day", "storage_id", "batch_id", "row_no", "comment_id"
        )
        return sorted_df.withColumn(
            "storage_id", F.coalesce("storage_id", generate_storage_id(time.time()))
        )


class StoredLineIds(RefreshedTable):
    """A bitmap index of the feed line ids in a store, kept in a sidecar table for deduplication.

    Each row covers 64 ids, and ids are assigned to ``shelf`` partitions in ranges of 2**24. A micro-batch therefore
    reads and rewrites only the few small files that cover its ids, regardless of how many batches preceded it.
    """

    _BLOCK = "shiftright(line_id, 6) AS block"
    _BIT = "shiftleft(1L, CAST(line_id & 63 AS int))"
    _SHELF = "CAST(shiftright(line_id, 24) & 255 AS int)"

    def __init__(self, store: PredictionStore) -> None:
        schema = "block long, bits long, shelf int"
        super().__init__(
            store.spark, f"{store.path}_line_ids", schema, partition_by="shelf"
        )

    @classmethod
    def shelves(cls) -> Column:
        """Return an aggregate expression that collects the distinct partition values for the line ids."""
        return F.collect_set(F.expr(cls._SHELF))

    def unknown(self, lines_df: DataFrame, partitions: list[int]) -> DataFrame:
        """Deduplicate lines by ``line_id`` and drop those already in the index."""
        deduplicated_df = lines_df.dropDuplicates(["line_id"]).selectExpr(
            "*", self._BLOCK
        )
        joined_df = deduplicated_df.join(
            self.read_for_rewrite(partitions), "block", "left"
        )
        return joined_df.filter(f"coalesce(bits & {self._BIT}, 0) = 0").select(
            *lines_df.columns
        )

    def record(self, lines_df: DataFrame, partitions: list[int]) -> None:
        """Add line ids to the index. This operation is idempotent."""
        new_bits_df = lines_df.filter("line_id IS NOT NULL").selectExpr(
            self._BLOCK, self._BIT, self._SHELF
        )
        by_block = (
            self.read_for_rewrite(partitions)
            .union(new_bits_df)
            .groupBy("shelf", "block")
        )
        self.replace(
            by_block.agg(F.bit_or("bits").alias("bits")).hint("rebalance", "shelf"),
            partitions=partitions,
        )


def open_existing_store(spark: SparkSession, path: str) -> PredictionStore:
    """Open a store, raising FileNotFoundError if it does not exist so that a mistyped path fails fast."""
    store = PredictionStore(spark, path)
    if not store.exists():
        raise FileNotFoundError(f"there is no predictions table at {path}")
    return store


def read_predictions(
    spark: SparkSession, path: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read the documents in a date range from a store, or from any Parquet files with the nine document columns."""
    return days.select(PredictionStore(spark, path).read_days(days))
