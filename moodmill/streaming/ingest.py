"""Streaming ingestion of labelled comments from a directory of CSV files."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.concurrency import concurrently
from moodmill.jobs.ingest import to_bronze, quarantine_malformed
from moodmill.sources.bronze import BronzeTable
from moodmill.sources.csv_files import parsed_records, read_lines
from moodmill.sources.table import Batch, Table
from moodmill.streaming.runner import StreamRun

logger = logging.getLogger(__name__)


class _IdCounter:
    """Caches the next available bronze id, scanning the table only at startup or after a rewrite or empty append."""

    def __init__(self, bronze: Table) -> None:
        self._bronze = bronze
        self._generation: str | None = None
        self._next_id = 0

    def next_id(self) -> int:
        if self._generation is None or self._generation != self._bronze.generation():
            self._next_id = (
                self._bronze.read_for_rewrite()
                .selectExpr("coalesce(max(id) + 1, 0)")
                .first()[0]
            )
            self._generation = self._bronze.generation()
        return self._next_id

    def note_append(self, n_rows: int) -> None:
        self._next_id += n_rows
        # A retried batch reports zero rows but may have committed its first attempt's files, so invalidate the cache.
        self._generation = self._generation if n_rows else None


def start_csv_ingest(
    spark: SparkSession, raw_path: str, bronze_path: str, run: StreamRun, **options: str
) -> StreamingQuery:
    """Append each new CSV file to the bronze table exactly once, continuing the table's id sequence.

    Files must arrive atomically (e.g. by rename), and only one job at a time may assign ids. Malformed records and
    whole files whose header lacks the text or label column are quarantined. Options are passed to Spark's file source.
    """
    bronze = BronzeTable(spark, bronze_path)
    id_counter = _IdCounter(bronze)

    def ingest_batch(lines_df: DataFrame, batch: Batch) -> None:
        with parsed_records(lines_df, require_columns=False) as records_df:
            comments_df = to_bronze(
                records_df, id_counter.next_id(), F.lit(datetime.now(timezone.utc))
            )
            n_appended, _ = concurrently(
                spark,
                lambda: bronze.append(comments_df, batch=batch),
                lambda: quarantine_malformed(records_df, bronze_path, batch),
            )
        id_counter.note_append(n_appended)
        logger.info("Batch %d: ingested %d comments", batch.number, n_appended)

    return run.start(
        read_lines(spark, raw_path, streaming=True, **options), ingest_batch
    )
