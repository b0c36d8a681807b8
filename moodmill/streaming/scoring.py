"""Streaming classification of the live feed, written to the predictions table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.concurrency import concurrently
from moodmill.jobs.maintenance import append_batches
from moodmill.jobs.quarantine import get_quarantine_table
from moodmill.operators.classifier import SentimentModel
from moodmill.operators.records import lines_as_comments, score_comments
from moodmill.sources.store import PredictionStore, StoredLineIds
from moodmill.sources.table import Batch
from moodmill.streaming.runner import StreamRun

logger = logging.getLogger(__name__)


def start_scoring(
    lines: DataFrame,
    model: SentimentModel,
    store_path: str,
    run: StreamRun,
    *,
    once_per_id: bool = False
) -> StreamingQuery:
    """Score a stream of lines and append the predictions to a store, quarantining lines with null text.

    Each micro-batch is written exactly once. Duplicates delivered by the feed itself are kept unless
    ``once_per_id`` is set, which requires a ``line_id`` column. The model is not part of the
    checkpoint, so a stopped query can be restarted with a newer model version.
    """
    if once_per_id and "line_id" not in lines.columns:
        raise ValueError("repeated lines can be recognised only by their line_id")
    store = PredictionStore(lines.sparkSession, store_path)
    line_ids = StoredLineIds(store)
    quarantine = get_quarantine_table(lines, store_path, "lines")
    id_partitions_expr = StoredLineIds.shelves() if once_per_id else F.lit(None)

    def score_and_append(
        valid_df: DataFrame, id_partitions: list[int] | None, batch: Batch
    ) -> None:
        to_score = (
            line_ids.unknown(valid_df, id_partitions) if once_per_id else valid_df
        )
        records = score_comments(lines_as_comments(to_score), model).withColumn(
            "batch_id", F.lit(batch.number)
        )
        logger.info(
            "Batch %d: stored %d predictions",
            batch.number,
            store.append(records, batch=batch),
        )
        # If the job fails between these two writes, the batch is replayed and only the second write takes effect.
        if once_per_id:
            line_ids.record(valid_df, id_partitions)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df.persist()
        try:
            n_lines, n_texts, id_partitions = batch_df.agg(
                F.count("*"), F.count("value"), id_partitions_expr
            ).first()
            concurrently(
                batch_df.sparkSession,
                lambda: n_texts
                and score_and_append(
                    batch_df.filter("value IS NOT NULL"), id_partitions, batch
                ),
                lambda: n_lines > n_texts
                and quarantine.append(batch_df.filter("value IS NULL"), batch=batch),
            )
        finally:
            batch_df.unpersist()

    return run.start(lines, process_batch)


def start_appending(
    batches: DataFrame, store_path: str, run: StreamRun
) -> StreamingQuery:
    """Append a stream of externally scored JSON documents, deduplicating redeliveries."""
    return run.start(batches, lambda batch_df, _: append_batches(batch_df, store_path))
