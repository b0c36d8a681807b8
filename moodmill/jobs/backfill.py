"""Batch jobs that score comments and write them to the predictions table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.functions.storage_ids import backfill_storage_id
from moodmill.jobs.quarantine import get_quarantine_table
from moodmill.operators.classifier import SentimentModel
from moodmill.operators.filters import DayRange
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.operators.records import COMMENT_KEY, bronze_as_comments, score_comments
from moodmill.sources.bronze import read_bronze
from moodmill.sources.scratch import materialize
from moodmill.sources.store import PredictionStore, open_existing_store

logger = logging.getLogger(__name__)

ROWS_PER_SCORING_TASK = 1_000_000


def _score_for_backfill(comments: DataFrame, model: SentimentModel) -> DataFrame:
    return score_comments(ensure_min_partitions(comments), model).withColumn(
        "storage_id", backfill_storage_id()
    )


def backfill_all(
    spark: SparkSession, bronze_path: str, model: SentimentModel, store_path: str
) -> int:
    """Score all bronze comments and overwrite the store, preserving comment ids and timestamps.

    Comments with null text are quarantined. Readers see the old table until the new one is complete.
    """
    bronze = read_bronze(spark, bronze_path)
    null_text_rows = bronze.filter("texto IS NULL")
    n_scored, n_quarantined = concurrently(
        spark,
        lambda: PredictionStore(spark, store_path).start_afresh(
            _score_for_backfill(bronze_as_comments(bronze), model)
        ),
        lambda: get_quarantine_table(null_text_rows, store_path, "bronze").replace(
            null_text_rows
        ),
    )
    logger.info(
        "Backfilled %d comments and quarantined %d without text",
        n_scored,
        n_quarantined,
    )
    return n_scored


def backfill_days(
    spark: SparkSession,
    bronze_path: str,
    model: SentimentModel,
    store_path: str,
    days: DayRange,
) -> int:
    """Score the bronze comments in a date range and overwrite the matching day partitions.

    Other partitions are neither read nor written. A day with no comments ends up empty.
    """
    comments = days.select(
        bronze_as_comments(read_bronze(spark, bronze_path, around=days))
    )
    n_scored = open_existing_store(spark, store_path).replace(
        _score_for_backfill(comments, model), partitions=days.days()
    )
    logger.info("Backfilled %d comments from %s to %s", n_scored, days.first, days.last)
    return n_scored


def backfill_unscored(
    spark: SparkSession, bronze_path: str, model: SentimentModel, store_path: str
) -> DataFrame:
    """Score and append bronze comments whose (id, text) key is not in the store, and return the new records."""
    store = open_existing_store(spark, store_path)
    # Streamed documents share a few (id, text) pairs, so deduplicate the join keys to avoid skew.
    existing_keys = store.read_for_rewrite().select(*COMMENT_KEY).distinct()
    comments = ensure_min_partitions(
        bronze_as_comments(read_bronze(spark, bronze_path))
    )
    scored = materialize(
        score_comments(comments.join(existing_keys, COMMENT_KEY, "left_anti"), model)
    )
    logger.info("Backfilled %d comments that had no prediction", store.append(scored))
    return scored


def rescore_version(
    spark: SparkSession, store_path: str, withdrawn_version: str, model: SentimentModel
) -> int:
    """Rescore the documents of a withdrawn model version, preserving their ids and timestamps.

    Only day partitions containing those documents are rewritten. Returns the number of documents rescored.
    """
    store = open_existing_store(spark, store_path)
    is_stale = F.col("model_version").eqNullSafe(withdrawn_version) & F.isnotnull(
        "text_original"
    )
    stale_counts_by_day = dict(
        store.read_for_rewrite().filter(is_stale).groupBy("day").count().collect()
    )
    n_stale = sum(stale_counts_by_day.values())
    if n_stale:
        affected = store.read(stale_counts_by_day)
        # A version's documents cluster in the few files written while it was live, so repartition to balance scoring.
        n_tasks = max(
            spark.sparkContext.defaultParallelism, n_stale // ROWS_PER_SCORING_TASK
        )
        rescored = model.score(
            affected.filter(is_stale).repartition(n_tasks, "storage_id"),
            "text_original",
        )
        store.rewrite(affected, affected.filter(~is_stale).unionByName(rescored))
    logger.info("Rescored %d documents on %d days", n_stale, len(stale_counts_by_day))
    return n_stale
