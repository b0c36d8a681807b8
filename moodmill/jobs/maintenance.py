"""Jobs that load, deduplicate and compact the predictions table."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.jobs.quarantine import quarantine_new_rows
from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.operators.records import (
    document_fingerprint,
    deduplicate_documents,
    parse_documents,
)
from moodmill.sources.scratch import materialize
from moodmill.sources.store import PredictionStore, open_existing_store

logger = logging.getLogger(__name__)

BATCH_KEY = ["batch_id", "row_no"]

# Files of at least this size are efficient to read without compaction.
SMALL_FILE_BYTES = 16 * 2**20


def import_predictions(documents: DataFrame, store_path: str) -> int:
    """Overwrite the store with external documents, preserving their storage ids."""
    return PredictionStore(documents.sparkSession, store_path).start_afresh(documents)


def filter_new_batch_rows(batches: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct micro-batch rows whose (``batch_id``, ``row_no``) key is not in ``existing``."""
    # Batch ids increase over time, so this filter prunes nearly all existing rows before the join.
    recent = existing.filter(
        F.col("batch_id") >= batches.agg(F.min("batch_id")).scalar()
    )
    return batches.distinct().join(recent, BATCH_KEY, "left_anti")


def append_batches(batches: DataFrame, store_path: str) -> int:
    """Append externally scored micro-batches, storing each document exactly once.

    Documents that are not JSON objects are quarantined. Returns the number of documents added.
    """
    store = PredictionStore(batches.sparkSession, store_path)
    parsed = materialize(
        parse_documents(filter_new_batch_rows(batches, store.read_for_rewrite()))
    )
    rejected = parsed.filter("malformed").select(*BATCH_KEY, "doc_json")
    n_added, n_rejected = concurrently(
        batches.sparkSession,
        lambda: store.append(parsed.filter("NOT malformed")),
        lambda: quarantine_new_rows(rejected, store_path, "batches"),
    )
    logger.info("Appended %d documents and quarantined %d", n_added, n_rejected)
    return n_added


def import_deduplicated(documents: DataFrame, store_path: str) -> DataFrame:
    """Overwrite the store with the earliest stored copy of each document, and return those rows with ``n_copies``."""
    deduplicated = materialize(deduplicate_documents(documents))
    logger.info("Kept %d documents", import_predictions(deduplicated, store_path))
    return deduplicated


def _find_files_with_duplicates(documents: DataFrame) -> list[str]:
    """List the files with a duplicated fingerprint. Shuffles one row per fingerprint and file, and no text."""
    fingerprints = documents.select(
        document_fingerprint().alias("fingerprint"), F.input_file_name().alias("file")
    )
    total_count = F.sum("count").over(Window.partitionBy("fingerprint"))
    duplicates = (
        fingerprints.groupBy("fingerprint", "file")
        .count()
        .withColumn("count", total_count)
        .filter("count > 1")
    )
    return [row.file for row in duplicates.select("file").distinct().collect()]


def deduplicate_store(
    spark: SparkSession, store_path: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Deduplicate like ``import_deduplicated``, but in place, rewriting only files that may contain duplicates.

    Duplicates share a timestamp, so only the partitions in ``days`` need to be read. A Parquet directory that is not
    yet partitioned by day is rewritten in full.
    """
    store = open_existing_store(spark, store_path)
    documents = store.read_for_rewrite(None if days == ALL_DAYS else days.days())
    affected = (
        documents
        if store.is_flat()
        else store.read_files(_find_files_with_duplicates(documents))
    )
    affected_files = set(affected.inputFiles())
    unaffected = store.read_files(
        set(documents.inputFiles()) - affected_files
    ).withColumn("n_copies", F.lit(1).cast("long"))
    if not affected_files:
        return unaffected
    deduplicated = materialize(deduplicate_documents(affected))
    logger.info(
        "Kept %d documents of %d files with copies",
        store.rewrite(affected, deduplicated),
        len(affected_files),
    )
    return deduplicated.unionByName(unaffected)


def withdraw_version(spark: SparkSession, store_path: str, version: str) -> int:
    """Delete a model version's documents, rewriting only the affected files, and return the number deleted."""
    store = open_existing_store(spark, store_path)
    is_withdrawn = F.col("model_version").eqNullSafe(version)
    store.refuse_foreign_files()
    matching_files = (
        store.read_for_rewrite()
        .filter(is_withdrawn)
        .select(F.input_file_name().alias("file"))
    )
    counts_by_file = dict(matching_files.groupBy("file").count().collect())
    if counts_by_file:
        affected = store.read_files(counts_by_file)
        store.rewrite(affected, affected.filter(~is_withdrawn))
    logger.info(
        "Removed %d documents from %d files",
        sum(counts_by_file.values()),
        len(counts_by_file),
    )
    return sum(counts_by_file.values())


def _find_files_to_compact(store: PredictionStore, small_bytes: int) -> list[str]:
    """Find small files in day partitions that have more than one. Uses a single listing and opens no files."""
    listing = store.spark.read.load(store.path, "binaryFile", recursiveFileLookup=True)
    small_files = listing.filter(F.col("length") < small_bytes).select(
        F.col("_metadata.file_path").alias("file")
    )
    day_window = Window.partitionBy(F.regexp_extract("file", "(.*)/", 1))
    return [
        row.file
        for row in small_files.withColumn("n_small", F.count("*").over(day_window))
        .filter("n_small > 1")
        .collect()
    ]


def compact(
    spark: SparkSession, store_path: str, small_bytes: int = SMALL_FILE_BYTES
) -> int:
    """Compact each day partition's small files, regardless of partition size; return the number of documents rewritten.

    A Parquet directory that is not yet partitioned by day is rewritten in full. The new files are committed only after
    their row count is verified, and a stream may append concurrently.
    """
    store = open_existing_store(spark, store_path)
    store.complete_rewrite()
    to_compact = (
        store.read()
        if store.is_flat()
        else store.read_files(_find_files_to_compact(store, small_bytes))
    )
    if not (n_documents := to_compact.count()):
        return 0
    logger.info(
        "Compacted %d documents",
        store.rewrite(to_compact, to_compact, expected_rows=n_documents),
    )
    return n_documents
