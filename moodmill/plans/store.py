"""Queries that maintain, validate and export the predictions table. They write to copies, never to the input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.times import format_day
from moodmill.jobs.archive import Archive, archive_before
from moodmill.jobs.maintenance import (
    BATCH_KEY,
    append_batches,
    compact,
    import_predictions,
    import_deduplicated,
)
from moodmill.jobs.reporting import DailyCounts, export_json
from moodmill.operators.audits import coverage_by_day, find_problems
from moodmill.plans import common
from moodmill.schemas import RECORD_FIELDS
from moodmill.sources.inputs import read_input
from moodmill.sources.scratch import scratch_folder
from moodmill.sources.store import PredictionStore

ARCHIVE_CUTOFFS = (date(2026, 3, 1), date(2026, 4, 8))


def append_prediction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending micro-batches to a new store and return its contents.

    Documents are deduplicated by batch id and row number, so retries are idempotent. Missing fields get defaults
    and numeric strings are accepted. Rows that are not JSON objects are quarantined.
    """
    store_path = scratch_folder(spark, "append") / "predictions"
    append_batches(read_input(spark, data_dir, "prediction_batches"), store_path)
    return common.flatten_probabilities(
        PredictionStore(spark, store_path).read(), *BATCH_KEY, *RECORD_FIELDS
    )


def drop_retried_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store without the duplicates caused by retries, and return each document with its copy count.

    Duplicates differ only in storage id. The earliest stored document is retained, and ``n_copies`` includes it.
    """
    store_path = scratch_folder(spark, "deduplicate") / "predictions"
    deduplicated = import_deduplicated(
        common.read_documents(spark, data_dir), store_path
    )
    return deduplicated.select(
        "storage_id", "comment_id", "prediction", "ingested_at", "n_copies"
    )


def compact_predictions(
    spark: SparkSession, data_dir: str, documents_per_file: int = 2_000
) -> DataFrame:
    """Copy the store as small, unsorted files to simulate appends, compact it by day, and summarise each day.

    The summary is computed from the compacted files and can be reconciled with the originals. Documents without a
    timestamp have the day ''.
    """
    store_path = scratch_folder(spark, "compact") / "predictions"
    common.read_repartitioned_documents(spark, data_dir).write.save(
        store_path, "parquet", maxRecordsPerFile=documents_per_file
    )
    compact(spark, store_path)
    daily_summary = (
        PredictionStore(spark, store_path)
        .read()
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n_docs"),
            F.expr("min(storage_id) AS first_id"),
            F.expr("max(storage_id) AS last_id"),
            F.expr("sum(coalesce(length(text_original), 0)) AS text_chars"),
        )
    )
    return daily_summary.withColumn("day", format_day(F.col("day")))


def archive_old_predictions(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = ARCHIVE_CUTOFFS
) -> DataFrame:
    """Run the archive job on a copy of the store for each cutoff, and return every document with its storage tier.

    ``tier`` is 'archive' or 'store', and ``archived_by`` is the cutoff of the run that archived the document.
    """
    work_dir = scratch_folder(spark, "archive")
    import_predictions(common.read_documents(spark, data_dir), work_dir / "predictions")
    for cutoff in cutoffs:
        archive_before(spark, work_dir / "predictions", work_dir / "archive", cutoff)
    archived = (
        Archive(spark, work_dir / "archive").read().withColumn("tier", F.lit("archive"))
    )
    stored = (
        PredictionStore(spark, work_dir / "predictions")
        .read()
        .withColumn("tier", F.lit("store"))
    )
    return archived.unionByName(stored, allowMissingColumns=True).select(
        "storage_id",
        "tier",
        "archived_by",
        "text_original",
        "prediction",
        "ingested_at",
    )


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality violations in the stored predictions.

    One row per document and ``problem``: a missing field, an unknown class, an out-of-range confidence, or
    probabilities that are incomplete or inconsistent with each other, the confidence or the class.
    """
    return find_problems(common.read_documents(spark, data_dir))


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the bronze comments with no stored prediction and those with more than one.

    Run it before a backfill to find the days that need one, and afterwards to verify that none was missed.
    """
    return coverage_by_day(
        common.bronze(spark, data_dir), common.read_documents(spark, data_dir)
    )


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored predictions by day and class, then merge the pending micro-batches into those counts.

    The merge is incremental: it matches a full recount without rescanning the store. ``n_added`` is the merge's
    contribution to ``n_docs``.
    """
    counts = DailyCounts(spark, scratch_folder(spark, "counts") / "daily")
    counts.recount(common.read_documents(spark, data_dir))
    counts.merge(read_input(spark, data_dir, "prediction_batches"))
    return counts.read()


def export_predictions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON Lines using the listing schema, and read the export back.

    Every object has all nine fields, with defaults for missing values. Timestamps are UTC strings with no offset.
    """
    export = export_json(
        spark,
        common.predictions_path(data_dir),
        scratch_folder(spark, "export") / "json",
    )
    columns = ["id", *RECORD_FIELDS]
    columns.insert(columns.index("probabilities"), "n_probabilities")
    return common.flatten_probabilities(
        export.read().withColumn("n_probabilities", F.size("probabilities")), *columns
    )
