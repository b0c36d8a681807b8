"""Queries that ingest, validate and preprocess comments."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.text import clean_ad_hoc_text, clean_text, fold_accents
from moodmill.functions.times import parse_time
from moodmill.jobs.ingest import (
    import_bronze,
    ingest_csv,
    upsert_bronze,
    validate_bronze,
)
from moodmill.operators.comments import (
    index_labels,
    filter_labelled_comments,
    with_random_split,
)
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.plans import common
from moodmill.sources.bronze import BRONZE_COLUMNS, read_bronze
from moodmill.sources.csv_layout import restore_comment_files
from moodmill.sources.inputs import read_input
from moodmill.sources.scratch import scratch_folder

INGESTED_UNTIL = datetime(2026, 5, 8, 12, tzinfo=timezone.utc)


def ingest_csv_to_bronze(
    spark: SparkSession, data_dir: str, now: datetime = INGESTED_UNTIL
) -> DataFrame:
    """Restore the archived CSV files and ingest them into bronze with consecutive ids and deterministic timestamps.

    Returns the bronze table. Ids are assigned by file name, then by position within the file. Blank records are
    skipped; records with a third field or malformed quoting are quarantined.
    """
    work_dir = scratch_folder(spark, "ingest")
    restore_comment_files(read_input(spark, data_dir, "csv_records"), work_dir / "raw")
    ingest_csv(spark, work_dir / "raw", work_dir / "bronze", now=now)
    return read_bronze(spark, work_dir / "bronze").withColumn(
        "ingested_at", parse_time("ingested_at")
    )


def merge_dated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dated comments into a copy of bronze and report the outcome for each comment.

    Returns all bronze rows with an ``outcome`` of 'inserted', 'updated' or 'unchanged'. Incoming rows are
    deduplicated by id, keeping the latest date. Rows without an id or a valid date are quarantined.
    """
    bronze_copy_path = scratch_folder(spark, "merge") / "bronze"
    import_bronze(common.bronze(spark, data_dir), bronze_copy_path)
    merged = upsert_bronze(
        read_input(spark, data_dir, "dated_comments"), bronze_copy_path
    )
    return merged.select(*BRONZE_COLUMNS, "outcome").withColumn(
        "ingested_at", parse_time("ingested_at")
    )


def validate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each comment has a known label and non-empty text after cleaning.

    Returns one row per comment, ``accepted`` if both checks pass. ``fecha`` is the comment's UTC date and does
    not affect validation.
    """
    validated = validate_bronze(
        spark, common.bronze_path(data_dir), scratch_folder(spark, "check") / "comments"
    )
    return validated.select("id", "label", "label_ok", "text_ok", "accepted", "fecha")


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each comment with the training rule, the ad hoc rule, and the training rule after accent folding.

    Comparing the three shows where preprocessing differs between requests and training, and which letters the
    training rule drops.
    """
    return ensure_min_partitions(common.bronze(spark, data_dir)).select(
        "id",
        clean_text("texto").alias("text_clean"),
        clean_ad_hoc_text("texto").alias("text_adhoc"),
        clean_text(fold_accents("texto")).alias("text_folded"),
    )


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's token counts and the tokens remaining after stop word removal.

    The remaining tokens are the model's input; ``tokens_kept`` joins them with '|'. A leading space produces an
    empty token, which is treated as a regular feature.
    """
    comments = ensure_min_partitions(
        common.bronze(spark, data_dir).filter("texto IS NOT NULL")
    )
    tokenized = common.featurizer(spark, data_dir).tokenize(comments, "texto")
    return tokenized.selectExpr(
        "id",
        "size(all_tokens) AS n_tokens",
        "size(tokens) AS n_kept",
        "array_join(tokens, '|') AS tokens_kept",
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class with its model index and its number of labelled comments.

    The most frequent class has ``label_idx`` 0 and takes precedence when scores are tied.
    """
    return index_labels(filter_labelled_comments(common.bronze(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each labelled comment to the training or holdout set.

    Each comment has an 80% probability of being in the training set. The assignment depends only on its id, so
    it is stable as bronze grows.
    """
    return with_random_split(
        filter_labelled_comments(common.bronze(spark, data_dir))
    ).select("id", "label", "split")
