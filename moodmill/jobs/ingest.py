"""Jobs that load, update and validate the bronze table."""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.functions.draws import DEFAULT_SEED, random_time
from moodmill.functions.times import format_iso_timestamp
from moodmill.jobs.quarantine import get_quarantine_table, quarantine_new_rows
from moodmill.operators.comments import (
    with_validation_flags,
    compute_upsert_changes,
    with_rejection_reason,
)
from moodmill.operators.numbering import number_rows_in_runs
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.schemas import BRONZE_COMMENTS
from moodmill.sources.bronze import BronzeTable, read_bronze
from moodmill.sources.csv_files import file_name, parsed_records, read_lines
from moodmill.sources.scratch import materialize
from moodmill.sources.table import Batch, Table

logger = logging.getLogger(__name__)

DAYS_BACK = 90

_VALIDATED_SCHEMA = (
    f"{BRONZE_COMMENTS}, label string, label_ok boolean, text_ok boolean, fecha string, "
    "reasons array<string>, accepted boolean"
)


def to_bronze(records: DataFrame, first_id: int, ingested_at: Column) -> DataFrame:
    """Assign ids to valid ``parsed_records`` in file order without a shuffle. ``ingested_at`` may depend on ``id``."""
    numbered = number_rows_in_runs(
        records.filter("malformed IS NULL"),
        ["path", "split_start"],
        "place",
        file_name(),
    )
    comments = numbered.selectExpr(
        f"position + {first_id} AS id",
        "texto",
        "sentimiento",
        "series AS file_name",
        "position_in_series + 1 AS seq",
    )
    return comments.withColumn("ingested_at", format_iso_timestamp(ingested_at))


def quarantine_malformed(
    records: DataFrame, bronze_path: str, batch: Batch | None = None
) -> None:
    """Quarantine malformed ``parsed_records`` and log the count. Appends for a micro-batch, otherwise overwrites.

    An unclosed quote pulls the following lines into the same record, so ``n_lines`` gives each record's line count.
    """
    malformed = records.filter("malformed IS NOT NULL").select(
        file_name().alias("file_name"),
        F.col("malformed").alias("record_text"),
        "n_lines",
    )
    quarantine = get_quarantine_table(malformed, bronze_path, "csv")
    observation = Observation()
    observed = malformed.observe(observation, F.sum("n_lines").alias("n_lines"))
    if n_records := (
        quarantine.append(observed, batch=batch)
        if batch
        else quarantine.replace(observed)
    ):
        logger.warning(
            "Quarantined %d malformed records of %d lines in all",
            n_records,
            observation.get["n_lines"],
        )


def ingest_csv(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    seed: int = DEFAULT_SEED,
    *,
    now: datetime | None = None,
    days_back: int = DAYS_BACK,
) -> int:
    """Overwrite the bronze table with comments from CSV files and return the row count.

    Columns are resolved from each file's header; nothing is written if any file lacks the text or label column. Ids
    start at 0, ordered by file name and record position. Each comment gets a random timestamp in the ``days_back``
    days up to ``now``, deterministic for a given seed and id.
    """
    ingested_at = random_time("id", now or datetime.now(timezone.utc), days_back, seed)
    with parsed_records(read_lines(spark, raw_path)) as records:
        n_comments, _ = concurrently(
            spark,
            lambda: BronzeTable(spark, bronze_path).replace(
                to_bronze(records, 0, ingested_at)
            ),
            lambda: quarantine_malformed(records, bronze_path),
        )
    logger.info("Ingested %d comments", n_comments)
    return n_comments


def import_bronze(comments: DataFrame, bronze_path: str) -> int:
    """Overwrite the bronze table with external comments. Later jobs can append to the imported table."""
    return BronzeTable(comments.sparkSession, bronze_path).replace(comments)


def upsert_bronze(updates: DataFrame, bronze_path: str) -> DataFrame:
    """Upsert dated comments into bronze, and return all its rows with their ``outcome``.

    Only files containing a changed comment are rewritten. Rows without an id or a parseable date are quarantined.
    The upsert is idempotent.
    """
    bronze = BronzeTable(updates.sparkSession, bronze_path)
    bronze.refuse_foreign_files()
    validated = with_rejection_reason(updates)
    existing = bronze.read_for_rewrite().withColumn("file", F.input_file_name())
    changes, n_rejected = concurrently(
        updates.sparkSession,
        lambda: materialize(
            compute_upsert_changes(existing, validated.filter("problem IS NULL"))
        ),
        lambda: quarantine_new_rows(
            validated.filter("problem IS NOT NULL"), bronze_path, "dated"
        ),
    )
    change_counts_by_file = dict(changes.groupBy("file").count().collect())
    if change_counts_by_file:
        affected = bronze.read_files(filter(None, change_counts_by_file))
        bronze.rewrite(
            affected,
            affected.join(changes, "id", "left_anti").unionByName(
                changes.drop("file", "outcome")
            ),
        )
    logger.info(
        "Merged %d comments and quarantined %d new rows",
        sum(change_counts_by_file.values()),
        n_rejected,
    )
    return (
        bronze.read()
        .join(changes.select("id", "outcome"), "id", "left")
        .fillna("unchanged", "outcome")
    )


def validate_bronze(
    spark: SparkSession, bronze_path: str, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Write accepted and rejected comments to separate partitions, including the rejection ``reasons``.

    In strict mode an unknown label fails the job before anything is written.
    """
    validated = with_validation_flags(
        ensure_min_partitions(read_bronze(spark, bronze_path))
    )
    if strict and (
        invalid_row := validated.filter("NOT label_ok")
        .select("id", "sentimiento")
        .first()
    ):
        raise ValueError(
            f"comment {invalid_row.id} has the unknown label {invalid_row.sentimiento!r}"
        )
    reasons = "array_compact(array(if(label_ok, NULL, 'unknown_label'), if(text_ok, NULL, 'no_text')))"
    output = Table(spark, output_path, _VALIDATED_SCHEMA, partition_by="accepted")
    output.replace(validated.withColumn("reasons", F.expr(reasons)))
    return output.read()
