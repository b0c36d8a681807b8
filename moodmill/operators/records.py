"""Creation, parsing and deduplication of prediction records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.loose_json import (
    as_number,
    as_number_map,
    as_whole_number,
    parse_json_object,
)
from moodmill.functions.text import strip_whitespace
from moodmill.functions.times import format_iso_timestamp, parse_time
from moodmill.operators.classifier import SentimentModel
from moodmill.schemas import RECORD_FIELDS

# SQL defaults applied to null fields on read. A null timestamp stays null.
_DEFAULTS = {
    "comment_id": "0L",
    "text_original": "''",
    "text_clean": "''",
    "prediction": "''",
    "confidence": "0D",
    "probabilities": "CAST(map() AS map<string,double>)",
    "model_version": "''",
}

# Composite join key to bronze comments. The id alone is ambiguous because streamed documents reuse small ids.
COMMENT_KEY = ["comment_id", "text_original"]


def with_defaults(documents: DataFrame) -> DataFrame:
    """Replace nulls in record fields with their defaults. Absent columns are not added."""
    fill_cols = _DEFAULTS.keys() & documents.columns
    return documents.withColumns(
        {name: F.expr(f"coalesce({name}, {_DEFAULTS[name]})") for name in fill_cols}
    )


def bronze_as_comments(bronze: DataFrame) -> DataFrame:
    """Map bronze rows to the scoring input schema: ``comment_id``, ``text_original`` and ``ingested_at``."""
    return bronze.select(
        F.expr("id AS comment_id"),
        F.expr("texto AS text_original"),
        parse_time("ingested_at").alias("ingested_at"),
    )


def line_event_time(lines: DataFrame) -> Column:
    """Return the parsed ``ingested_at``, falling back to ``received_at``, or the current time without that column."""
    event_time_cols = (
        [parse_time("ingested_at")] if "ingested_at" in lines.columns else []
    )
    return F.coalesce(
        *event_time_cols,
        "received_at" if "received_at" in lines.columns else F.current_timestamp(),
    )


def lines_as_comments(lines: DataFrame) -> DataFrame:
    """Map feed lines to the scoring input schema. Only ``value`` is required.

    Without a ``line_id`` column, generated ids are unique only within the input, which must not be streaming.
    """
    comment_id = (
        F.col("line_id")
        if "line_id" in lines.columns
        else F.monotonically_increasing_id()
    )
    return lines.select(
        comment_id.alias("comment_id"),
        F.expr("value AS text_original"),
        line_event_time(lines).alias("ingested_at"),
    )


def score_comments(comments: DataFrame, model: SentimentModel) -> DataFrame:
    """Return a prediction record (``RECORD_FIELDS``) for each comment with non-null text."""
    scored = model.score(comments.filter("text_original IS NOT NULL"), "text_original")
    return scored.selectExpr(*RECORD_FIELDS)


def score_texts(
    df: DataFrame, model: SentimentModel, text_col: str = "text"
) -> DataFrame:
    """Score ad hoc texts, adding ``status``, ``prediction``, ``confidence`` and ``probabilities``.

    Null or blank text gets the status 'text required' and null scores.
    """
    status = F.when(strip_whitespace(text_col) != "", "ok").otherwise("text required")
    scored = model.score(
        df.withColumn("status", status), F.coalesce(text_col, F.lit("")), ad_hoc=True
    )
    has_text = F.col("status") == "ok"
    score_cols = [
        F.when(has_text, F.col(name)).alias(name)
        for name in ("prediction", "confidence", "probabilities")
    ]
    return scored.select(*df.columns, "status", *score_cols)


def score_request_bodies(requests: DataFrame, model: SentimentModel) -> DataFrame:
    """Score the ``text`` field of each request's JSON ``body``. A malformed body is treated as missing text."""
    text = parse_json_object("body", ["text"])["text"]
    return score_texts(requests.withColumn("text", text).drop("body"), model).drop(
        "text"
    )


def parse_documents(batches: DataFrame) -> DataFrame:
    """Parse ``doc_json`` into typed fields, keeping the raw value only if it is ``malformed`` (not a JSON object)."""
    parsed = batches.withColumn(
        "document", parse_json_object("doc_json", RECORD_FIELDS)
    ).selectExpr(
        *batches.columns,
        "document IS NULL AS malformed",
        *(f"document.{name}" for name in RECORD_FIELDS),
    )
    typed_cols = {
        "comment_id": as_whole_number(F.col("comment_id")),
        "confidence": as_number(F.col("confidence")),
        "probabilities": as_number_map("probabilities"),
        "ingested_at": parse_time("ingested_at"),
        "doc_json": F.expr("if(malformed, doc_json, NULL)"),
    }
    return with_defaults(parsed.withColumns(typed_cols))


def to_listing_items(documents: DataFrame) -> DataFrame:
    """Format documents as listing items with an ``id``, defaults applied and an ISO-8601 timestamp string."""
    formatted = with_defaults(documents).withColumn(
        "ingested_at", format_iso_timestamp("ingested_at")
    )
    return formatted.selectExpr("storage_id AS id", *RECORD_FIELDS)


def document_fingerprint() -> Column:
    """Return a hash that is equal for duplicate documents. Distinct documents may occasionally collide."""
    return F.xxhash64("comment_id", "text_original", "confidence", "ingested_at")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``RECORD_FIELDS``, keeping the earliest stored document and the group size as ``n_copies``.

    Uses an aggregation so heavily duplicated documents are combined map-side before the shuffle.
    """
    extra_cols = [
        name for name in documents.columns if name not in (*RECORD_FIELDS, "storage_id")
    ]
    earliest = F.min(F.struct("storage_id", *extra_cols)).alias("first")
    # The aggregation is sort-based, so a leading hash key avoids nearly all text comparisons.
    sort_key = document_fingerprint()
    # Grouping by a map would turn its null values into arbitrary numbers, so group by its sorted entries instead.
    normalized = documents.withColumn(
        "probabilities", F.sort_array(F.map_entries("probabilities"))
    )
    grouped = normalized.groupBy(sort_key, *RECORD_FIELDS).agg(
        earliest, F.count("*").alias("n_copies")
    )
    deduplicated = grouped.selectExpr("first.*", *RECORD_FIELDS, "n_copies")
    return deduplicated.withColumn("probabilities", F.map_from_entries("probabilities"))
