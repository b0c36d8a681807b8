"""Request handlers returning small, JSON-serializable results: a page, daily counts or scores for the given texts."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from moodmill.jobs.archive import Archive
from moodmill.operators.classifier import SentimentModel
from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.operators.listing import PageRequest
from moodmill.operators.records import to_listing_items, score_texts
from moodmill.operators.stats import daily_class_counts, stats_sections
from moodmill.operators.words import CLOUD_SIZE, word_cloud
from moodmill.sources.inputs import create_small_dataframe
from moodmill.sources.store import read_predictions


def list_page(spark: SparkSession, store_path: str, request: PageRequest) -> dict:
    """Return ``items``, most recently stored first, and ``next_cursor``, which is None only for an empty page."""
    page = to_listing_items(
        request.page(read_predictions(spark, store_path, request.days))
    )
    items = [item.asDict() for item in page.collect()]
    return {"items": items, "next_cursor": items[-1]["id"] if items else None}


def get_statistics(
    spark: SparkSession,
    store_path: str,
    days: DayRange = ALL_DAYS,
    archive_path: str | None = None,
) -> dict:
    """Return the ``distribution`` (count per class) and the ``trend`` (count per date, in ascending date order).

    If ``archive_path`` is given, the archive's daily counts are added to the store's.
    """
    counts = daily_class_counts(read_predictions(spark, store_path, days))
    if archive_path:
        counts = counts.unionByName(Archive(spark, archive_path).counts(days))
    rows = sorted(stats_sections(counts).collect())
    return {
        "distribution": {
            row.item: row.n_docs for row in rows if row.section == "distribution"
        },
        "trend": [
            {"date": row.item or None, "count": row.n_docs}
            for row in rows
            if row.section == "trend"
        ],
    }


def get_top_words_for_class(
    spark: SparkSession,
    store_path: str,
    sentiment: str,
    n: int = CLOUD_SIZE,
    days: DayRange = ALL_DAYS,
) -> list[dict]:
    """Return the top ``n`` words for a predicted class with their counts, most frequent first."""
    top_words = word_cloud(read_predictions(spark, store_path, days), [sentiment], n)
    return [{"word": row.word, "count": row.n_uses} for row in top_words.collect()]


def predict(
    spark: SparkSession, model: SentimentModel, texts: Sequence[str]
) -> list[dict]:
    """Score each text and return its ``status``, ``prediction``, ``confidence`` and ``probabilities``."""
    predictions = score_texts(
        create_small_dataframe(spark, {"text": list(texts)}, "text string"), model
    )
    return [row.asDict() for row in predictions.collect()]
