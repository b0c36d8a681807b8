"""Queries that serve listings, statistics and the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs.reporting import refresh_dashboard
from moodmill.operators.filters import DayRange
from moodmill.operators.listing import PageRequest, build_page_index
from moodmill.operators.requests import process_listing_requests, process_stats_requests
from moodmill.operators.stats import negative_spikes, range_stats, sentiment_trend
from moodmill.plans import common
from moodmill.sources.inputs import read_input
from moodmill.sources.scratch import scratch_folder

REPORT_DAYS = DayRange(date(2026, 3, 1), date(2026, 4, 30))
NEGATIVE_PAGE_REQUEST = PageRequest("negativo", REPORT_DAYS)


def list_predictions(
    spark: SparkSession, data_dir: str, listing: PageRequest = NEGATIVE_PAGE_REQUEST
) -> DataFrame:
    """Return the first two pages of a listing using cursor pagination.

    Documents are sorted by insertion order, not event time. Defaults to the negative predictions from March and
    April 2026, with a page size of 100.
    """
    pages = listing.pages(common.read_documents(spark, data_dir), 2)
    return common.flatten_probabilities(pages, *pages.columns)


def page_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page index over all stored predictions, with the cursor for each page.

    Returns one row per page of 100 documents. The cursors let a reporting tool fetch pages in parallel rather
    than sequentially.
    """
    return build_page_index(common.read_documents(spark, data_dir))


def prediction_stats(
    spark: SparkSession, data_dir: str, days: DayRange = REPORT_DAYS
) -> DataFrame:
    """Count the stored predictions in a date range by class and by day.

    ``item`` is the stored class when ``section`` is 'distribution', and a UTC day when it is 'trend'.
    The date range is inclusive at both ends.
    """
    return range_stats(common.read_documents(spark, data_dir), days)


def answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all listing requests, each with its own class, date range, limit and cursor.

    Returns one row per request and listed document. A request with no results produces a single row with a
    ``status`` of 'empty' or 'invalid'.
    """
    return process_listing_requests(
        read_input(spark, data_dir, "query_requests"),
        common.read_documents(spark, data_dir),
    )


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and daily trend for each statistics request's date range.

    Returns the ``prediction_stats`` rows for each request. An unparseable date produces a single 'invalid' row,
    and a range with no documents produces no rows.
    """
    return process_stats_requests(
        read_input(spark, data_dir, "query_requests"),
        common.read_documents(spark, data_dir),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's distribution, trend and latest predictions, and read them back.

    All three panels are built from the same snapshot of the store and replaced together, so they stay consistent.
    """
    dashboard_path = scratch_folder(spark, "dashboard") / "panels"
    dashboard = refresh_dashboard(
        spark, common.predictions_path(data_dir), dashboard_path
    )
    return dashboard.read().select(*dashboard.schema.names)


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily class counts, with daily and rolling seven-day net sentiment.

    Net sentiment ranges from -1 (all comments negative) to 1 (all positive).
    """
    return sentiment_trend(common.read_documents(spark, data_dir))


def negative_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when the share of negative comments spikes above the previous seven days' baseline.

    Returns one row per day with documents. ``is_spike`` requires an increase of more than three standard errors,
    to avoid false positives from noise on low-volume days.
    """
    return negative_spikes(common.read_documents(spark, data_dir))
