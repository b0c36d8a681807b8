"""Counts of stored predictions by class and by day.

Documents are aggregated by date first. Window functions run over these aggregates, whose size is bounded by
the date range, and never over individual documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import (
    LABELS,
    sum_class_counts,
    count_per_class,
    has_known_class,
)
from moodmill.functions.times import format_day, utc_day, utc_week
from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.operators.listing import PageRequest

SPIKE_Z_THRESHOLD = 3.0
BASELINE_DAYS = 7
N_LATEST = 50


def daily_class_counts(documents: DataFrame) -> DataFrame:
    """Count documents as ``n_docs`` per ``day`` (a string) and ``prediction``, using '' for missing values.

    Supports both batch and streaming DataFrames.
    """
    prediction = F.expr("coalesce(prediction, '') AS prediction")
    counts = documents.groupBy(utc_day("ingested_at").alias("day"), prediction).count()
    return counts.select(
        format_day(F.col("day")).alias("day"), "prediction", F.expr("count AS n_docs")
    )


def stats_sections(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``daily_class_counts`` into the 'distribution' (per class) and 'trend' (per day) sections."""
    stack_expr = "stack(2, 'distribution', prediction, 'trend', day) AS (section, item)"
    sections = counts.selectExpr(*by, stack_expr, "n_docs").groupBy(
        *by, "section", "item"
    )
    return sections.agg(F.sum("n_docs").alias("n_docs"))


def range_stats(documents: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Compute the class distribution and daily trend for a date range in one scan, with days in ascending order."""
    return stats_sections(daily_class_counts(days.select(documents))).orderBy(
        "section", "item"
    )


def dashboard_panels(documents: DataFrame, n_latest: int = N_LATEST) -> DataFrame:
    """Build the rows of the 'distribution', 'trend' and 'latest' panels, numbered by ``pos`` within each panel."""
    panel_window = Window.partitionBy("section")
    class_count = F.when(F.col("section") == "distribution", F.col("n_docs"))
    stats_panels = stats_sections(daily_class_counts(documents)).select(
        F.col("section").alias("panel"),
        F.row_number()
        .over(panel_window.orderBy(class_count.desc(), "item"))
        .alias("pos"),
        "item",
        "n_docs",
        (F.col("n_docs") / F.sum("n_docs").over(panel_window)).alias("share"),
    )
    latest = PageRequest(limit=n_latest).page(documents)
    latest_exprs = [
        "'latest' AS panel",
        "pos",
        "storage_id AS item",
        "text_original",
        "prediction",
        "confidence",
    ]
    return stats_panels.unionByName(
        latest.selectExpr(*latest_exprs), allowMissingColumns=True
    )


def _class_counts_per_period(documents: DataFrame, period: Column) -> DataFrame:
    classified = documents.filter(has_known_class() & F.isnotnull("ingested_at"))
    return (
        classified.groupBy(period)
        .agg(*count_per_class())
        .withColumn("n_docs", sum_class_counts())
    )


def _pooled_share(
    numerator: Column | str, from_days_ago: int, to_days_ago: int
) -> Column:
    rolling_window = Window.orderBy(F.unix_date("day")).rangeBetween(
        -from_days_ago, -to_days_ago
    )
    return F.try_divide(
        F.sum(numerator).over(rolling_window), F.sum("n_docs").over(rolling_window)
    )


def sentiment_trend(documents: DataFrame) -> DataFrame:
    """Compute gap-filled daily class counts, with daily and rolling seven-day net sentiment."""
    counts = _class_counts_per_period(
        documents, utc_day("ingested_at").alias("counted_day")
    )
    count_cols = [f"n_{label}" for label in LABELS]
    # Fill date gaps by expanding each row to cover the missing days before the next one.
    last_day = F.coalesce(
        F.lead("counted_day").over(Window.orderBy("counted_day")) - 1, "counted_day"
    )
    gap_filled = (
        counts.withColumn("last_day", last_day)
        .withColumn("day", F.explode(F.sequence("counted_day", "last_day")))
        .withColumns(
            {
                name: F.expr(f"if(day = counted_day, {name}, 0)")
                for name in (*count_cols, "n_docs")
            }
        )
    )
    net_count = F.col("n_positivo") - F.col("n_negativo")
    return gap_filled.select(
        "day",
        *count_cols,
        F.try_divide(net_count, "n_docs").alias("net"),
        _pooled_share(net_count, 6, 0).alias("net_7d"),
    )


def negative_spikes(
    documents: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Flag spikes by the z-score of each day's negative share against the pooled share of the prior seven days."""
    z_score = F.expr(
        "try_divide(n_negativo / n_docs - baseline, sqrt(baseline * (1 - baseline) / n_docs))"
    )
    return (
        _class_counts_per_period(documents, utc_day("ingested_at").alias("day"))
        .select(
            "day",
            "n_docs",
            "n_negativo",
            _pooled_share("n_negativo", BASELINE_DAYS, 1).alias("baseline"),
        )
        .withColumns(
            {"z": z_score, "is_spike": F.coalesce(z_score > z_threshold, F.lit(False))}
        )
    )


def weekly_drift(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute weekly class shares and their total variation distance from the training label distribution."""
    label_shares = [
        F.avg((F.col("label") == label).cast("double")).alias(label) for label in LABELS
    ]
    training_distribution = labelled.select(F.struct(*label_shares)).scalar()
    shares = {label: F.col(f"n_{label}") / F.col("n_docs") for label in LABELS}
    drift = (
        sum(
            F.abs(share - F.col("training_mix")[label])
            for label, share in shares.items()
        )
        / 2
    )
    weekly_counts = _class_counts_per_period(
        documents, utc_week("ingested_at").alias("week_start")
    )
    return weekly_counts.withColumn("training_mix", training_distribution).select(
        "week_start",
        "n_docs",
        *(share.alias(f"share_{label}") for label, share in shares.items()),
        drift.alias("drift"),
    )
