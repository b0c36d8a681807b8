"""Accept-or-review routing of stored predictions, using confidence thresholds derived from ground truth labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import has_known_class
from moodmill.operators.partitioning import lookup_join
from moodmill.operators.versions import join_ground_truth

MIN_PRECISION = 0.9
MIN_LABELLED_DOCS = 20

_GROUP = ["model_version", "prediction"]


def _is_valid_prediction() -> Column:
    return (
        F.isnotnull("model_version")
        & has_known_class()
        & F.col("confidence").between(0, 1)
    )


def confidence_thresholds(
    documents: DataFrame,
    bronze: DataFrame,
    min_precision: float = MIN_PRECISION,
    min_labelled: int = MIN_LABELLED_DOCS,
) -> DataFrame:
    """Return the lowest confidence ``threshold`` that achieves ``min_precision`` per model version and class.

    At least ``min_labelled`` labelled documents must meet the threshold; groups without one are omitted.
    Cumulative counts are computed within confidence bins so no single task sorts a whole group.
    Bins narrow towards 1, where most documents fall.
    """
    if not 0 < min_precision <= 1:
        raise ValueError(
            f"the required share must be above 0 and at most 1, got {min_precision}"
        )
    labelled = join_ground_truth(
        documents.filter(_is_valid_prediction()), bronze, *_GROUP, "confidence"
    )
    confidence_bin = F.floor(-256 * F.log(1 - F.col("confidence") + 1e-17)).alias(
        "band"
    )
    counts = labelled.groupBy(*_GROUP, confidence_bin, "confidence").agg(
        F.expr("sum(n_docs) AS n_judged"),
        F.expr("sum(if(prediction = label, n_docs, 0)) AS n_right"),
    )
    count_cols = ("n_judged", "n_right")
    group_window = Window.partitionBy(*_GROUP).orderBy(F.desc("band"))
    bin_totals = counts.groupBy(*_GROUP, "band").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    bin_offsets = [
        (F.sum(name).over(group_window) - F.col(name)).alias(f"{name}_above")
        for name in count_cols
    ]
    bin_window = Window.partitionBy(*_GROUP, "band").orderBy(F.desc("confidence"))
    cumulative = counts.join(
        bin_totals.select(*_GROUP, "band", *bin_offsets), [*_GROUP, "band"]
    ).withColumns(
        {
            name: F.col(f"{name}_above") + F.sum(name).over(bin_window)
            for name in count_cols
        }
    )
    # Use a decimal literal to avoid floating-point error, so 18 of 20 meets a precision of 0.9.
    candidates = cumulative.filter(
        f"n_judged >= {min_labelled} AND n_right >= {min_precision:.12f} * n_judged"
    )
    return candidates.groupBy(*_GROUP).agg(F.min("confidence").alias("threshold"))


def with_routes(documents: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``route``: 'accept' if the confidence meets the threshold, otherwise 'review'.

    The threshold is null unless the document has a model version, a known class and a confidence in [0, 1].
    """
    joined = lookup_join(documents, thresholds, _GROUP, "storage_id", "left")
    validated = joined.withColumn(
        "threshold", F.when(_is_valid_prediction(), F.col("threshold"))
    )
    return validated.withColumn(
        "route", F.expr("if(confidence >= threshold, 'accept', 'review')")
    )
