"""Data quality checks for the predictions table, which does not enforce constraints itself."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.labels import LABELS, has_known_class
from moodmill.functions.times import format_day, utc_day
from moodmill.operators.records import COMMENT_KEY, bronze_as_comments
from moodmill.schemas import RECORD_FIELDS

TOLERANCE = 0.001


def find_problems(documents: DataFrame) -> DataFrame:
    """Return one (``storage_id``, ``problem``) row for each validation rule a document violates."""
    probabilities = F.col("probabilities")
    confidence = F.col("confidence")
    class_probabilities = [probabilities[label] for label in LABELS]
    probability_sum = sum(class_probabilities)
    # Null if any class probability is missing, which skips the rules that depend on it.
    max_probability = F.when(
        probability_sum.isNotNull(), F.greatest(*class_probabilities)
    )
    violations = {
        "missing_field": reduce(or_, map(F.isnull, RECORD_FIELDS)),
        "unknown_class": ~has_known_class(),
        "confidence_range": ~confidence.between(0, 1),
        "incomplete_probabilities": probabilities.isNotNull()
        & probability_sum.isNull(),
        "probability_sum": F.abs(probability_sum - 1) > TOLERANCE,
        "confidence_not_largest": F.abs(confidence - max_probability) > TOLERANCE,
        "prediction_not_likeliest": has_known_class()
        & (probabilities[F.col("prediction")] < max_probability),
    }
    failed_rules = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in violations.items())
    )
    return documents.select(
        "storage_id", F.explode(failed_rules).alias("problem")
    ).filter("problem IS NOT NULL")


def coverage_by_day(bronze: DataFrame, documents: DataFrame) -> DataFrame:
    """Count bronze comments with missing or multiple stored predictions per UTC day, excluding null text.

    Shows which days still need a backfill. Comments without a parseable timestamp are grouped under the day ''.
    """
    # Pre-aggregate so that documents sharing an id and a heavily repeated text join as a single row.
    prediction_counts = documents.groupBy(*COMMENT_KEY).agg(
        F.count("*").alias("n_docs")
    )
    comments = (
        bronze_as_comments(bronze)
        .filter("text_original IS NOT NULL")
        .join(prediction_counts, COMMENT_KEY, "left")
    )
    daily_coverage = comments.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.expr("count(*) AS n_comments"),
        F.expr("count_if(n_docs IS NULL) AS n_unscored"),
        F.expr("count_if(n_docs > 1) AS n_scored_again"),
        F.expr("count(n_docs) / count(*) AS coverage"),
    )
    return daily_coverage.withColumn("day", format_day(F.col("day")))
