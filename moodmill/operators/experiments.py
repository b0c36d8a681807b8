"""Evaluate many classifiers in two passes over the comments.

Comments are split into parts, such as folds or weeks, and each part is scored by a model trained on other parts.
Counts are additive, so a window over the per-part counts gives every model's training counts at once. All weights
are stored in one table, so a single join scores every comment for every smoothing value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import LABELS
from moodmill.functions.times import parse_time, utc_week
from moodmill.operators.comments import N_FOLDS, fold_index
from moodmill.operators.evaluation import accuracy_and_f1
from moodmill.operators.features import ROW_BUCKET, Featurizer, explode_terms
from moodmill.operators.partitioning import lookup_join, ensure_min_partitions
from moodmill.sources.scratch import materialize

SMOOTHINGS = (0.1, 0.5, 1.0, 2.0, 5.0)

# Count columns for each part and bucket: document frequency and per-class term counts.
_COUNTS = ("n_rows", *LABELS)
_KEY = ["part", "bucket"]


def _sum_of_other_parts(count: str) -> Column:
    return F.sum(count).over(Window.partitionBy("bucket")) - F.col(count)


def _sum_of_earlier_parts(count: str) -> Column:
    return F.sum(count).over(Window.partitionBy("bucket").orderBy("part")) - F.col(
        count
    )


def _counts_per_part(terms: DataFrame, n_buckets: int) -> DataFrame:
    """Return zero-filled counts per part and bucket, since a part's model needs every bucket that other parts use."""
    class_counts = [
        F.expr(f"sum(if(label = '{label}', tf, 0))").alias(label) for label in LABELS
    ]
    sparse_counts = terms.groupBy(*_KEY).agg(
        F.count("*").alias("n_rows"), *class_counts
    )
    # Each part has exactly one ROW_BUCKET row, which is exploded to add a row of zeros for every other bucket.
    all_buckets = F.sequence(F.lit(ROW_BUCKET), F.lit(n_buckets - 1))
    slots = F.when(F.col("bucket") == ROW_BUCKET, all_buckets).otherwise(
        F.array("bucket")
    )
    padded = sparse_counts.withColumn("slot", F.explode(slots)).repartition("slot")
    slot_counts = [
        F.expr(f"sum(if(slot = bucket, {count}, 0))").alias(count) for count in _COUNTS
    ]
    return (
        padded.groupBy("part", "slot")
        .agg(*slot_counts)
        .withColumnRenamed("slot", "bucket")
    )


def _weights(
    training_counts: DataFrame, n_buckets: int, smoothings: Sequence[float]
) -> DataFrame:
    """Compute each bucket's per-token contribution to the class scores, as ``<class>_<smoothing index>`` columns.

    ``ROW_BUCKET``, which occurs once per comment, holds the priors and the class sizes (``n_<class>``).
    """
    part_window = Window.partitionBy("part")
    idf = F.col("idf")
    is_prior = F.col("bucket") == ROW_BUCKET
    with_idf = training_counts.withColumn(
        "idf", F.log((F.max("n_rows").over(part_window) + 1) / (F.col("n_rows") + 1))
    )
    totals = {
        f"total_{label}": F.sum(idf * F.col(label)).over(part_window)
        for label in LABELS
    }

    columns = []
    for label in LABELS:
        count = F.col(label)
        total = F.col(f"total_{label}")
        tfidf = idf * count
        columns.append(F.when(is_prior, count).otherwise(0).alias(f"n_{label}"))
        for index, smoothing in enumerate(smoothings):
            likelihood = (tfidf + smoothing) / (total + smoothing * n_buckets)
            weight = F.when(is_prior, F.log(count + smoothing)).otherwise(
                idf * F.log(likelihood)
            )
            columns.append(weight.alias(f"{label}_{index}"))
    # Keep only the buckets that occur in each part's comments; the rest are never looked up.
    return with_idf.withColumns(totals).filter("is_used").select(*_KEY, *columns)


def _predicted_class(smoothing: float, index: int) -> Column:
    """Select the top-scoring trained class for one smoothing value; break ties by larger class, then alphabetically."""
    candidates = [
        F.expr(
            f"struct(n_{label} = 0 AS is_untrained, -{label}_{index}, -n_{label}, '{label}' AS name)"
        )
        for label in LABELS
    ]
    return F.struct(
        F.lit(float(smoothing)).alias("smoothing"),
        F.least(*candidates)["name"].alias("prediction"),
    )


def _evaluate_parts(
    labelled: DataFrame,
    featurizer: Featurizer,
    training_sum: Callable[[str], Column],
    smoothings: Sequence[float],
) -> DataFrame:
    """Compute metrics per ``part`` and smoothing value, skipping null parts and parts with no training data."""
    features = materialize(
        featurizer.transform(labelled, "texto").select("id", "part", "label", "tf")
    )
    terms = explode_terms(
        ensure_min_partitions(features.filter("part IS NOT NULL")),
        "id",
        "part",
        "label",
    )
    training_counts = _counts_per_part(terms, featurizer.n_buckets).select(
        *_KEY,
        F.expr("n_rows > 0 AS is_used"),
        *(training_sum(count).alias(count) for count in _COUNTS),
    )
    weights = materialize(_weights(training_counts, featurizer.n_buckets, smoothings))

    weighted_sums = [
        F.expr(f"sum(tf * {name}) AS {name}")
        for name in weights.columns
        if name not in _KEY
    ]
    scores = (
        lookup_join(terms, weights, _KEY, "id")
        .groupBy("id", "part", "label")
        .agg(*weighted_sums)
    )
    predicted_classes = F.array(
        *(
            _predicted_class(smoothing, index)
            for index, smoothing in enumerate(smoothings)
        )
    )
    train_rows = sum(F.col(f"n_{label}") for label in LABELS).alias("train_rows")
    predictions = scores.select(
        "part", "label", train_rows, F.inline(predicted_classes)
    ).filter("train_rows > 0")
    return accuracy_and_f1(predictions, ["part", "smoothing", "train_rows"])


def cross_validate(
    labelled: DataFrame,
    featurizer: Featurizer,
    smoothings: Sequence[float] = SMOOTHINGS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute metrics per smoothing value and fold; ``is_best`` flags the smallest value with the highest mean F1."""
    with_folds = labelled.withColumn("part", fold_index(n_folds))
    results = _evaluate_parts(
        with_folds, featurizer, _sum_of_other_parts, smoothings
    ).withColumnRenamed("part", "fold")
    # Sum the folds in a fixed order so that smoothing values with identical scores tie exactly.
    folds_window = (
        Window.partitionBy("smoothing").orderBy("fold").rowsBetween(-n_folds, n_folds)
    )
    best_smoothing = F.first("smoothing").over(
        Window.orderBy(F.desc("mean_f1"), "smoothing")
    )
    return (
        results.withColumn("mean_f1", F.avg("f1_score").over(folds_window))
        .withColumn("is_best", F.col("smoothing") == best_smoothing)
        .select("smoothing", "fold", "test_rows", "accuracy", "f1_score", "is_best")
    )


def backtest_by_week(
    labelled: DataFrame, featurizer: Featurizer, smoothing: float = 1.0
) -> DataFrame:
    """Compute metrics for each UTC week after the first, using a model trained on all earlier weeks."""
    with_weeks = labelled.withColumn("part", utc_week(parse_time("ingested_at")))
    results = _evaluate_parts(
        with_weeks, featurizer, _sum_of_earlier_parts, [smoothing]
    )
    return results.selectExpr(
        "part AS week_start", "train_rows", "test_rows", "accuracy", "f1_score"
    )
