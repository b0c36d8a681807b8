"""Classification metrics for rows with a ground-truth ``label`` and a ``prediction``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import LABELS


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _weighted_count_if(condition: Column, weight_col: str = "1") -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.expr(weight_col))))


class _ClassMetrics:
    """Aggregates for one class: support (``true``), ``predicted`` count, true positives (``right``) and F1."""

    def __init__(self, label: str, weight_col: str = "1") -> None:
        is_actual = F.col("label") == label
        is_predicted = F.col("prediction") == label
        self.true = _weighted_count_if(is_actual, weight_col)
        self.predicted = _weighted_count_if(is_predicted, weight_col)
        self.right = _weighted_count_if(is_actual & is_predicted, weight_col)
        self.f1 = _safe_divide(2 * self.right, self.true + self.predicted)


def accuracy_and_f1(
    predictions: DataFrame,
    by: Sequence[str] = (),
    weight_col: str = "1",
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Compute ``test_rows``, ``accuracy`` and ``f1_score`` per group in a single aggregation.

    F1 is weighted by class support. A prediction of an unknown class counts as incorrect.
    ``weight_col`` names a column holding the number of identical rows that each row represents.
    """
    class_metrics = [_ClassMetrics(label, weight_col) for label in labels]
    n_rows = _weighted_count_if(F.lit(True), weight_col)
    return predictions.groupBy(*by).agg(
        n_rows.alias("test_rows"),
        F.try_divide(
            _weighted_count_if(F.expr("prediction = label"), weight_col), n_rows
        ).alias("accuracy"),
        F.try_divide(
            sum(metrics.true * metrics.f1 for metrics in class_metrics), n_rows
        ).alias("f1_score"),
    )


def class_report(predictions: DataFrame) -> DataFrame:
    """Return each class's confusion matrix row, precision, recall and F1; undefined ratios are 0."""

    def build_report_row(label: str) -> Column:
        metrics = _ClassMetrics(label)
        is_actual = F.col("label") == label
        return F.struct(
            F.lit(label).alias("label"),
            metrics.true.alias("n_test"),
            *(
                F.count_if(is_actual & (F.col("prediction") == predicted)).alias(
                    f"as_{predicted}"
                )
                for predicted in LABELS
            ),
            _safe_divide(metrics.right, metrics.predicted).alias("class_precision"),
            _safe_divide(metrics.right, metrics.true).alias("class_recall"),
            metrics.f1.alias("class_f1"),
        )

    return predictions.agg(
        F.array(*map(build_report_row, LABELS)).alias("classes")
    ).select(F.inline("classes"))


def roc_auc(scored: DataFrame, by: Sequence[str], weight_col: str = "1") -> DataFrame:
    """Compute the exact ROC AUC per group from a ``score`` and the ground-truth flag ``is_member``.

    ``auc`` is the fraction of pairs of a positive (``n_members``) and a negative (``n_others``) in which the positive
    scores higher, with ties counting as half. To avoid generating pairs or sorting a group in a single task,
    concordant pairs are counted with cumulative sums within score range partitions, then across partitions.
    """
    is_member = F.col("is_member")
    score_counts = scored.groupBy(*by, "score").agg(
        _weighted_count_if(is_member, weight_col).alias("n_members"),
        _weighted_count_if(~is_member, weight_col).alias("n_others"),
    )
    partitioned = score_counts.repartitionByRange(*by, "score").withColumn(
        "range", F.spark_partition_id()
    )
    positives = F.col("n_members").cast("double")
    negatives = F.col("n_others")
    totals = [F.sum(name).alias(name) for name in ("n_members", "n_others", "wins")]

    negatives_below_score = (
        F.sum(negatives).over(Window.partitionBy(*by, "range").orderBy("score"))
        - negatives / 2
    )
    range_totals = (
        partitioned.withColumn("wins", positives * negatives_below_score)
        .groupBy(*by, "range")
        .agg(*totals)
    )
    negatives_below_range = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy("range")) - negatives
    )
    group_totals = (
        range_totals.withColumn(
            "wins", F.col("wins") + positives * negatives_below_range
        )
        .groupBy(*by)
        .agg(*totals)
    )
    return group_totals.withColumn(
        "auc", F.try_divide("wins", positives * negatives)
    ).drop("wins")
