"""Measure and correct the calibration of stored confidence scores.

The correction is temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.labels import LABELS
from moodmill.operators.versions import join_ground_truth
from moodmill.sources.inputs import create_small_dataframe
from moodmill.sources.scratch import materialize

MIN_PROBABILITY = 1e-6
MAX_VERSIONS = 10_000

# Initial search grid. The endpoints bound the search, and a temperature of 1 leaves probabilities unchanged.
_FIRST_TEMPERATURES = (0.5, 1.0, 2.0, 4.0, 20.0)
_TOLERANCE = 1e-10


def confidence_bands(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute mean confidence and observed accuracy per model version and confidence bin of width 0.1."""
    binned = (
        documents.filter("confidence BETWEEN 0 AND 1")
        .fillna("", "model_version")
        .withColumn("band", F.expr("least(CAST(10 * confidence AS int), 9)"))
    )
    group_keys = ["model_version", "band"]
    confidence_stats = binned.groupBy(*group_keys).agg(
        F.count("*").alias("n_docs"), F.avg("confidence").alias("mean")
    )
    accuracy_stats = (
        join_ground_truth(binned, bronze, *group_keys, "prediction")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n_docs) AS n_judged"),
            F.expr("sum(if(prediction = label, n_docs, 0)) AS n_hits"),
        )
    )
    return confidence_stats.join(accuracy_stats, group_keys, "left").selectExpr(
        *group_keys,
        "n_docs",
        "mean AS mean_confidence",
        "coalesce(n_judged, 0) AS n_judged",
        "n_hits / n_judged AS hit_rate",
    )


@dataclass(frozen=True)
class _LossEvaluation:
    """The mean loss and its first and second derivatives at one inverse temperature (``sharpness``)."""

    sharpness: float
    loss: float
    slope: float
    curvature: float
    n_judged: int


def _log_odds_vs_label(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return one column per class with its log-odds against the true label, for documents with ground truth."""
    valid_docs = documents.filter("model_version IS NOT NULL")
    log_probs = []
    for label in LABELS:
        probability = F.col("probabilities")[label]
        valid_docs = valid_docs.filter(probability.between(0, 1))
        log_probs.append(
            F.log(F.greatest(probability, F.lit(MIN_PROBABILITY))).alias(label)
        )
    true_log_prob = F.coalesce(
        *(F.when(F.col("label") == label, F.col(label)) for label in LABELS)
    )
    log_odds = [(F.col(label) - true_log_prob).alias(label) for label in LABELS]
    return join_ground_truth(valid_docs, bronze, "model_version", *log_probs).select(
        "model_version", "n_docs", *log_odds
    )


def _loss_aggregates() -> list[Column]:
    """Build aggregates over log-odds rows for the ``_LossEvaluation`` fields that follow ``sharpness``.

    The first derivative of a document's loss is the mean of its log-odds under the calibrated probabilities, and
    the second derivative is their variance.
    """
    log_odds = [F.col(label) for label in LABELS]
    n_docs = F.col("n_docs")
    scaled_odds = [F.exp(F.col("sharpness") * value) for value in log_odds]
    normalizer = sum(scaled_odds)
    mean = (
        sum(weight * value for weight, value in zip(scaled_odds, log_odds)) / normalizer
    )
    mean_square = (
        sum(weight * value * value for weight, value in zip(scaled_odds, log_odds))
        / normalizer
    )
    per_document = (F.log(normalizer), mean, mean_square - mean * mean)
    return [
        *(F.sum(n_docs * value) / F.sum(n_docs) for value in per_document),
        F.sum(n_docs),
    ]


def _evaluate_loss(
    trials: DataFrame, aggregates: list[Column]
) -> list[tuple[str, _LossEvaluation]]:
    """Evaluate the loss on log-odds rows for every model version and ``sharpness`` in one pass."""
    max_rows = MAX_VERSIONS * len(_FIRST_TEMPERATURES)
    rows = (
        trials.groupBy("model_version", "sharpness").agg(*aggregates).take(max_rows + 1)
    )
    if len(rows) > max_rows:
        raise ValueError(
            f"cannot calibrate more than {MAX_VERSIONS} model versions at once"
        )
    return [(version, _LossEvaluation(*values)) for version, *values in rows]


def _best_evaluation(evaluations: list[_LossEvaluation]) -> _LossEvaluation:
    """Return the evaluation with the smallest absolute slope, which is adjacent to the convex loss's minimum.

    Ties, as with a constant loss, go to the ``sharpness`` closest to 1.
    """
    return min(
        evaluations,
        key=lambda evaluation: (abs(evaluation.slope), abs(evaluation.sharpness - 1)),
    )


def _next_candidates(evaluations: list[_LossEvaluation]) -> set[float]:
    """Return Newton and bisection candidates in the interval bracketing the minimum, or an empty set when done."""
    lower_bounds = [
        evaluation.sharpness for evaluation in evaluations if evaluation.slope < 0
    ]
    upper_bounds = [
        evaluation.sharpness for evaluation in evaluations if evaluation.slope > 0
    ]
    best = _best_evaluation(evaluations)
    if (
        not lower_bounds
        or not upper_bounds
        or abs(best.slope) <= _TOLERANCE * best.curvature
    ):
        return set()
    low, high = max(lower_bounds), min(upper_bounds)
    newton = best.sharpness - best.slope / best.curvature if best.curvature > 0 else low
    return {
        candidate
        for candidate in (newton, (low + high) / 2)
        if low < candidate < high and high - low > _TOLERANCE
    }


def fit_temperatures(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find the temperature that minimizes log loss per model version, and report the loss before and after scaling.

    The ground-truth join runs once. Each search iteration is a single aggregation over its result,
    shared by all versions.
    """
    spark = documents.sparkSession
    log_odds = materialize(_log_odds_vs_label(documents, bronze))
    aggregates = _loss_aggregates()
    evaluations: dict[str, list[_LossEvaluation]] = {}
    trials = log_odds.withColumn(
        "sharpness",
        F.explode(F.lit([1 / temperature for temperature in _FIRST_TEMPERATURES])),
    )
    while True:
        for version, evaluation in _evaluate_loss(trials, aggregates):
            evaluations.setdefault(version, []).append(evaluation)
        candidates = [
            (version, candidate)
            for version, history in evaluations.items()
            for candidate in _next_candidates(history)
        ]
        if not candidates:
            break
        columns = dict(zip(("model_version", "sharpness"), zip(*candidates)))
        candidates_df = create_small_dataframe(
            spark, columns, "model_version string, sharpness double"
        )
        trials = log_odds.join(F.broadcast(candidates_df), "model_version")

    best_evaluations = [_best_evaluation(history) for history in evaluations.values()]
    baseline_losses = [
        next(evaluation.loss for evaluation in history if evaluation.sharpness == 1)
        for history in evaluations.values()
    ]
    columns = {
        "model_version": list(evaluations),
        "n_judged": [evaluation.n_judged for evaluation in best_evaluations],
        "temperature": [1 / evaluation.sharpness for evaluation in best_evaluations],
        "loss_before": baseline_losses,
        "loss_after": [
            min(evaluation.loss, loss)
            for evaluation, loss in zip(best_evaluations, baseline_losses)
        ],
    }
    metrics_ddl = "temperature double, loss_before double, loss_after double"
    return create_small_dataframe(
        spark, columns, f"model_version string, n_judged long, {metrics_ddl}"
    )
