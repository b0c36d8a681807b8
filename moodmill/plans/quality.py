"""Queries that evaluate model quality from stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs.reporting import queue_for_review
from moodmill.operators.calibration import confidence_bands, fit_temperatures
from moodmill.operators.comments import filter_labelled_comments
from moodmill.operators.listing import sample_per_class
from moodmill.operators.sketches import confidence_quantiles
from moodmill.operators.stats import weekly_drift
from moodmill.operators.versions import (
    accuracy_by_version,
    agreement_by_upgrade,
    auc_by_version,
    confusion_by_version,
    model_cards,
)
from moodmill.plans.common import bronze, bronze_path, read_documents, predictions_path
from moodmill.sources.inputs import read_input
from moodmill.sources.scratch import scratch_folder


def stored_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy and weighted F1 against the ground-truth labels.

    Only documents that match a labelled bronze comment on both id and text are evaluated.
    """
    return accuracy_by_version(read_documents(spark, data_dir), bronze(spark, data_dir))


def stored_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model version.

    Returns one row per version, true ``label`` and stored ``prediction``. Shares sum to 1 per version and label.
    """
    return confusion_by_version(
        read_documents(spark, data_dir), bronze(spark, data_dir)
    )


def stored_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model version and class.

    Returns one row per version and ``label``, evaluated on labelled documents. An ``auc`` of 0.5 is chance
    level and 1 is perfect.
    """
    return auc_by_version(read_documents(spark, data_dir), bronze(spark, data_dir))


def version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts, labelled or not, whose predicted class changed between successive model versions.

    Returns one row per version pair. Low ``agreement`` means a trend may reflect a model upgrade rather than a
    real shift in sentiment.
    """
    return agreement_by_upgrade(read_documents(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored confidence with observed accuracy, per model version and confidence band.

    Bands are 0.1 wide. A ``hit_rate`` below ``mean_confidence`` indicates that the version is overconfident.
    """
    return confidence_bands(read_documents(spark, data_dir), bronze(spark, data_dir))


def fit_confidence_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature scaling parameter to calibrate each model version's probabilities.

    Raising probabilities to the power ``1 / temperature`` and renormalizing minimizes log loss on the
    ground-truth labels. Predicted classes are unchanged. A value above 1 indicates overconfidence.
    """
    return fit_temperatures(read_documents(spark, data_dir), bronze(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per model version and class.

    Confidence values outside [0, 1] are excluded. ``n_docs`` is exact.
    """
    return confidence_quantiles(read_documents(spark, data_dir))


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's training metrics, usage, and whether it met the F1 target.

    Uses the latest training run per version. Versions with no predictions or no training record are also
    included.
    """
    return model_cards(
        read_input(spark, data_dir, "training_runs"), read_documents(spark, data_dir)
    )


def class_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of the predicted class distribution from the training label distribution.

    ``drift`` is the total variation distance: the fraction of a week's documents that would have to change
    class for the two distributions to match.
    """
    return weekly_drift(
        read_documents(spark, data_dir),
        filter_labelled_comments(bronze(spark, data_dir)),
    )


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 100 predictions per class for manual review.

    ``weight`` is the number of documents each sampled row represents, for extrapolating results to the full store.
    """
    return sample_per_class(read_documents(spark, data_dir))


def route_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept stored predictions that meet the confidence threshold for 90% precision and queue the rest for review.

    Returns one row per document. ``threshold`` is derived from ground-truth labels per model version and class.
    """
    output_path = scratch_folder(spark, "review").path
    routed = queue_for_review(
        spark, predictions_path(data_dir), bronze_path(data_dir), output_path
    )
    return routed.select("storage_id", "threshold", "route")
