"""Jobs that build features and train models from bronze comments."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.functions.draws import DEFAULT_SEED
from moodmill.functions.labels import LABELS, hand_label
from moodmill.functions.times import format_iso_timestamp
from moodmill.jobs.quarantine import get_quarantine_table
from moodmill.operators.classifier import DEFAULT_VERSION, SentimentModel, fit_model
from moodmill.operators.comments import (
    TRAIN_FRACTION,
    split_fixed_holdout,
    filter_labelled_comments,
    filter_invalid_comments,
    with_random_split,
)
from moodmill.operators.evaluation import accuracy_and_f1, class_report
from moodmill.operators.features import Featurizer, TrainingCounts, with_tfidf
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.operators.versions import F1_TARGET
from moodmill.sources.bronze import read_bronze
from moodmill.sources.models import (
    load_model,
    release_model,
    save_model,
    training_history,
    version_folder,
    write_metrics,
)
from moodmill.sources.table import Table

logger = logging.getLogger(__name__)

SILVER_SCHEMA = (
    "id long, label string, text_clean string, tokens array<string>, "
    "features array<struct<bucket:int,tf:int,tfidf:double>>"
)


def read_labelled(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the bronze comments that are valid for training, partitioned to use all cores."""
    return ensure_min_partitions(
        filter_labelled_comments(read_bronze(spark, bronze_path))
    )


def _record_metrics(
    model: SentimentModel, test: DataFrame, path: str, labels: Sequence[str] = LABELS
) -> DataFrame:
    metrics = accuracy_and_f1(model.score(test, "texto"), labels=labels).select(
        F.lit(model.version).alias("model_version"),
        "f1_score",
        "accuracy",
        format_iso_timestamp(F.current_timestamp()).alias("trained_at"),
        F.lit(model.counts.total_rows).alias("train_rows"),
        "test_rows",
    )
    return write_metrics(metrics, path)


def train_and_evaluate(
    spark: SparkSession,
    bronze_path: str,
    models_path: str,
    metrics_path: str,
    featurizer: Featurizer,
    *,
    version: str = DEFAULT_VERSION,
    smoothing: float = 1.0,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Fit a model on a random training split of bronze, save it, and evaluate it on the test split.

    Each comment is tokenized once, for either training or testing. Comments without text or a valid label are
    quarantined next to the model. Returns the metrics written to the JSON file at ``metrics_path``.
    """
    bronze = read_bronze(spark, bronze_path)
    comments = with_random_split(
        ensure_min_partitions(filter_labelled_comments(bronze, labels)),
        train_fraction,
        seed,
    )
    invalid = filter_invalid_comments(bronze, labels)
    quarantine = get_quarantine_table(
        invalid, f"{version_folder(models_path, version)}/model", "bronze"
    )
    model, n_invalid = concurrently(
        spark,
        lambda: fit_model(
            comments.filter("split = 'train'"), featurizer, version, smoothing
        ),
        lambda: quarantine.replace(invalid),
    )
    save_model(spark, model, models_path)
    metrics = _record_metrics(
        model, comments.filter("split = 'test'"), metrics_path, labels
    )
    training_history(spark, models_path).append(metrics)
    logger.info(
        "Trained model %s on %d comments and set %d aside",
        version,
        model.counts.total_rows,
        n_invalid,
    )
    return metrics


def retrain(
    spark: SparkSession,
    bronze_path: str,
    models_path: str,
    metrics_path: str,
    version: str,
    f1_target: float = F1_TARGET,
) -> DataFrame:
    """Fit a candidate with the serving model's settings, evaluate both, and release the candidate if it passes.

    To pass, its F1 on the fixed holdout must reach both the target and the serving model's F1. The release is the
    last step, so a rejected candidate or an interrupted run does not affect scoring. Each version's metrics are written
    to ``<metrics_path>/<version>.json``, then read back and returned with ``is_current``. If ``version`` is already
    serving, it is only re-evaluated.
    """
    serving = load_model(spark, models_path)
    train, test = split_fixed_holdout(read_labelled(spark, bronze_path))
    if version == serving.version:
        return _record_metrics(
            serving, test, f"{metrics_path}/{version}.json"
        ).withColumn("is_current", F.lit(True))
    candidate = fit_model(train, serving.featurizer, version, serving.smoothing)
    save_model(spark, candidate, models_path)
    old_metrics, new_metrics = concurrently(
        spark,
        lambda: _record_metrics(
            serving, test, f"{metrics_path}/{serving.version}.json"
        ),
        lambda: _record_metrics(candidate, test, f"{metrics_path}/{version}.json"),
    )
    training_history(spark, models_path).append(new_metrics)
    old_f1 = old_metrics.first().f1_score
    new_f1 = new_metrics.first().f1_score
    current_version = (
        version
        if new_f1 is not None and new_f1 >= max(f1_target, old_f1)
        else serving.version
    )
    release_model(spark, models_path, current_version)
    logger.info(
        "F1 of %s is %s against %s; %s is in service",
        version,
        new_f1,
        old_f1,
        current_version,
    )
    return old_metrics.union(new_metrics).withColumn(
        "is_current", F.col("model_version") == current_version
    )


def train_on_all(
    spark: SparkSession,
    bronze_path: str,
    models_path: str,
    featurizer: Featurizer,
    version: str = DEFAULT_VERSION,
) -> SentimentModel:
    """Fit and save a model on all labelled comments, with no holdout."""
    model = fit_model(read_labelled(spark, bronze_path), featurizer, version)
    save_model(spark, model, models_path)
    return model


def train_with_class_report(
    spark: SparkSession,
    bronze_path: str,
    models_path: str,
    featurizer: Featurizer,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Fit a model and save it alongside a JSON report of its per-class metrics on the fixed holdout."""
    train, test = split_fixed_holdout(read_labelled(spark, bronze_path))
    model = fit_model(train, featurizer, version)
    save_model(spark, model, models_path)
    report = class_report(model.score(test, "texto"))
    output = Table.like(
        report,
        f"{version_folder(models_path, version)}/class_report",
        file_format="json",
    )
    output.replace(report)
    return output.read()


def build_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, featurizer: Featurizer
) -> DataFrame:
    """Overwrite the silver table with tokens and sparse TF-IDF features for each comment with non-null text.

    IDF weights are computed from the labelled comments, so the features match those a model would see.
    """
    training = featurizer.transform(read_labelled(spark, bronze_path), "texto")
    idf = TrainingCounts.of(training, featurizer.n_buckets).idf
    comments = ensure_min_partitions(
        read_bronze(spark, bronze_path).filter("texto IS NOT NULL")
    )
    weighted = with_tfidf(featurizer.transform(comments, "texto"), idf)
    tf = F.unwrap_udt("tf")
    tfidf = F.unwrap_udt("features")
    features = F.arrays_zip(tf["indices"], tf["values"], tfidf["values"])
    silver = Table(spark, silver_path, SILVER_SCHEMA)
    silver.replace(
        weighted.withColumns({"label": hand_label("sentimiento"), "features": features})
    )
    return silver.read()
