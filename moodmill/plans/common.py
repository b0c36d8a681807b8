"""Shared helpers for queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.labels import class_probabilities
from moodmill.jobs.training import read_labelled, train_on_all
from moodmill.operators.classifier import SentimentModel, fit_model
from moodmill.operators.features import Featurizer
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.sources.files import Folder
from moodmill.sources.inputs import input_path, read_input, read_stop_words
from moodmill.sources.models import load_model


def bronze_path(data_dir: str) -> str:
    """Return the path to the bronze comments table, for jobs that take a path."""
    return input_path(data_dir, "bronze_comments")


def predictions_path(data_dir: str) -> str:
    """Return the path to the predictions table, for jobs that take a path."""
    return input_path(data_dir, "predictions")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ingested comments from the bronze table."""
    return read_input(spark, data_dir, "bronze_comments")


def read_labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze comments that have text and a valid ground-truth ``label``."""
    return read_labelled(spark, bronze_path(data_dir))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored predictions."""
    return read_input(spark, data_dir, "predictions")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored predictions with enough partitions for compute-heavy text processing."""
    return ensure_min_partitions(read_documents(spark, data_dir))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded lines of the live feed, including duplicate deliveries."""
    return read_input(spark, data_dir, "comment_stream")


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop words for all languages from the data directory."""
    return read_stop_words(spark, input_path(data_dir, "stop_words"))


def featurizer(spark: SparkSession, data_dir: str) -> Featurizer:
    """Create a featurizer with default settings and the data directory's stop words."""
    return Featurizer(stop_words(spark, data_dir))


def fitted_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Fit a model on all labelled comments."""
    return fit_model(
        read_labelled_comments(spark, data_dir), featurizer(spark, data_dir)
    )


def fit_and_reload_model(
    spark: SparkSession, data_dir: str, work_dir: Folder
) -> SentimentModel:
    """Fit a model on all labelled comments, save it, and reload it as a scoring job would."""
    trained = train_on_all(
        spark, bronze_path(data_dir), work_dir / "models", featurizer(spark, data_dir)
    )
    return load_model(spark, work_dir / "models", trained.version)


def flatten_probabilities(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, flattening the ``probabilities`` map into one column per class."""
    map_index = columns.index("probabilities")
    return df.select(
        *columns[:map_index], *class_probabilities(), *columns[map_index + 1 :]
    )
