"""Persistence for models and their metrics. The models directory has one subdirectory per version."""

import json
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.operators.classifier import DEFAULT_VERSION, SentimentModel
from moodmill.operators.features import Featurizer, TrainingCounts
from moodmill.sources.files import Folder
from moodmill.sources.inputs import create_small_dataframe
from moodmill.sources.table import RefreshedTable, Table

# A model is stored as one row. Counts are saved instead of weights to support incremental training.
_MODEL_SCHEMA = (
    "model_version string, smoothing double, stop_words array<string>, folds_accents boolean, "
    "labels array<string>, n_rows array<long>, term_counts array<array<long>>, doc_freq array<long>"
)
# Each release writes its version to a new numbered file, so an interrupted release leaves the previous one active.
_RELEASES = "_releases"


def version_folder(models_path: str, version: str) -> str:
    """Validate the version name and return the directory for its model and reports."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.+-]*", version):
        raise ValueError(f"{version!r} cannot name a model version")
    return f"{models_path}/{version}"


def model_table(spark: SparkSession, models_path: str, version: str) -> Table:
    """Return the table that stores a model version."""
    return RefreshedTable(
        spark, f"{version_folder(models_path, version)}/model", _MODEL_SCHEMA
    )


def has_model(spark: SparkSession, models_path: str, version: str) -> bool:
    """Return whether the model version has been fully saved."""
    return model_table(spark, models_path, version).exists()


def model_row(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """Serialize a model to a single-row DataFrame."""
    fields = {
        "model_version": model.version,
        "smoothing": model.smoothing,
        "stop_words": model.featurizer.stop_words,
        "folds_accents": model.featurizer.folds_accents,
        "labels": model.labels,
        "n_rows": model.counts.n_rows,
        "term_counts": list(model.counts.term_counts),
        "doc_freq": model.counts.doc_freq,
    }
    return create_small_dataframe(
        spark, {name: [value] for name, value in fields.items()}, _MODEL_SCHEMA
    )


def save_model(spark: SparkSession, model: SentimentModel, models_path: str) -> None:
    """Save a model under its version, overwriting only that version's model."""
    model_table(spark, models_path, model.version).replace(model_row(spark, model))


def current_version(spark: SparkSession, models_path: str) -> str:
    """Return the active version: the latest release, or the default if there are no releases."""
    releases_dir = Folder(spark, f"{models_path}/{_RELEASES}")
    return next(
        filter(None, map(releases_dir.read_line, reversed(releases_dir.names()))),
        DEFAULT_VERSION,
    )


def release_model(spark: SparkSession, models_path: str, version: str) -> None:
    """Promote a saved model to be the active version."""
    if not has_model(spark, models_path, version):
        raise FileNotFoundError(
            f"model version {version} does not exist in {models_path}"
        )
    releases_dir = Folder(spark, f"{models_path}/{_RELEASES}")
    releases_dir.write_line(
        f"{max(map(int, releases_dir.names()), default=0) + 1:08d}", version
    )


def load_model(
    spark: SparkSession, models_path: str, version: str | None = None
) -> SentimentModel:
    """Load a model with its labels and text preprocessing settings. Defaults to the active version."""
    version = version or current_version(spark, models_path)
    table = model_table(spark, models_path, version)
    if not table.exists():
        raise FileNotFoundError(
            f"model version {version} does not exist in {models_path}"
        )
    [row] = table.read().collect()
    counts = TrainingCounts(
        tuple(row.labels), *map(np.array, (row.n_rows, row.term_counts, row.doc_freq))
    )
    featurizer = Featurizer(tuple(row.stop_words), counts.n_buckets, row.folds_accents)
    return SentimentModel(featurizer, counts, row.model_version, row.smoothing)


def training_history(spark: SparkSession, models_path: str) -> Table:
    """Return the JSON Lines table of metrics for all training runs."""
    return Table(
        spark,
        f"{models_path.rstrip('/')}_runs",
        schemas.TRAINING_RUNS,
        file_format="json",
    )


def write_metrics(metrics_df: DataFrame, path: str) -> DataFrame:
    """Write a run's single metrics row to a JSON file and return a DataFrame that reads it back."""
    parent_dir, _, file_name = (path if "/" in path else f"./{path}").rpartition("/")
    [row] = metrics_df.collect()
    Folder(metrics_df.sparkSession, parent_dir).write_line(
        file_name, json.dumps(row.asDict())
    )
    return metrics_df.sparkSession.read.json(path, schemas.TRAINING_RUNS)
