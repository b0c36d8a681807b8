"""Test model promotion and the training artifacts read by downstream tools."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moodmill.jobs import training
from moodmill.operators.features import Featurizer
from moodmill.plans import training as training_queries
from moodmill.schemas import BRONZE_COMMENTS
from moodmill.sources.files import Folder
from moodmill.sources.models import load_model, save_model, training_history
from tests.support import (
    collect_column,
    list_parquet_files,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def bronze_path(path):
    """Write comments with 10% label noise, using words outside the shared test model's vocabulary."""
    pairs = [("superb", "positivo"), ("dreadful", "negativo")]
    comments = [
        (n, pairs[n % 2][0], pairs[(n + (n < 10)) % 2][1], None) for n in range(100)
    ]
    return write_parquet(path("bronze"), BRONZE_COMMENTS, comments)


@pytest.fixture
def retrain(spark, path, bronze_path, model):
    save_model(spark, model, path("models"))
    return lambda *args: training.retrain(
        spark, bronze_path, path("models"), path("metrics"), *args
    )


def test_candidate_is_promoted_only_if_it_meets_target(spark, path, retrain):
    original_files = list_parquet_files(path("models/v1.0.0"))
    assert collect_tuples(retrain("v2", 0.95), "model_version", "is_current") == [
        ("v1.0.0", True),
        ("v2", False),
    ]
    assert load_model(spark, path("models")).version == "v1.0.0"
    assert collect_tuples(retrain("v2", 0.85), "accuracy", "is_current") == [
        (0.5, False),
        (0.9, True),
    ]
    assert (
        load_model(spark, path("models")).version == "v2"
        and list_parquet_files(path("models/v1.0.0")) == original_files
    )
    assert collect_tuples(retrain("v2"), "model_version", "is_current") == [
        ("v2", True)
    ]
    assert json.loads(Path(path("metrics/v2.json")).read_text())["train_rows"] == 80


def test_failed_retraining_keeps_current_model(spark, path, retrain, monkeypatch):
    monkeypatch.setattr(training, "write_metrics", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        retrain("v2")
    assert load_model(spark, path("models")).version == "v1.0.0"


def test_rerun_overwrites_metrics_and_silver(spark, path, bronze_path):
    for version in ("v1", "v2"):
        training.train_and_evaluate(
            spark,
            bronze_path,
            path("models"),
            path("run.json"),
            Featurizer(),
            version=version,
        )
        training.build_silver(spark, bronze_path, path("silver"), Featurizer())
    metrics = json.loads(Path(path("run.json")).read_text())
    assert list(metrics) == [
        "model_version",
        "f1_score",
        "accuracy",
        "trained_at",
        "train_rows",
        "test_rows",
    ]
    assert (
        metrics["model_version"] == "v2"
        and pq.read_table(path("silver")).num_rows == 100
    )
    assert sorted(
        collect_column(training_history(spark, path("models")).read(), "model_version")
    ) == ["v1", "v2"]


def test_self_trained_model_is_saved(spark, path, data_dir, monkeypatch):
    monkeypatch.setattr(
        training_queries, "scratch_folder", lambda *_: Folder(spark, path("work"))
    )
    report_df = training_queries.self_train_on_feed(spark, data_dir)
    n_labelled = training.read_labelled(
        spark, f"{data_dir}/bronze_comments.parquet"
    ).count()
    n_pseudo_labelled = sum(
        collect_column(report_df.filter("round_no = 2"), "n_confident")
    )
    assert (
        load_model(spark, path("work/models"), "v1.1.0").counts.total_rows
        == n_labelled + n_pseudo_labelled
    )
