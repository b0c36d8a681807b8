import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, StringIndexer
from pyspark.ml.functions import vector_to_array

from moodmill.jobs.training import train_and_evaluate
from moodmill.operators.classifier import fit_model
from moodmill.operators.comments import filter_labelled_comments
from moodmill.operators.comparisons import compare_with_regression
from moodmill.operators.evaluation import accuracy_and_f1, class_report
from moodmill.operators.explanations import explain_texts
from moodmill.operators.features import N_BUCKETS, Featurizer, with_bucket
from moodmill.plans import common
from moodmill.schemas import BRONZE_COMMENTS
from moodmill.sources.inputs import read_stop_words
from moodmill.sources.models import load_model, save_model
from moodmill.sources.table import Table
from tests import brute_force
from tests.support import (
    TRAINING_COMMENTS,
    create_dataframe,
    collect_dicts,
    collect_tuples,
    write_parquet,
)


def fit(spark, rows):
    return fit_model(
        create_dataframe(spark, "texto string, label string", rows), Featurizer()
    )


def score_text(spark, model, text):
    return collect_dicts(
        model.score(create_dataframe(spark, "text string", [(text,)]), "text")
    )[0]


def test_single_pass_fit_matches_mllib_pipeline(spark, data_dir):
    labelled_df = common.read_labelled_comments(spark, data_dir)
    featurizer = common.featurizer(spark, data_dir)
    features_df = featurizer.transform(labelled_df, "texto")
    estimators = [
        StringIndexer(inputCol="label", outputCol="class"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(labelCol="class", smoothing=0.5),
    ]
    mllib_model = Pipeline(stages=estimators).fit(features_df)
    model = fit_model(labelled_df, featurizer, smoothing=0.5)
    indexer, idf, naive_bayes = mllib_model.stages
    assert list(model.labels) == indexer.labels
    np.testing.assert_allclose(model.counts.idf, idf.idf.toArray())
    np.testing.assert_allclose(model.log_prior, naive_bayes.pi.toArray())
    np.testing.assert_allclose(model.log_likelihood, naive_bayes.theta.toArray())
    expected = dict(
        collect_tuples(
            mllib_model.transform(features_df), "id", vector_to_array("probability")
        )
    )
    for comment_id, confidence, probabilities in collect_tuples(
        model.classify(features_df), "id", "confidence", "probabilities"
    ):
        assert list(probabilities.values()) == pytest.approx(
            expected[comment_id], abs=1e-9
        )
        assert confidence == max(probabilities.values())


def test_tokens_hash_to_expected_buckets(spark):
    expected = {
        "": 3420,
        "a": 8803,
        "ab": 3655,
        "abc": 7784,
        "good": 15128,
        "great": 16110,
        "terrible": 10076,
    }
    assert (
        dict(
            collect_tuples(
                with_bucket(
                    create_dataframe(spark, "token string", zip(expected)), N_BUCKETS
                )
            )
        )
        == expected
    )
    assert {token: brute_force.bucket(token) for token in expected} == expected


def test_labels_are_ordered_by_frequency_then_name(spark):
    assert fit(spark, [("x", label) for label in "zzzccbba"]).labels == (
        "z",
        "b",
        "c",
        "a",
    )


def test_idf_is_smoothed_and_blank_text_returns_priors(spark):
    model = fit(
        spark,
        [("good", "a"), ("good good", "a"), ("good", "b"), ("bad", "b"), ("bad", "b")],
    )
    weights = [
        model.counts.idf[brute_force.bucket(token)] for token in ("good", "unseen")
    ]
    assert weights == pytest.approx([math.log(6 / 4), math.log(6)])
    assert score_text(spark, model, " ")["probabilities"] == pytest.approx(
        {"b": 4 / 7, "a": 3 / 7}
    )


def test_breaks_ties_alphabetically_for_equally_frequent_classes(spark):
    scored = score_text(spark, fit(spark, [("good", "b"), ("bad", "a")]), "good bad")
    assert (scored["prediction"], scored["confidence"]) == ("a", 0.5)


def test_single_class_model_has_no_runner_up(spark):
    texts_df = create_dataframe(spark, "id long, text string", [(1, "good")])
    explanations_df = explain_texts(
        texts_df, fit(spark, [("good", "neutral")]), "id", "text"
    )
    assert collect_tuples(explanations_df) == [(1, "neutral", None, None, None)]


def test_regression_handles_missing_class_after_session_writes_tables(
    spark, path, model
):
    save_model(spark, model, path("models"))
    rows = [
        (n, *(("great", "positivo"), ("awful", "negativo"))[n % 2]) for n in range(20)
    ]
    comparison_df = compare_with_regression(
        create_dataframe(spark, "id long, texto string, label string", rows),
        Featurizer(),
    )
    assert collect_tuples(comparison_df) == [(16, 4, 1.0, 1.0, 1.0, 1.0)]


def test_fit_raises_without_labelled_comments(spark):
    with pytest.raises(ValueError, match="no labelled comments"):
        fit_model(
            filter_labelled_comments(
                create_dataframe(spark, BRONZE_COMMENTS, TRAINING_COMMENTS[6:])
            ),
            Featurizer(),
        )


def test_model_versions_are_saved_and_overwritten_independently(spark, path, model):
    model_v2 = replace(
        model, version="v2", smoothing=0.5, featurizer=Featurizer(folds_accents=True)
    )
    for saved in (model, replace(model_v2, smoothing=9.0), model_v2):
        save_model(spark, saved, path("models"))
    for saved in (model, model_v2):
        loaded = load_model(spark, path("models"), saved.version)
        assert (loaded.version, loaded.featurizer, loaded.labels) == (
            saved.version,
            saved.featurizer,
            saved.labels,
        )
        np.testing.assert_array_equal(loaded.log_likelihood, saved.log_likelihood)
    with pytest.raises(FileNotFoundError, match="version v3 does not exist"):
        load_model(spark, path("models"), "v3")
    with pytest.raises(ValueError, match="cannot name a model version"):
        load_model(spark, path("models"), "../v2")


def test_training_appends_json_run_record_and_quarantines_invalid_comments(spark, path):
    bronze_path = write_parquet(path("bronze"), BRONZE_COMMENTS, TRAINING_COMMENTS)
    for fraction in (0.5, 1.0):
        train_and_evaluate(
            spark,
            bronze_path,
            path("models"),
            path("metrics"),
            Featurizer(),
            train_fraction=fraction,
        )
    runs = [
        json.loads(file.read_text())
        for file in Path(path("models_runs")).glob("*.json")
    ]
    expected_keys = {
        "model_version",
        "f1_score",
        "accuracy",
        "trained_at",
        "train_rows",
        "test_rows",
    }
    assert [(set(run), run["train_rows"] + run["test_rows"]) for run in runs] == [
        (expected_keys, 6)
    ] * 2
    quarantine_table = Table(
        spark, path("models/v1.0.0/model_quarantine/bronze"), BRONZE_COMMENTS
    )
    assert sorted(collect_tuples(quarantine_table.read())) == TRAINING_COMMENTS[6:]


def test_f1_is_weighted_by_class_support(spark):
    pairs = [("positivo", "positivo")] * 2 + [
        (label, "negativo") for label in ("positivo", "negativo", "neutral")
    ]
    predictions_df = create_dataframe(spark, "label string, prediction string", pairs)
    assert collect_tuples(accuracy_and_f1(predictions_df)) == [
        pytest.approx((5, 0.6, 0.58))
    ]


def test_class_report_zero_fills_missing_classes(spark):
    report = collect_tuples(
        class_report(
            create_dataframe(
                spark, "label string, prediction string", [("positivo", "positivo")]
            )
        )
    )
    zeros = (0, 0, 0, 0, 0.0, 0.0, 0.0)
    assert report == [
        ("positivo", 1, 1, 0, 0, 1.0, 1.0, 1.0),
        ("negativo", *zeros),
        ("neutral", *zeros),
    ]


def test_stop_words_default_to_spark_english_and_spanish_lists(spark):
    assert {"the", "not", "el", "sin"} <= set(read_stop_words(spark))
