"""Tests for sketches, temperature scaling and themes, using synthetic inputs with known results."""

import math
import random

import pytest

from moodmill.operators.calibration import fit_temperatures
from moodmill.operators.sketches import distinct_per_day, frequent_words
from moodmill.schemas import BRONZE_COMMENTS, PREDICTIONS
from tests.support import document, create_dataframe, collect_tuples


@pytest.fixture
def many_words(spark):
    """Return 200,000 single-word documents: 1% 'common', 0.6% 'often', 0.2% 'seldom', and the rest unique."""
    word_expr = """CASE WHEN id % 1000 < 10 THEN 'common' WHEN id % 1000 < 16 THEN 'often'
                   WHEN id % 1000 < 18 THEN 'seldom' ELSE 'word' || id END"""
    ts_expr = "timestamp_seconds(id DIV 100000 * 86400)"
    return spark.range(200_000).selectExpr(
        "'neutral' AS prediction",
        f"{word_expr} AS text_clean",
        f"{ts_expr} AS ingested_at",
    )


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_capacity(many_words):
    estimates = dict(collect_tuples(frequent_words(many_words, []), "word", "est_uses"))
    assert estimates == pytest.approx({"common": 2000, "often": 1200}, abs=200)


def test_distinct_counts_are_within_tolerance_when_sketch_is_saturated(many_words):
    estimates = {
        day: counts for day, *counts in collect_tuples(distinct_per_day(many_words))
    }
    assert estimates["all"] == pytest.approx([200_000, 196_403, 196_403], rel=0.05)
    assert estimates["1970-01-02"] == pytest.approx([100_000, 98_203, 98_203], rel=0.05)


def test_fit_temperatures_handles_bounds_interior_optimum_and_uniform_scores(spark):
    bronze_df = create_dataframe(spark, BRONZE_COMMENTS, [(1, "x", "positivo", None)])
    correct = (0.8, 0.1, 0.1)
    incorrect = (0.1, 0.8, 0.1)
    uniform = (0.2, 0.2, 0.2)
    versions = {
        "always right": [correct],
        "always wrong": [incorrect],
        "half right": [correct, incorrect],
        "even": [uniform],
    }
    predictions = [
        {"comment_id": 1, "text_original": "x", "model_version": version}
        | {
            "probabilities": dict(
                zip(("positivo", "negativo", "neutral"), probabilities)
            )
        }
        for version, probability_vectors in versions.items()
        for probabilities in probability_vectors
    ]
    temperatures_df = fit_temperatures(
        create_dataframe(spark, PREDICTIONS, predictions), bronze_df
    )
    # At 50% accuracy, odds of 8:1:1 should calibrate to 2:1:1.
    expected = {
        "always right": 0.5,
        "always wrong": 20,
        "half right": math.log(8) / math.log(2),
        "even": 1,
    }
    assert dict(
        collect_tuples(temperatures_df, "model_version", "temperature")
    ) == pytest.approx(expected, rel=1e-9)
    assert (
        collect_tuples(
            fit_temperatures(create_dataframe(spark, PREDICTIONS, []), bronze_df)
        )
        == []
    )


def create_complaints_df(spark, texts):
    complaints = [
        document(n, prediction="negativo", text_clean=text)
        for n, text in enumerate(texts)
    ]
    return create_dataframe(
        spark,
        PREDICTIONS,
        [*complaints, document(10**6, prediction="positivo", text_clean="lovely")],
    )
