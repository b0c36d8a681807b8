"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date

import pytest

from moodmill.jobs.reporting import queue_for_review
from moodmill.operators import audits, stats, versions, vocabulary
from moodmill.operators.calibration import confidence_bands
from moodmill.operators.comparisons import compare_by_novelty
from moodmill.operators.features import Featurizer
from moodmill.operators.self_training import self_train
from moodmill.schemas import BRONZE_COMMENTS, COMMENT_STREAM, PREDICTIONS, TRAINING_RUNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_column,
    document,
    create_dataframe,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def stored(spark):
    """Return a factory that builds a predictions DataFrame from field dicts, with IDs starting at 0."""
    return lambda *rows: create_dataframe(
        spark, PREDICTIONS, [document(n, **fields) for n, fields in enumerate(rows)]
    )


def make_june_document(prediction, text=None, day=1, **fields):
    """Return the fields of a document ingested in June 2026. June 1 is a Monday."""
    return {
        "prediction": prediction,
        "text_clean": text,
        "ingested_at": parse_timestamp(f"2026-06-{day:02d}"),
        **fields,
    }


def june_date(day):
    return date(2026, 6, day)


def assert_rows_match(df, *expected):
    assert_same_rows(collect_tuples(df), expected)


def test_trend_fills_missing_dates_and_uses_seven_day_rolling_window(stored):
    trend_df = stats.sentiment_trend(
        stored(
            make_june_document("positivo"),
            make_june_document("neutral"),
            make_june_document("negativo", day=8),
        )
    )
    empty_days = [(june_date(day), 0, 0, 0, None, 0.5) for day in range(2, 8)]
    assert_rows_match(
        trend_df,
        (june_date(1), 1, 0, 1, 0.5, 0.5),
        *empty_days,
        (june_date(8), 0, 1, 0, -1.0, -1.0),
    )


def test_drift_is_total_variation_distance(spark, stored):
    labelled_df = create_dataframe(
        spark, "label string", [("positivo",), ("negativo",)]
    )
    documents_df = stored(
        *[make_june_document("positivo")] * 3, make_june_document("neutral", day=7)
    )
    assert_rows_match(
        stats.weekly_drift(documents_df, labelled_df),
        (june_date(1), 4, 0.75, 0.0, 0.25, 0.5),
    )


def test_model_card_uses_latest_run_and_valid_confidences(spark, stored):
    runs_df = create_dataframe(
        spark,
        TRAINING_RUNS,
        [("v1", 0.9, 0.7, "2026-05-01", 8, 2), ("v1", 0.5, 0.7, "2026-05-02", 8, 2)],
    )
    scores = [("v1", 0.4), ("v1", 0.8), ("v1", 80.0), ("v2", None), (None, 0.5)]
    documents_df = stored(
        *(
            make_june_document("neutral", model_version=version, confidence=value)
            for version, value in scores
        )
    )
    assert_rows_match(
        versions.model_cards(runs_df, documents_df),
        (
            "v1",
            parse_timestamp("2026-05-02"),
            0.5,
            0.7,
            False,
            3,
            0.6,
            parse_timestamp("2026-06-01"),
        ),
        ("v2", None, None, None, None, 1, None, parse_timestamp("2026-06-01")),
    )


def test_audit_reports_each_rule_violation(stored):
    probs = {"positivo": 0.6, "negativo": 0.3, "neutral": 0.1}
    scores = {"confidence": 0.6, "probabilities": probs, "model_version": "v1"}
    valid_document = make_june_document(
        "positivo", "a", comment_id=1, text_original="a", **scores
    )
    overrides = [
        {},
        {"model_version": None},
        {"prediction": "POSITIVO"},
        {"confidence": 60.0},
        {"probabilities": {"positivo": 0.6}},
        {"probabilities": {**probs, "neutral": 0.2}},
        {"prediction": "negativo"},
    ]
    violations = collect_tuples(
        audits.find_problems(
            stored(*({**valid_document, **override} for override in overrides))
        )
    )
    assert sorted(
        (int(storage_id, 16), problem) for storage_id, problem in violations
    ) == [
        (1, "missing_field"),
        (2, "unknown_class"),
        (3, "confidence_not_largest"),
        (3, "confidence_range"),
        (4, "incomplete_probabilities"),
        (5, "probability_sum"),
        (6, "prediction_not_likeliest"),
    ]


def test_coverage_matches_on_both_id_and_text(spark, stored):
    comments = [(n, "text", None, "2026-06-01T23:00:00") for n in range(4)]
    comments += [(4, None, None, None), (5, "x", None, "unreadable")]
    scored_keys = [(0, "text"), (0, "text"), (1, "other"), (2, "text")]
    documents_df = stored(
        *(
            {"comment_id": comment_id, "text_original": text}
            for comment_id, text in scored_keys
        )
    )
    coverage_df = audits.coverage_by_day(
        create_dataframe(spark, BRONZE_COMMENTS, comments), documents_df
    )
    assert_rows_match(coverage_df, ("2026-06-01", 4, 2, 1, 0.5), ("", 1, 1, 0, 0.0))


def test_version_agreement_uses_numeric_order_and_latest_predictions(stored):
    predictions = [
        ("a", "v0.9.0", "negativo"),
        ("a", "v0.9.0", "positivo"),
        ("a", "v0.10.0", "positivo"),
        ("b", "v0.10.0", "negativo"),
        ("b", "v0.9.0", "positivo"),
        ("c", "v0.9.0", "neutral"),
        ("c", "v0.10.0", "positivo"),
        ("d", "v0.9.0", "neutral"),
    ]
    documents_df = stored(
        *(
            make_june_document(label, text_original=text, model_version=version)
            for text, version, label in predictions
        )
    )
    assert_rows_match(
        versions.agreement_by_upgrade(documents_df),
        ("v0.9.0", "v0.10.0", 3, 2, 1, 1 / 3),
    )


def test_confidence_band_accuracy_uses_only_labelled_documents(spark, stored):
    bronze_df = create_dataframe(spark, BRONZE_COMMENTS, [(0, "a", "Positivo", None)])
    scores = [("positivo", 1.0, 0), ("neutral", 0.9, 0), ("neutral", 0.95, 1)]
    scores += [("neutral", 0.35, 1), ("neutral", 35.0, 0)]
    documents_df = stored(
        *(
            make_june_document(label, confidence=value, comment_id=n, text_original="a")
            for label, value, n in scores
        )
    )
    assert_rows_match(
        confidence_bands(documents_df, bronze_df),
        ("", 9, 3, 0.95, 2, 0.5),
        ("", 3, 1, 0.35, 0, None),
    )


def test_seen_and_unseen_texts_are_evaluated_separately(spark):
    # IDs 0, 5 and 10 form the test set. ID 0 duplicates a training text; one of the other two is misclassified.
    texts = {1: "good", 2: "bad", 0: "The good!", 5: "good good", 10: "bad bad"}
    rows = [
        (comment_id, text, "negativo" if comment_id == 2 else "positivo")
        for comment_id, text in texts.items()
    ]
    comparison_df = compare_by_novelty(
        create_dataframe(spark, "id long, texto string, label string", rows),
        Featurizer(("the",)),
    )
    assert_rows_match(comparison_df, (False, 1, 1.0, 1.0), (True, 2, 0.5, 2 / 3))


def test_collisions_count_tokens_sharing_a_hash_bucket(spark):
    even_tokens, odd_tokens = (
        [token for token in "abcdefghij" if brute_force.bucket(token) % 2 == parity]
        for parity in (0, 1)
    )
    token_counts_df = create_dataframe(
        spark,
        "token string, n_uses long",
        [(even_tokens[0], 1), (even_tokens[1], 2), (odd_tokens[0], 7)],
    )
    assert_rows_match(
        vocabulary.count_collisions(token_counts_df, [1, 20]),
        (1, 3, 2, 2, 0.3),
        (20, 3, 3, 0, 0.0),
    )


def test_counts_unseen_tokens_and_lines_without_known_tokens(spark):
    texts = ["Good new new", "odd", "the", None]
    lines_df = create_dataframe(
        spark,
        COMMENT_STREAM,
        [
            (n, text, None, parse_timestamp("2026-06-01"))
            for n, text in enumerate(texts)
        ],
    )
    report_df = vocabulary.unseen_tokens_per_day(
        lines_df,
        create_dataframe(spark, "token string", [("good",)]),
        Featurizer(("the",)),
    )
    assert_rows_match(report_df, (june_date(1), 3, 4, 3, 2, 2, 0.75))


def test_self_training_learns_new_token_from_pseudo_labels(spark):
    # 'superb' starts out of vocabulary, so the tie resolves to negativo. Co-occurring with 'good' makes it positivo.
    labelled_df = create_dataframe(
        spark,
        "texto string, label string",
        [("good", "positivo"), ("bad", "negativo")] * 50,
    )
    unlabelled_df = create_dataframe(
        spark, "value string", [("good superb",)] * 30 + [("superb",)]
    )
    _, report_df = self_train(
        labelled_df, unlabelled_df, Featurizer(), "v2", n_refits=1
    )
    assert_rows_match(
        report_df,
        (0, "positivo", 30, 30),
        (0, "negativo", 1, 0),
        (1, "positivo", 31, 31),
    )


def test_review_threshold_is_lowest_confidence_meeting_target_precision(spark, path):
    # Precision by threshold: 18/20 at 0.8, 18/21 at 0.7, 27/30 at 0.6 (meets the target again) and 27/31 at 0.5.
    bronze_path = write_parquet(
        path("bronze"),
        BRONZE_COMMENTS,
        [(0, "a", "negativo", None), (1, "a", "neutral", None)],
    )
    scores = (
        [(0.9, 1)] * 18
        + [(0.8, 0)] * 2
        + [(0.7, 0)]
        + [(0.6, 1)] * 9
        + [(0.5, 0), (60.0, 1)]
    )
    common_fields = {
        "text_original": "a",
        "prediction": "neutral",
        "model_version": "v1",
    }
    documents = [
        document(n, confidence=value, comment_id=key, **common_fields)
        for n, (value, key) in enumerate(scores)
    ]
    store_path = write_parquet(path("store"), PREDICTIONS, documents)
    queue_for_review(spark, store_path, bronze_path, path("review"), required_share=1)
    routed_df = queue_for_review(
        spark, store_path, bronze_path, path("review")
    ).orderBy("storage_id")
    assert collect_tuples(routed_df, "threshold", "route") == [(0.6, "accept")] * 30 + [
        (0.6, "review"),
        (None, "review"),
    ]
    assert_rows_match(
        spark.read.parquet(path("review/thresholds")), ("v1", "neutral", 0.6)
    )
    assert sorted(
        collect_column(spark.read.parquet(path("review/queue")), "confidence")
    ) == [0.5, 60.0]
