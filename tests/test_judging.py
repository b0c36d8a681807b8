"""Tests for joining stored predictions to ground-truth labels. All comments are synthetic test data."""

import re

import pytest

from moodmill.operators import partitioning, sketches
from moodmill.operators.sketches import frequent_keys
from moodmill.operators.versions import (
    accuracy_by_version,
    confusion_by_version,
    join_ground_truth,
)
from moodmill.schemas import BRONZE_COMMENTS, PREDICTIONS
from tests.support import (
    assert_same_rows,
    document,
    create_dataframe,
    collect_tuples,
    write_parquet,
)

# IDs 1 and 3 each appear three times: twice with the same text and once with a different text.
COMMENTS = [
    (0, "viral", "negativo", None),
    (1, "twice", "positivo", None),
    (1, "twice", "NEUTRAL", None),
    (1, "other", "negativo", None),
    (2, "", "neutral", None),
    (3, "again", "positivo", None),
    (3, "again", "positivo", None),
    (3, "other", "negativo", None),
    (4, None, "neutral", None),
    (5, "padded label", " neutral", None),
    (None, "no id", "neutral", None),
]

FIELDS = ("comment_id", "text_original", "model_version", "prediction")
DUPLICATE_COUNTS = {
    (0, "viral", "v1", "negativo"): 300,
    (0, "viral", "v1", "neutral"): 100,
    (0, "Viral", "v1", "negativo"): 150,
    (0, None, "v1", "negativo"): 1,
    (1, "twice", "v2", "positivo"): 1,
    (1, "streamed", "v2", "positivo"): 120,
    (2, "", None, None): 1,
    (2, " ", "v2", "neutral"): 1,
    (3, "again", "v2", "positivo"): 2,
    (3, "again", "v2", "POSITIVO"): 1,
    (4, None, "v2", "neutral"): 1,
    (5, "padded label", "v2", "neutral"): 1,
    (6, "viral", "v2", "negativo"): 110,
    (None, "no id", "v2", "neutral"): 130,
}
STORED_PREDICTIONS = [
    dict(zip(FIELDS, values))
    for values, n_copies in DUPLICATE_COUNTS.items()
    for _ in range(n_copies)
]
DOCUMENTS = [
    document(index, **fields) for index, fields in enumerate(STORED_PREDICTIONS)
]


@pytest.fixture
def inputs(spark, path):
    """Return the predictions and comments DataFrames with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    predictions_df = session.read.parquet(
        write_parquet(path("store"), PREDICTIONS, DOCUMENTS)
    )
    return predictions_df, session.read.parquet(
        write_parquet(path("bronze"), BRONZE_COMMENTS, COMMENTS)
    )


@pytest.fixture(params=["broadcast", "salted", "undetected"])
def any_hot_join(request, monkeypatch):
    """Run the test with each hot-key join strategy: broadcast, salted, and no hot keys detected."""
    if request.param == "salted":
        monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    if request.param == "undetected":
        monkeypatch.setattr(
            "moodmill.operators.versions.frequent_keys", lambda df, key: []
        )


def count_text_shuffles(report_df, capsys):
    report_df.explain("formatted")
    return len(
        re.findall(r"\) Exchange\nInput .*text_original", capsys.readouterr().out)
    )


def test_accuracy_shuffles_text_once_per_table(inputs, capsys):
    assert count_text_shuffles(accuracy_by_version(*inputs), capsys) == 2


def test_accuracy_with_nulls_and_duplicate_ids(inputs, any_hot_join):
    # Of the 8 joined rows for v2, 7 are labelled positive, 6 are predicted positive, and 5 are true positives.
    expected = [
        ("v1", 400, 0.75, 600 / 700),
        ("v2", 8, 5 / 8, 7 / 8 * 10 / 13),
        ("", 1, 0.0, 0.0),
    ]
    assert_same_rows(collect_tuples(accuracy_by_version(*inputs)), expected)


def test_confusion_matrix_shuffles_text_once_per_table(inputs, capsys):
    assert count_text_shuffles(confusion_by_version(*inputs), capsys) == 2


def test_confusion_matrix_with_nulls_and_duplicate_ids(inputs, any_hot_join):
    expected = [
        ("v1", "negativo", "negativo", 300, 0.75),
        ("v1", "negativo", "neutral", 100, 0.25),
        ("v2", "positivo", "positivo", 5, 5 / 7),
        ("v2", "positivo", "POSITIVO", 2, 2 / 7),
        ("v2", "neutral", "positivo", 1, 1.0),
        ("", "neutral", "", 1, 1.0),
    ]
    assert_same_rows(collect_tuples(confusion_by_version(*inputs)), expected)


def test_hot_key_is_aggregated_outside_the_shuffle_join(inputs):
    joined_df = join_ground_truth(*inputs, "model_version", "prediction").filter(
        "model_version = 'v1'"
    )
    assert_same_rows(
        collect_tuples(joined_df),
        [("v1", "negativo", 300, "negativo"), ("v1", "neutral", 100, "negativo")],
    )


@pytest.mark.parametrize(
    ("documents", "comments"),
    [([], COMMENTS), (DOCUMENTS, []), ([document(0)], COMMENTS)],
)
def test_accuracy_report_is_empty_without_documents_comments_or_ids(
    spark, documents, comments
):
    report_df = accuracy_by_version(
        create_dataframe(spark, PREDICTIONS, documents),
        create_dataframe(spark, BRONZE_COMMENTS, comments),
    )
    assert collect_tuples(report_df) == []


def test_frequent_keys_excludes_rare_and_null_keys(inputs):
    assert sorted(frequent_keys(inputs[0], "comment_id")) == [0, 1, 6]


def test_frequent_keys_is_capped_at_max_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MAX_HOT_KEYS", 10)
    keys = frequent_keys(
        spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id % 100) AS key"), "key"
    )
    assert 0 in keys and len(keys) <= 10
