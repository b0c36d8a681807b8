"""Tests for the toxicity classifier. The insults are synthetic test data."""

import random

import pytest

from moodmill.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    labelled_texts,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import (
    assert_same_rows,
    collect_column,
    create_dataframe,
    collect_tuples,
)

INSULTS = ["grumbleworm", "fopdoodle", "zounderkite", "snollygoster"]
EXAMPLES = "text string, toxic int"


def example(seed):
    rng, is_toxic = random.Random(seed), seed % 8 == 0
    words = generate_prose(seed, rng.randint(10, 300)).split(" ")
    for insult in rng.sample(INSULTS, 2) if is_toxic else []:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def toxicity(spark):
    edge_cases = [(text, label) for text in EDGE_CASE_TEXTS for label in (0, None, 7)]
    return fit_toxicity(
        create_dataframe(
            spark, EXAMPLES, [*map(example, range(800)), *edge_cases]
        ).repartition(3)
    )


def test_classifies_held_out_texts_correctly(spark, toxicity):
    texts, labels = zip(*map(example, range(1000, 1400)))
    docs_df = make_corpus(spark, texts)
    assert collect_column(
        score_toxicity(docs_df, toxicity).orderBy("doc_id"), "predicted"
    ) == list(labels)
    assert_same_rows(
        collect_tuples(drop_toxic(docs_df, toxicity)),
        collect_tuples(docs_df.filter("doc_id % 8 != 0")),
    )


def test_scores_full_text_without_length_bias(spark, toxicity):
    long_text = generate_prose(1, 100_000)
    texts = [long_text, long_text + "\nFOPDOODLES, you grumbleworms", *EDGE_CASE_TEXTS]
    scored = collect_tuples(
        score_toxicity(make_corpus(spark, texts), toxicity).orderBy("doc_id"),
        "predicted",
        "score",
    )
    assert [predicted for predicted, _ in scored] == [0, 1] + [0] * len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for _, score in scored) and scored[2] == scored[3]


def test_scoring_preserves_duplicates_and_handles_empty_input(spark, toxicity):
    assert collect_column(
        score_toxicity(make_corpus(spark, ["a", "a"], ids=[None, None]), toxicity),
        "doc_id",
    ) == [None, None]
    assert score_toxicity(make_corpus(spark, []), toxicity).count() == 0


def test_label_join_deduplicates_and_prefers_toxic_label(spark):
    labels_df = create_dataframe(
        spark,
        "doc_id long, toxic int",
        [(0, 0), (0, 1), (1, None), (2, 0), (2, 0), (None, 1), (9, 1)],
    )
    assert sorted(
        collect_tuples(labelled_texts(make_corpus(spark, ["a", "b", "c"]), labels_df))
    ) == [("a", 1), ("c", 0)]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.25), ([0, 0, 0], 0.1), ([1, 1, 1], 0.7)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    model = fit_toxicity(
        create_dataframe(
            spark, EXAMPLES, [(f"text {n}", label) for n, label in enumerate(labels)]
        )
    )
    assert collect_column(
        score_toxicity(make_corpus(spark, ["any text"]), model), "score"
    ) == [pytest.approx(expected)]
