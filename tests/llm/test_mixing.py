import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodmill.llm.mixing import apply_mix, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, split_words
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def reference_targets(sizes, weights):
    capped = {}
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(7)
    counts = {
        "B": 900,
        "a": 5,
        "b": 120,
        "c": 300,
        "é": 40,
        "\uffff": 200,
        "😀": 150,
        None: 100,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["word " * rng.randint(1, 60) for _ in sources]
    docs_df = make_corpus(
        spark,
        texts + EDGE_CASE_TEXTS + [None],
        sources=sources + ["B"] * len(EDGE_CASE_TEXTS) + [""],
    )
    plan_df = plan_mix(docs_df, (1, 2, 3))
    rows = collect_dicts(plan_df)
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row["document"]["source"]] += len(split_words(row["document"]["text"]))
        sampled_sizes[row["document"]["source"]] += row["size"] * row["copies"]
    targets = reference_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(["", *counts])}
    )
    assert sum(targets[source] == 3 * sizes[source] > 0 for source in counts) >= 2
    assert all(abs(sampled_sizes[source] - targets[source]) <= 30 for source in sizes)
    for row in rows:
        source = row["document"]["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(row["copies"] - targets[source] / sizes[source]) < 1
            if row["size"]
            else row["copies"] == 0
        )

    mixed_df = apply_mix(plan_mix(docs_df.repartition(7), (1, 2, 3)))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(mixed_df),
        [tuple(row["document"].values()) for row in rows for _ in range(row["copies"])],
    )


def test_weighted_sample_has_fixed_size_and_expected_inclusion_rate(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'web' AS source"
    )
    plan_df = plan_mix(docs_df, {"web": 1}, share=0.5, preference=F.col("doc_id") % 2)
    sampled_counts = dict(
        collect_tuples(plan_df.groupBy(F.col("document.doc_id") % 2).sum("copies"))
    )
    # A preferred document has an inclusion probability of 0.5 + 0.5 * 0.5 * (1 - 0.5).
    assert sampled_counts[0] + sampled_counts[1] == 4000 and sampled_counts[
        1
    ] / 4000 == pytest.approx(0.625, abs=0.02)


def test_samples_duplicates_together_and_excludes_unlisted_sources(spark):
    docs_df = make_corpus(
        spark, ["a b"] * 7, ids=[1, 1, 2, 2, None, None, 3], sources=["x"] * 6 + ["y"]
    )
    copies = sorted(
        collect_tuples(
            plan_mix(docs_df, {"x": 1}, share=4 / 14), "copies", "document.doc_id"
        ),
        key=lambda row: row[0],
    )
    assert [count for count, _ in copies] == [0] * 5 + [1] * 2 and copies[-1] == copies[
        -2
    ] != (1, 3)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    assert collect_tuples(
        plan_mix(make_corpus(spark, texts), (1, 2, 3)), "target", "copies"
    ) == [(0.0, 0)] * len(texts)
