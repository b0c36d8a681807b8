import random
from itertools import combinations

import numpy as np
import pytest

from moodmill.llm import jaccard, shingles
from moodmill.llm import signature_trees as trees
from moodmill.llm.components import connected_components
from tests.llm.graphs import smallest_reachable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ascii_lower,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, create_dataframe, collect_tuples


def shingle_set(text, length=5):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
        if words
    }


def brute_force_similar_pairs(sets, threshold_pct=75):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= threshold_pct * union
    }


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters around the threshold, a transitive chain, shared boilerplate and edge cases."""
    rng = random.Random(3)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "école",
        "a b c d",
        "a b c d e",
        "A  b\nc d e",
    ]
    for cluster_id in range(12):
        original = split_words(
            generate_prose(cluster_id, rng.choice([12, 35, 68, 132]))
        )
        for _ in range(rng.choice([2, 10, 40])):
            words = original[: len(original) - rng.randrange(len(original) // 5)]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
            corpus.append(" ".join(words))
    numbers = list(map(str, range(400)))
    corpus += [" ".join(numbers[start : start + 74]) for start in range(0, 300, 10)]
    corpus += [
        f"{generate_prose(99, 60)} {generate_prose(100 + n, n)}" for n in range(4, 40)
    ]
    corpus += [
        generate_prose(7, 50_000),
        generate_prose(7, 50_000)[:-50_000],
        generate_prose(7, 30_000) + generate_prose(8, 20_000),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.fixture(params=["large blocks", "small blocks"])
def blocks(request, monkeypatch):
    if request.param == "small blocks":
        monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 2)
        monkeypatch.setattr(jaccard, "PAIRED_BLOCK_DOCUMENTS", 4)
        monkeypatch.setattr(shingles, "COMMON_SHINGLES", 60)


def test_components_match_brute_force(spark, texts, blocks):
    sets = list(map(shingle_set, texts))
    components = smallest_reachable(range(len(sets)), brute_force_similar_pairs(sets))
    expected = [
        (doc_id, len(doc_shingles), components[doc_id])
        for doc_id, doc_shingles in enumerate(sets)
    ]
    assert (
        sorted(collect_tuples(jaccard.jaccard_components(make_corpus(spark, texts))))
        == expected
    )


def test_edges_between_distinct_texts_match_brute_force(spark, texts, blocks):
    canonical_ids = [
        doc_id if text is None else texts.index(text)
        for doc_id, text in enumerate(texts)
    ]
    sets = [
        shingle_set(text, 3) if canonical_ids[doc_id] == doc_id else set()
        for doc_id, text in enumerate(texts)
    ]
    edges, membership = jaccard.jaccard_links(
        make_corpus(spark, texts), words=3, percent=60
    )
    assert_same_rows(
        collect_tuples(edges),
        [
            (*pair, similarity)
            for pair, similarity in brute_force_similar_pairs(sets, 60).items()
        ],
    )
    assert sorted(collect_tuples(membership)) == list(enumerate(canonical_ids))


def test_deduplication_keeps_one_row_per_group_with_edge_case_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A b"),
        (-(2**63), "c"),
        (2**63 - 1, "c"),
        (None, "c"),
        (8, None),
        (9, None),
    ]
    ids, texts = zip(*rows)
    docs = make_corpus(spark, texts, ids)
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated, "doc_id", "text"),
        [rows[n] for n in (0, 3, 5, 6, 7)],
    )


def test_handles_empty_input(spark):
    assert jaccard.jaccard_components(make_corpus(spark, [])).count() == 0


def run_similarity_search(sets):
    members = [
        trees.Member(
            label,
            len(tokens),
            len(tokens),
            int.from_bytes(trees.compute_signature(tokens, 2048)),
            tokens,
        )
        for label, tokens in enumerate(sets)
    ]
    traversal = trees.Traversal(75, spanning=True)
    traversal.within(trees.build_tree(members))
    return len(traversal.links), traversal.compared


def test_signature_trees_prune_unrelated_sets_and_redundant_comparisons():
    unrelated = np.random.default_rng(1).integers(2**62, size=(300, 100))
    assert run_similarity_search(unrelated) == (0, 0)
    assert run_similarity_search(
        [np.append(unrelated[0], unique_token) for unique_token in range(300)]
    ) == (299, 299)


def test_connected_components_on_long_paths_and_random_graphs(spark):
    rng = random.Random(6)
    shuffled_ids = rng.sample(range(1000, 1300), 300)
    edges = [(n, n + 1) for n in range(300)] + list(zip(shuffled_ids, shuffled_ids[1:]))
    edges += [(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(250)]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = collect_tuples(
        connected_components(create_dataframe(spark, "a long, b long", edges))
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_star_graph_with_max_id_hub_forms_one_component(spark):
    edges = spark.range(5, 20_000, numPartitions=4).selectExpr("20000L AS a", "id AS b")
    assert collect_tuples(connected_components(edges).groupBy("component").count()) == [
        (5, 19_995)
    ]
