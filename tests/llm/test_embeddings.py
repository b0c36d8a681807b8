import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm.embeddings import (
    find_embedding_duplicates,
    find_candidate_neighbours,
    quantise,
)
from tests.llm.graphs import smallest_reachable
from tests.support import assert_same_rows, create_dataframe, collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(dim, seed=0):
    """Generate vectors with within-cluster cosine similarity close to 0.95 and one large component each."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dim)) + 6 * np.eye(12, dim)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.repeat(centroids, 25, axis=0) + rng.normal(
        size=(300, dim)
    ) * 0.26 / np.sqrt(dim)


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("tile_vectors", [40, 4096])
def test_neighbour_counts_and_components_match_brute_force(spark, tile_vectors):
    vectors = make_clustered_vectors(24)
    vectors = np.vstack([vectors, vectors[:5] * 3, *[vectors[7:9]] * 80])
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = smallest_reachable(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = (
        create_dataframe(spark, SCHEMA, list(enumerate(vectors.tolist())))
        .withColumn("vector", F.lit("x"))
        .repartition(3)
    )
    assert sorted(
        collect_tuples(find_embedding_duplicates(df, tile_vectors=tile_vectors))
    ) == [
        (vec_id, row.sum(), components[vec_id], components[vec_id] == vec_id)
        for vec_id, row in enumerate(adjacency)
    ]


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_similarity_bound_has_no_false_negatives_and_prunes_most_pairs(width):
    vectors = make_clustered_vectors(width)
    tile = quantise(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    is_candidate = np.zeros((len(vectors),) * 2, bool)
    for row, neighbours in find_candidate_neighbours(tile, tile, 0.95):
        is_candidate[row, neighbours] = True
    assert (
        is_candidate[np.triu(cosine_similarity_matrix(vectors) >= 0.95, 1)].all()
        and cosine_similarity_matrix(vectors)[is_candidate].min() > 0.88
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    valid_rows += [(22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    actual = collect_tuples(
        find_embedding_duplicates(
            create_dataframe(spark, SCHEMA, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, None)
    ]
    assert_same_rows(actual, [*singletons, (20, 1, 20, True), (21, 1, 20, False)])


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(create_dataframe(spark, SCHEMA, [])).count() == 0
