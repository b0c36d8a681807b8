"""Exact near-duplicate search over embeddings, prefiltered by tiled int8 matrix multiplication.

Each distinct vector is normalised and quantised to int8, and the norm ``e`` of its quantisation error is stored. By
Cauchy-Schwarz, the cosine similarity of two vectors exceeds the dot product of their quantised forms by at most
``e1 + e2 + e1 * e2``. Tiles of codes are multiplied pairwise, and only pairs that this bound cannot rule out are
fetched in full and verified in double precision, so there are no false negatives. The work is quadratic in the number
of distinct vectors and split into fixed-size tasks, each of which emits counts and a spanning forest instead of pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.components import connected_components, with_component
from moodmill.llm.staging import stage
from moodmill.operators.partitioning import lookup_join

TILE_VECTORS = 4096
_STRIP_ROWS = 256
# Well above the float32 rounding error incurred when evaluating the bound.
_ROUNDING_MARGIN = 1e-5
_TILE_PAIR_KEY = ["width", "left", "right"]


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``codes`` times ``scales``; ``errors`` holds the quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(
        unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
    )
    return QuantisedVectors(codes, scales, errors.astype(np.float32))


def find_candidate_neighbours(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left row with the right rows that may meet the cosine threshold (later rows only within one tile)."""
    # This float type sums the integer products exactly and is much faster than integer arithmetic.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_transposed = right.codes.astype(exact_dtype).T
    cutoff = threshold - _ROUNDING_MARGIN
    for start in range(0, len(left.codes), _STRIP_ROWS):
        codes, scales, errors = (field[start : start + _STRIP_ROWS] for field in left)
        products = codes.astype(exact_dtype) @ right_transposed
        products *= right.scales
        row_upper_bounds = (
            products.max(axis=1) * scales + errors + (1 + errors) * right.errors.max()
        )
        for row in np.flatnonzero(row_upper_bounds >= cutoff):
            upper_bounds = (
                products[row] * scales[row]
                + errors[row]
                + (1 + errors[row]) * right.errors
            )
            right_start = start + row + 1 if left is right else 0
            if len(
                neighbours := right_start
                + np.flatnonzero(upper_bounds[right_start:] >= cutoff)
            ):
                yield start + row, neighbours


def _pack_tile(rows: pa.Table) -> pa.Table:
    codes, scales, errors = quantise(_unit_vectors(rows))
    packed = {
        "ids": [rows["vec_id"].to_numpy()],
        "codes": [codes.tobytes()],
        "scales": [scales],
        "errors": [errors],
    }
    return pa.table(
        {**{name: rows[name][:1] for name in ("width", "tiles", "tile")}, **packed}
    )


def _unpack_tile(tiles: pa.Table, row: int) -> QuantisedVectors:
    scales, errors = (
        tiles[name][row].values.to_numpy() for name in ("scales", "errors")
    )
    return QuantisedVectors(
        np.frombuffer(tiles["codes"][row].as_buffer(), np.int8).reshape(
            len(scales), -1
        ),
        scales,
        errors,
    )


def _find_candidates(distinct_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the ids of the vectors that may have a near-duplicate in each tile pair."""

    def filter_tile_pair(tiles: pa.Table) -> pa.Table:
        quantised_tiles = [_unpack_tile(tiles, row) for row in range(len(tiles))]
        is_candidate = [np.zeros(len(tile.codes), bool) for tile in quantised_tiles]
        for row, neighbours in find_candidate_neighbours(
            quantised_tiles[0], quantised_tiles[-1], threshold
        ):
            is_candidate[0][row] = is_candidate[-1][neighbours] = True
        ids = (
            tiles["ids"].combine_chunks().flatten().filter(np.concatenate(is_candidate))
        )
        return (
            tiles.select(_TILE_PAIR_KEY)
            .take(np.zeros(len(ids), int))
            .append_column("vec_id", ids)
        )

    tile_schema = "width int, tiles long, tile long, ids array<long>, codes binary, scales array<float>, errors array<float>"
    tiles = distinct_vectors.groupBy("width", "tile").applyInArrow(
        _pack_tile, tile_schema
    )
    paired = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    paired = paired.withColumns(
        {"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}
    )
    return paired.groupBy(*_TILE_PAIR_KEY).applyInArrow(
        filter_tile_pair, "width int, left long, right long, vec_id long"
    )


def _verify_candidates(rows: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile pair's candidates and return each linked vector's link count and smallest connected id."""
    rows = rows.sort_by("vec_id")
    unit_vectors = _unit_vectors(rows)
    copies = rows["copies"].to_numpy()
    tile_ids = rows["tile"].to_numpy()
    indices_by_tile = [
        np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)
    ]
    quantised_tiles = [quantise(unit_vectors[indices]) for indices in indices_by_tile]
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for row, neighbours in find_candidate_neighbours(
        quantised_tiles[0], quantised_tiles[-1], threshold
    ):
        row = indices_by_tile[0][row]
        neighbours = indices_by_tile[-1][neighbours]
        neighbours = neighbours[
            unit_vectors[neighbours] @ unit_vectors[row] >= threshold
        ]
        n_links[row] += copies[neighbours].sum()
        n_links[neighbours] += copies[row]
        if (roots[neighbours] != roots[row]).any():
            roots_to_merge = np.append(roots[neighbours], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    ids = rows["vec_id"].to_numpy()
    return pa.table({"a": ids, "b": ids[roots], "n_links": n_links}).filter(n_links > 0)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, tile_vectors: int = TILE_VECTORS
) -> DataFrame:
    """Find near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Vectors are linked if they are identical or their cosine similarity is at least ``threshold``. The component id is
    the smallest reachable id, and that vector is kept. Vectors that are null, empty or zero, contain a null or
    non-finite value, or have a null id are never linked, nor are vectors of different dimensions. Rows that share an
    id are deduplicated to the greatest valid vector; the null id has no component and is kept. Other columns are
    ignored. ``tile_vectors`` does not affect the result.
    """
    valid_embedding = F.when(
        _is_valid_vector(F.col("embedding")) & F.isnotnull("vec_id"), F.col("embedding")
    )
    vectors = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(valid_embedding).alias("vector")
    )
    vectors = stage(
        vectors.withColumn(
            "digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256))
        )
    )
    distinct_vectors = (
        vectors.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    distinct_vectors = stage(distinct_vectors.withColumn("width", F.size("vector")))

    tile_counts = stage(
        distinct_vectors.groupBy("width").agg(
            F.ceil(F.count("*") / tile_vectors).alias("tiles")
        )
    )
    tiled = lookup_join(
        distinct_vectors.drop("digest"), tile_counts, ["width"], "vec_id"
    )
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
    candidates = (
        _find_candidates(tiled, threshold)
        .join(tiled, ["width", "vec_id"])
        .groupBy(*_TILE_PAIR_KEY)
    )
    links = stage(
        candidates.applyInArrow(
            lambda rows: _verify_candidates(rows, threshold),
            "a long, b long, n_links long",
        )
    )

    degrees = links.groupBy(F.col("a").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    results_by_digest = with_component(
        distinct_vectors.join(degrees, "vec_id", "left"),
        connected_components(links),
        "vec_id",
    ).select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(results_by_digest, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
