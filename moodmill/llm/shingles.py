"""Word shingling and prefix filtering to generate candidate groups of similar documents.

Shingles follow a global order: long ones, which rarely match by chance, come first and known common ones last. Two sets
with similarity ``p`` must share a shingle within the first ``1 - p`` of each. Every shared prefix shingle is assigned
to an anchor, the lowest id of a document containing it, and documents containing any of an anchor's shingles form a
candidate group. Duplicates share hundreds of shingles but only a few anchors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    hash_strings,
    split_lowercase_words,
    sizes_to_offsets,
    list_parent_indices,
    find_run_starts,
    mix64,
    slice_text_batches,
)
from moodmill.llm.frequent import head_threshold
from moodmill.llm.parcels import PACKED_BLOCK_SCHEMA, Shards, unpack_all
from moodmill.llm.staging import stage

COMMON_SHINGLES = 2**19
POSTINGS_PER_SHARD = 500_000
MEMBERS_SCHEMA = "anchor long, doc_id long, size long, reach long"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    Each value has 58 hash bits and five higher bits that sort longer shingles first. A text shorter than ``words``
    words yields a single shingle of all its words, and a text without words yields none.
    """
    tokens = split_lowercase_words(texts)
    lengths = np.diff(tokens.offsets)
    sizes = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    offsets = sizes_to_offsets(sizes)
    # Pad the end of each text so that short texts still fill a complete shingle.
    pad_index = len(tokens.distinct)
    padded_indices = np.insert(
        tokens.indices, np.repeat(tokens.offsets[1:], words), pad_index
    )
    starts = np.arange(offsets[-1]) + np.repeat(
        (sizes_to_offsets(lengths + words) - offsets)[:-1], sizes
    )

    def rolling_sum(word_values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = np.pad(word_values, (0, 1))[padded_indices]
        return sum(
            values[shift : shift - words] * weight
            for shift, weight in enumerate(weights)
        )[starts]

    raw_hashes = mix64(
        rolling_sum(
            hash_strings(tokens.distinct),
            mix64(np.arange(1, words + 1, dtype=np.uint64)) | 1,
        )
    )
    n_bytes = rolling_sum(
        pc.binary_length(tokens.distinct).to_numpy(), np.ones(words, np.int32)
    )
    hashes = np.maximum(31 - n_bytes // 2, 0).astype(np.int64) << 58 | (
        raw_hashes >> 6
    ).view(np.int64)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct_indices = find_run_starts(hashes, list_parent_indices(offsets))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _common_shingles(texts_df: DataFrame, words: int) -> pa.Table:
    """Return the shingles most often shared by texts within a batch, with their anchors, in ascending count order.

    Shingle order does not affect which links are found; this order just keeps boilerplate out of the prefixes.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], words)
            order = np.argsort(hashes)
            starts = find_run_starts(hashes[order])
            counts = np.diff(starts, append=len(order))
            min_doc_ids = np.minimum.reduceat(
                batch["doc_id"].to_numpy()[list_parent_indices(offsets)[order]], starts
            )
            batch_counts = pa.record_batch(
                {
                    "shingle": hashes[order[starts]],
                    "count": counts,
                    "anchor": min_doc_ids,
                }
            )
            yield batch_counts.filter(counts > 1)

    partial_counts_df = texts_df.mapInArrow(
        count_repeated_shingles, "shingle long, count long, anchor long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("shingle").agg(
            F.sum("count").alias("count"), F.min("anchor").alias("anchor")
        )
    )
    common = counts_df.where(
        F.col("count") > head_threshold(counts_df, COMMON_SHINGLES)
    ).toArrow()
    return common.sort_by(
        [("count", "ascending"), ("anchor", "ascending"), ("shingle", "ascending")]
    )


def _prefix_postings(
    batch: pa.RecordBatch,
    words: int,
    percent: int,
    common: pd.Index,
    anchors: np.ndarray,
) -> np.ndarray:
    """Return a (key, is_anchor, doc_id, size, reach) posting for each prefix shingle.

    ``reach`` is the number of shingles from this one to the end of the set, inclusive. Common shingles are keyed
    directly by their anchor, and a document's consecutive postings for the same anchor are reduced to the first.
    """
    hashes, offsets = shingle_sets(batch["text"], words)
    row_indices = list_parent_indices(offsets)
    ranks = common.get_indexer(hashes)
    sizes = np.diff(offsets)[row_indices]
    max_overlap = offsets[1:][row_indices] - np.arange(len(hashes))
    in_prefix = 100 * max_overlap >= percent * sizes
    prefix_indices = np.argsort(row_indices * (len(common) + 1) + ranks, kind="stable")[
        in_prefix
    ]
    keys = hashes[prefix_indices]
    is_anchor = ranks[prefix_indices] >= 0
    row_indices = row_indices[in_prefix]
    keys[is_anchor] = anchors[ranks[prefix_indices][is_anchor]]
    postings = np.stack(
        [
            keys,
            is_anchor,
            batch["doc_id"].to_numpy()[row_indices],
            sizes[in_prefix],
            max_overlap[in_prefix],
        ]
    )
    return postings[:, find_run_starts(keys, is_anchor, row_indices)]


def _postings_to_members(blocks: pa.Table, percent: int) -> pa.Table:
    postings = unpack_all(blocks, 5)
    postings = postings[
        :, pd.Index(postings[0]).duplicated(keep=False) | (postings[1] > 0)
    ]
    keys, is_anchor, doc_id, size, max_overlap = postings[
        :, np.lexsort([postings[3], postings[0]])
    ]
    # Documents separated by a large size gap cannot be similar, so each side of the gap gets its own anchor.
    starts = find_run_starts(keys, np.cumsum(100 * np.roll(size, 1) < percent * size))
    group_sizes = np.diff(starts, append=len(keys))
    anchor = np.where(
        is_anchor, keys, np.repeat(np.minimum.reduceat(doc_id, starts), group_sizes)
    )
    members = pa.table(
        {"anchor": anchor, "doc_id": doc_id, "size": size, "reach": max_overlap}
    )
    return members.filter((is_anchor > 0) | np.repeat(group_sizes > 1, group_sizes))


def build_candidate_groups(
    texts_df: DataFrame, n_shingles: int, words: int, percent: int
) -> DataFrame:
    """Return (anchor, doc_id, size, reach) members for (doc_id, text) rows with ``n_shingles`` shingles in total.

    Every pair of similar documents shares an anchor for which both ``reach`` values are at least their overlap.
    """
    spark = texts_df.sparkSession
    common = _common_shingles(texts_df, words)
    common_broadcast = spark.sparkContext.broadcast(
        (common["shingle"].to_numpy(), common["anchor"].to_numpy())
    )
    shards = Shards.for_records(
        spark, n_shingles * (101 - percent) // 100, POSTINGS_PER_SHARD
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_index = pd.Index(common_broadcast.value[0])
        anchors = common_broadcast.value[1]
        for batch in slice_text_batches(batches):
            keys, is_anchor, doc_id, *_ = postings = _prefix_postings(
                batch, words, percent, common_index, anchors
            )
            # Postings of a common shingle need not be co-located, so shard them by doc_id to avoid hot keys.
            yield shards.send(shards.of(np.where(is_anchor, doc_id, keys)), postings)

    postings_df = shards.delivered(
        texts_df.mapInArrow(emit_postings, PACKED_BLOCK_SCHEMA)
    )
    return deduplicate_members(
        postings_df.groupBy("shard").applyInArrow(
            lambda blocks: _postings_to_members(blocks, percent), MEMBERS_SCHEMA
        )
    )


def deduplicate_members(members_df: DataFrame) -> DataFrame:
    """Return one row per (anchor, doc_id), keeping the loosest bounds: minimum ``size`` and maximum ``reach``."""
    return members_df.groupBy("anchor", "doc_id").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
