"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Potentially similar documents are collected into candidate groups. A first, signature-only traversal filters out the
many that share a phrase by chance, so their shingles are never shuffled. The rest are split into blocks of bounded
size. Each task takes a tile of one or two blocks, traverses their trees and verifies the remaining leaf pairs.

To find components, each block is first compared with itself and with the centre document of its candidate group.
Blocks are then paired only for documents still outside the centre's component. A group of duplicates of any size
therefore takes linear time, and no link that could merge two components is missed.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm import signature_trees as trees
from moodmill.llm.batches import slice_text_batches
from moodmill.llm.components import connected_components, with_component
from moodmill.llm.shingles import (
    MEMBERS_SCHEMA,
    deduplicate_members,
    build_candidate_groups,
    shingle_sets,
)
from moodmill.llm.staging import stage
from moodmill.operators.partitioning import lookup_join

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Block capacities. Pairing blocks replicates their documents, so paired blocks are larger.
BLOCK_SHINGLES = 2**19
BLOCK_DOCUMENTS = 64
PAIRED_BLOCK_DOCUMENTS = 256
# Maximum number of blocks one task filters by signature. Larger candidate groups go straight to the tile search.
SCREENED_BLOCKS = 6

_CENTRE_BLOCK = -1
_LINKS_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
)


def _compute_signatures(texts: DataFrame, words: int) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], words)
            signatures = [
                trees.compute_signature(
                    tokens,
                    trees.bitmap_width(trees.STORED_BITS_PER_TOKEN * len(tokens)),
                )
                for tokens in np.split(hashes, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "signature": signatures,
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures, "doc_id long, n_shingles long, signature binary"
    )


def _group_candidates_by_signature(
    rows: list[tuple], percent: int
) -> list[tuple[int, int, int, int]]:
    """Split a candidate group into subgroups whose signatures may match, each keyed by its smallest id."""
    traversal = trees.Traversal(percent, spanning=True)
    max_size_by_width = dict(
        sorted((8 * len(signature), size) for _, _, size, _, signature in rows)
    )
    for width, max_size in max_size_by_width.items():
        comparable = [
            trees.Member(doc_id, size, max_overlap, trees.fold_bitmap(signature, width))
            for _, doc_id, size, max_overlap, signature in rows
            if 8 * len(signature) >= width and percent * size <= 100 * max_size
        ]
        traversal.within(trees.build_tree(comparable))
    linked_ids = {label for link in traversal.links for label in link[:2]}
    return [
        (traversal.root(doc_id), doc_id, size, max_overlap)
        for _, doc_id, size, max_overlap, _ in rows
        if doc_id in linked_ids
    ]


def _filter_by_signature(
    members: DataFrame, signatures: DataFrame, percent: int
) -> DataFrame:
    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        candidates = (
            row
            for _, group in groupby(rows, itemgetter(0))
            for row in _group_candidates_by_signature(list(group), percent)
        )
        for chunk in batched(candidates, 10_000):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), ["anchor", "doc_id", "size", "reach"]
            )

    is_small = F.col("blocks") <= SCREENED_BLOCKS
    small_group_members = members.filter(is_small).select("doc_id", "anchor", "reach")
    with_signatures = lookup_join(
        signatures, small_group_members, ["doc_id"], "signature"
    )
    partitioned = with_signatures.select(
        "anchor", "doc_id", "n_shingles", "reach", "signature"
    ).repartition("anchor")
    filtered = partitioned.sortWithinPartitions("anchor").mapInArrow(
        filter_partition, MEMBERS_SCHEMA
    )
    return deduplicate_members(
        filtered.union(members.filter(~is_small).select(*filtered.columns))
    )


def _sets(texts: DataFrame, words: int) -> DataFrame:
    def compute_batch_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], words)
            tokens = pa.array(
                [
                    doc_hashes.tobytes()
                    for doc_hashes in np.split(hashes, offsets[1:-1])
                ],
                pa.binary(),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": tokens})

    return texts.mapInArrow(compute_batch_shingles, "doc_id long, tokens binary")


def _count_blocks(condition: Column, documents: int) -> Column:
    """Count the blocks needed for the members of a candidate group that satisfy ``condition``."""
    weight = F.when(
        condition, F.greatest("size", F.lit(BLOCK_SHINGLES // documents))
    ).otherwise(0)
    return F.ceil(F.sum(weight) / BLOCK_SHINGLES)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), block_count_col)


def _search_tile(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    token_sets = [
        np.frombuffer(tokens, np.int64) for tokens in tile["tokens"].to_pylist()
    ]
    width = trees.bitmap_width(
        trees.BITS_PER_TOKEN * sum(map(len, token_sets)) // len(token_sets)
    )
    blocks: dict[int, list[trees.Member]] = {}
    for block, label, max_overlap, tokens in zip(
        *tile.select(["block", "label", "reach"]).to_pydict().values(), token_sets
    ):
        bitmap = int.from_bytes(trees.compute_signature(tokens, width))
        blocks.setdefault(block, []).append(
            trees.Member(label, len(tokens), max_overlap, bitmap, tokens)
        )
    roots = list(map(trees.build_tree, blocks.values()))
    traversal = trees.Traversal(percent, spanning)
    if len(roots) == 2:
        traversal.between(*roots)
    if tile["left"][0].as_py() in (_CENTRE_BLOCK, tile["right"][0].as_py()):
        for root in roots:
            traversal.within(root)
    return pa.table(list(zip(*traversal.links)) or [[], [], []], _LINKS_SCHEMA)


def _with_block_layout(members: DataFrame) -> DataFrame:
    """Add each candidate group's block count (``blocks``) and ``centre``, dropping singleton groups.

    The centre is the member with the highest fraction of shingles that may overlap with other members.
    """
    centre = F.min_by("doc_id", F.struct(-F.col("reach") / F.col("size"), "doc_id"))
    layouts = members.groupBy("anchor").agg(
        F.count("*").alias("count"),
        centre.alias("centre"),
        _count_blocks(F.lit(True), BLOCK_DOCUMENTS).alias("blocks"),
    )
    return members.join(stage(layouts.filter("count > 1").drop("count")), "anchor")


class _SimilarityJoin:
    """Intermediate tables used by both ``jaccard_components`` and ``jaccard_links``."""

    def __init__(self, docs: DataFrame, words: int, percent: int) -> None:
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(f"cannot join on shingles of {words} words at {percent}%")
        self._percent = percent
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        signatures = stage(_compute_signatures(texts, words))
        self.sizes = signatures.drop("signature")
        texts = texts.filter("doc_id IS NOT NULL")
        agg_exprs = [
            "coalesce(sum(n_shingles), 0)",
            "count(doc_id) > count(DISTINCT doc_id)",
        ]
        n_shingles, has_duplicate_ids = self.sizes.selectExpr(*agg_exprs).first()
        if has_duplicate_ids:
            texts = stage(texts.distinct())
            signatures = signatures.distinct()
        members = stage(
            self._within_reach(
                stage(build_candidate_groups(texts, n_shingles, words, percent))
            )
        )
        self.members = stage(
            _with_block_layout(
                stage(_filter_by_signature(members, signatures, percent))
            )
        )
        candidate_texts = lookup_join(
            texts, stage(self.members.select("doc_id").distinct()), ["doc_id"], "text"
        )
        self._sets = stage(_sets(candidate_texts, words))

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Keep members whose maximum overlap could meet the threshold against the smallest member of their group."""
        min_sizes = stage(
            members.groupBy("anchor").agg(F.min("size").alias("smallest"))
        )
        scaled_min_overlap = self._percent * (F.col("size") + F.col("smallest"))
        candidates = members.join(min_sizes, "anchor").filter(
            F.col("reach") * (100 + self._percent) >= scaled_min_overlap
        )
        return _with_block_layout(candidates.drop("smallest"))

    def search(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        percent = self._percent
        assignments = stage(
            tiles.select("anchor", "left", "right", "block", "doc_id", "label", "reach")
        )
        with_tokens = lookup_join(self._sets, assignments, ["doc_id"], "tokens")
        return with_tokens.groupBy("anchor", "left", "right").applyInArrow(
            lambda tile: _search_tile(tile, percent, spanning),
            "a long, b long, similarity double",
        )


def _build_centre_tiles(members: DataFrame) -> DataFrame:
    is_centre = F.col("doc_id") == F.col("centre")
    assigned = members.withColumn(
        "block", F.when(is_centre, _CENTRE_BLOCK).otherwise(_assign_block("blocks"))
    )
    target_blocks = F.when(
        is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array("block"))
    return assigned.withColumn("right", F.explode(target_blocks)).withColumns(
        {"left": F.lit(_CENTRE_BLOCK), "label": F.col("doc_id")}
    )


def _build_open_member_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members marked ``is_open`` with every block in its candidate group, including itself."""
    is_open = F.col("is_open")
    layouts = members.groupBy("anchor").agg(
        _count_blocks(is_open, PAIRED_BLOCK_DOCUMENTS).alias("open"),
        _count_blocks(~is_open, PAIRED_BLOCK_DOCUMENTS).alias("settled"),
    )
    block = F.when(is_open, _assign_block("open")).otherwise(
        F.col("open") + _assign_block("settled")
    )
    target_blocks = F.sequence(
        F.lit(0), F.col("open") + F.when(is_open, F.col("settled")).otherwise(0) - 1
    )
    assigned = members.join(stage(layouts.filter("open > 0")), "anchor").withColumn(
        "block", block
    )
    paired = assigned.withColumn("partner", F.explode(target_blocks))
    return paired.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )


def jaccard_components(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) for each row.

    A document's shingle set holds the distinct word n-grams (n = ``words``) of its full text, with ASCII letters
    lowercased; a shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least
    ``percent`` percent. Shingles are compared by 58-bit hashes. A text that is null or has no words has an empty set
    and is never linked. Rows with the same id share its links; rows with a null id have no links and no component.
    Other columns are ignored.
    """
    join = _SimilarityJoin(docs, words, percent)
    components = connected_components(
        join.search(_build_centre_tiles(join.members), spanning=True)
    )
    multi_block_members = with_component(
        join.members.filter("blocks > 1"), components, "doc_id", "label"
    )
    multi_block_members = with_component(
        multi_block_members, components, "centre", "centre_label"
    )
    multi_block_members = stage(
        multi_block_members.withColumn(
            "is_open", F.col("label") != F.col("centre_label")
        )
    )
    if multi_block_members.filter("is_open").count():
        extra_links = join.search(
            _build_open_member_tiles(multi_block_members), spanning=True
        )
        components = connected_components(
            extra_links.select("a", "b").union(components)
        )
    return with_component(join.sizes, components, "doc_id")


def jaccard_links(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all links (a, b, similarity), a < b, between representatives, and each row's (doc_id, representative).

    Each distinct text is represented by its smallest id, so exact duplicates are not expanded into pairs. Shingling,
    links and edge cases follow ``jaccard_components``, which is much cheaper when many distinct texts are similar.
    """
    digests = stage(docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")))
    representatives = stage(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    membership = digests.join(representatives, "digest", "left").selectExpr(
        "doc_id", "nvl(first, doc_id) AS representative"
    )
    join = _SimilarityJoin(
        stage(docs.groupBy("text").agg(F.min("doc_id").alias("doc_id"))), words, percent
    )
    members = join.members.withColumns(
        {"label": F.col("doc_id"), "is_open": F.lit(True)}
    )
    links = join.search(_build_open_member_tiles(members), spanning=False)
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return (
        links.groupBy(*endpoints).agg(F.max("similarity").alias("similarity")),
        membership,
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. All rows with a null id are kept.

    If several rows share the smallest id, the one whose text sorts first is kept.
    """
    id_counts = (
        jaccard_components(docs, words, percent)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    # Only look up ids that have rows to drop, and only group the texts of ids that occur more than once.
    affected_ids = id_counts.filter("doc_id != component_id OR count > 1").selectExpr(
        "doc_id", "doc_id = component_id AS stays"
    )
    wrapped = docs.select("doc_id", F.struct("*").alias("document"))
    flagged = lookup_join(
        wrapped, stage(affected_ids), ["doc_id"], "document.text", "left"
    )
    first_by_text = F.min_by("document", F.struct("document.text"))
    deduplicated = (
        flagged.filter("stays").groupBy("doc_id").agg(first_by_text.alias("document"))
    )
    return (
        flagged.filter("stays IS NULL")
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )
