"""Sharded state of a hierarchical Pitman-Yor bigram model, and the lookups that tasks use to access it.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it
and whose dishes are their word types. Each table adds a customer to a single parent restaurant shared by all contexts.
The parent's base distribution is uniform over the vocabulary plus one unknown word.

No word or bigram is pruned, and the full model is never collected on one node. Bigrams are sharded by a hash of
(context, word), which spreads a hot context across all shards. Words are sharded too. Totals for a fixed number of
common words are broadcast, and each shard requests the totals of the rare words it needs from the other shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from moodmill.llm.bigrams import WordCodes, hash_pairs
from moodmill.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Shards,
    pack,
    unpack_all,
    unpack_each,
)
from moodmill.llm.seating import KeyedRandomGenerator, PitmanYor


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model settings shared by all tasks, independent of the sampled seating arrangement."""

    contexts: PitmanYor
    parent: PitmanYor
    seed: int
    n_tokens: int
    n_words: int
    common_words: Broadcast
    shards: Shards

    @property
    def uniform(self) -> float:
        return 1 / (self.n_words + 1)

    def draws(self, keys: np.ndarray, *salt: object) -> KeyedRandomGenerator:
        return KeyedRandomGenerator(keys, self.seed, *salt)

    def codes(self) -> WordCodes:
        return WordCodes(self.common_words.value)


def group_by_shard(**dfs_by_kind: DataFrame) -> GroupedData:
    """Tag each DataFrame of packed blocks with its keyword as ``kind``, union them and group by shard."""
    tagged_dfs = (
        df.select("shard", "parcel", F.lit(kind).alias("kind"))
        for kind, df in dfs_by_kind.items()
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("shard")


def unpack_kind(blocks: pa.Table, kind: str, n_fields: int) -> np.ndarray:
    """Unpack the records of the given kind from a ``group_by_shard`` group."""
    return unpack_all(blocks.filter(pc.equal(blocks["kind"], kind)), n_fields)


def _select_packed_records(
    blocks_df: DataFrame, selector: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Apply ``selector`` to each block's records and repack. The result is collected, so it must be small."""

    def apply_selector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"parcel": [pack(selector(records)) for records in unpack_each(batch)]}
            )

    return (
        blocks_df.select("parcel").mapInArrow(apply_selector, "parcel binary").toArrow()
    )


def request_word_totals(
    shards: Shards, blocks: pa.Table | pa.RecordBatch
) -> pa.RecordBatch:
    """Build requests for rare-word totals from all blocks of some shards. Records must start with (context, word)."""
    rare_codes = [bigrams[:2][bigrams[:2] < 0] for bigrams in unpack_each(blocks)]
    requesting_shards = np.repeat(
        blocks["shard"].to_numpy(), list(map(len, rare_codes))
    )
    requests = np.stack([np.concatenate(rare_codes), requesting_shards])
    requests = requests.compress(~pd.Index(hash_pairs(*requests)).duplicated(), axis=1)
    return shards.send(shards.of(requests[0]), requests)


class WordTotalsLookup:
    """Shard-local lookup from a word's code to the other fields of its record. Unknown words map to zeros."""

    def __init__(self, common: np.ndarray, blocks: pa.Table) -> None:
        rare_records = unpack_kind(blocks, "totals", common.shape[1] + 1)
        self._common = common
        self._rare_places = pd.Index(rare_records[0])
        self._rare = np.pad(rare_records[1:].T.astype(common.dtype), [(0, 1), (0, 0)])

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        totals = self._common.take(codes, axis=0, mode="clip")
        rare_indices = np.flatnonzero(codes < 0)
        totals[rare_indices] = self._rare[
            self._rare_places.get_indexer(codes[rare_indices])
        ]
        return totals.T.astype(float, order="C")


@dataclass(frozen=True)
class LanguageModel:
    """Counts and ``n_seatings`` seating samples, stored as packed blocks for the lifetime of the application.

    ``words`` holds (code, count) and three table counts per sample: tables in the word's own restaurant, tables serving
    it across all contexts, and tables serving it in the parent. A bigram seen once has only one possible seating, so
    ``single`` holds just (context, word). ``repeated`` holds (context, word, count) and a table count per sample.
    """

    setting: LanguageModelConfig
    n_seatings: int
    words: DataFrame
    single: DataFrame
    repeated: DataFrame

    @property
    def word_fields(self) -> int:
        return 2 + 3 * self.n_seatings

    @property
    def dish_fields(self) -> int:
        return 3 + self.n_seatings

    def grand_totals(self) -> np.ndarray:
        """Sum the totals across all words."""
        partial_sums = _select_packed_records(
            self.words, lambda words: words[1:].sum(axis=1, keepdims=True)
        )
        return unpack_all(partial_sums, self.word_fields - 1).sum(axis=1)

    def common_totals(self) -> Broadcast:
        """Broadcast the totals of the common words, indexed by word code."""
        shape = len(self.setting.common_words.value) + 1, self.word_fields - 1
        totals = np.zeros(shape, np.min_scalar_type(self.setting.n_tokens))
        for common in unpack_each(
            _select_packed_records(self.words, lambda words: words[:, words[0] >= 0])
        ):
            totals[common[0]] = common[1:].T
        return self.words.sparkSession.sparkContext.broadcast(totals)

    def rare_totals(self, requests_df: DataFrame) -> DataFrame:
        """Look up the totals requested by ``request_word_totals`` and route them to the requesting shards."""
        shards = self.setting.shards
        n_fields = self.word_fields

        def lookup_totals(blocks: pa.Table) -> pa.Table:
            words, (requested_codes, requesting_shards) = unpack_kind(
                blocks, "words", n_fields
            ), unpack_kind(blocks, "requests", 2)
            indices = pd.Index(words[0]).get_indexer(requested_codes)
            return pa.table(
                shards.send(
                    requesting_shards[indices >= 0],
                    words.take(indices[indices >= 0], axis=1),
                )
            )

        grouped = group_by_shard(
            words=self.words, requests=shards.delivered(requests_df)
        )
        return shards.delivered(
            grouped.applyInArrow(lookup_totals, PACKED_BLOCK_SCHEMA)
        )

    def commonest_dishes(self, limit: int) -> np.ndarray:
        """Return up to ``limit`` bigrams that are frequent enough to cause shard skew."""
        threshold = self.setting.n_tokens // min(limit, 50 * self.setting.shards.count)
        return unpack_all(
            _select_packed_records(
                self.repeated, lambda bigrams: bigrams[:, bigrams[2] > threshold]
            ),
            self.dish_fields,
        )
