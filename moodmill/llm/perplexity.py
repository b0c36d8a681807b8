"""Score texts with a hierarchical Pitman-Yor model.

A token's probability is its mean predictive probability across the model's Gibbs samples. Each token is shuffled to
the shard that holds its bigram, scored there, and added to its row's total. The most frequent bigrams are broadcast to
all shards, so their tokens can be salted by row to avoid skew.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    find_run_starts,
    split_ranges_by_size,
    slice_text_batches,
)
from moodmill.llm.bigrams import hash_pairs, tokenize_and_hash
from moodmill.llm.parcels import PACKED_BLOCK_SCHEMA, unpack_all
from moodmill.llm.restaurants import (
    LanguageModel,
    LanguageModelConfig,
    WordTotalsLookup,
    group_by_shard,
    unpack_kind,
    request_word_totals,
)
from moodmill.llm.staging import stage

HOT_DISHES = 2**20
# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1

# Log probabilities are summed as fixed-point integers, split into high and low parts, so sums are order-independent.
_SCORE_UNIT, _LOW_BITS = -(2.0**-34), 24
_SUM_FIELDS = 8
_SCORING_SLICE_BYTES = 2**18
_TOTALS_SCHEMA = (
    "row long, n_tokens long, n_known long, base_score double, score double"
)


class _BigramCountLookup:
    """Per-shard lookup of each bigram's count and its table count in each sample. Unseen bigrams return zeros."""

    def __init__(self, single: np.ndarray, repeated: np.ndarray) -> None:
        keys, first_indices = np.unique(
            hash_pairs(repeated[0], repeated[1]), return_index=True
        )
        self._places = pd.Index(
            np.concatenate([keys, hash_pairs(single[0], single[1])])
        )
        self._places = self._places if self._places.is_unique else self._places.unique()
        self._seatings = np.vstack(
            [
                repeated[2:, first_indices].T,
                np.ones(len(repeated) - 2),
                np.zeros(len(repeated) - 2),
            ]
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.minimum(self._places.get_indexer(keys), len(self._seatings) - 2)
        return self._seatings.take(indices, axis=0).T.copy()


def _log_probabilities(
    dishes: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
    grand_totals: np.ndarray,
    config: LanguageModelConfig,
) -> np.ndarray:
    """Compute each token's baseline and model log10 probabilities from its bigram, context and word counts."""
    (customers, *table_samples), prob_sum = dishes, 0.0
    for sample_index, tables in enumerate(table_samples):
        context_field = 3 * sample_index + 1
        parent_fields = slice(3 * sample_index + 2, 3 * sample_index + 4)
        parent_prob = config.parent.predict(
            *words[parent_fields], *grand_totals[parent_fields], config.uniform
        )
        prob_sum += config.contexts.predict(
            customers, tables, contexts[0], contexts[context_field], parent_prob
        )
    unigram_prob = (words[0] + BASE_SMOOTHING) / (
        config.n_tokens + BASE_SMOOTHING * (config.n_words + 1)
    )
    return np.log10([unigram_prob, prob_sum / len(table_samples)])


def _sum_by_row(records: np.ndarray) -> np.ndarray:
    """Sum (row, end tokens, tokens, unknown tokens, both scores' high parts, both low parts) records by row key."""

    def sum_runs(run_records: np.ndarray) -> np.ndarray:
        starts = find_run_starts(run_records[0])
        return np.vstack(
            [run_records[0, starts], np.add.reduceat(run_records[1:], starts, axis=1)]
        )

    # A row's tokens are mostly contiguous, so pre-aggregating runs leaves few records to sort.
    run_sums = sum_runs(records)
    sums = sum_runs(run_sums.take(np.argsort(run_sums[0]), axis=1))
    return np.vstack(
        [sums[:4], sums[4:6] + (sums[6:] >> _LOW_BITS), sums[6:] & 2**_LOW_BITS - 1]
    )


def _merge_partial_scores(parcels: pa.Table) -> pa.Table:
    row_keys, n_end_tokens, *sums = _sum_by_row(unpack_all(parcels, _SUM_FIELDS))
    # Duplicate rows share a key and each contributes one end token, so divide by that count to get per-row totals.
    n_tokens, n_unknown = np.array(sums[:2]) // n_end_tokens
    base_score, score = (
        (np.ldexp(sums[2:4], _LOW_BITS) + sums[4:]) * _SCORE_UNIT / n_end_tokens
    )
    counts = {"n_tokens": n_tokens, "n_known": n_tokens - n_unknown}
    return pa.table(
        {"row": row_keys, **counts, "base_score": base_score, "score": score}
    )


def _totals_by_row(texts: DataFrame, model: LanguageModel) -> DataFrame:
    config = model.setting
    shards = model.setting.shards
    n_fields = model.dish_fields
    common_totals = model.common_totals()
    grand_totals = model.grand_totals()
    hot_bigrams = texts.sparkSession.sparkContext.broadcast(
        model.commonest_dishes(HOT_DISHES)
    )
    end_code = config.codes().encode(tokenize_and_hash(pa.array([""]))[0]).item()

    def emit_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = config.codes()
        hot_keys = pd.Index(hash_pairs(*hot_bigrams.value[:2]))
        for batch in slice_text_batches(batches):
            distinct_words, indices, lengths = tokenize_and_hash(batch["text"])
            words = encoder.encode(distinct_words)[indices]
            row_keys = np.repeat(batch["row"].to_numpy(), lengths)
            tokens = np.stack([np.roll(words, 1), words, row_keys])
            bigram_keys = hash_pairs(tokens[0], words)
            yield shards.send(
                shards.of(
                    bigram_keys ^ row_keys * (hot_keys.get_indexer(bigram_keys) >= 0)
                ),
                tokens,
            )

    def score_tokens(tokens: pa.Table, parcels: pa.Table) -> pa.Table:
        bigram_lookup = _BigramCountLookup(
            unpack_kind(parcels, "single", 2),
            np.hstack([hot_bigrams.value, unpack_kind(parcels, "repeated", n_fields)]),
        )
        totals = WordTotalsLookup(common_totals.value, parcels)
        partial_sums = [np.empty((_SUM_FIELDS, 0), np.int64)]
        for start, stop in split_ranges_by_size(
            pc.binary_length(tokens["parcel"]).to_numpy(), _SCORING_SLICE_BYTES
        ):
            contexts, words, row_keys = unpack_all(tokens[start:stop], 3)
            bigram_counts = bigram_lookup[hash_pairs(contexts, words)]
            word_totals = totals[words]
            scores = _log_probabilities(
                bigram_counts, totals[contexts], word_totals, grand_totals, config
            )
            quantized = np.rint(scores / _SCORE_UNIT).astype(np.int64)
            counts = [words == end_code, np.ones_like(row_keys), word_totals[0] == 0]
            partial_sums.append(
                _sum_by_row(
                    np.vstack(
                        [
                            row_keys,
                            *counts,
                            quantized >> _LOW_BITS,
                            quantized & 2**_LOW_BITS - 1,
                        ]
                    )
                )
            )
        row_sums = _sum_by_row(np.hstack(partial_sums))
        return pa.table(shards.send(shards.of(row_sums[0]), row_sums))

    # The texts are read only once: Spark reuses the token shuffle for both the word total requests and scoring.
    tokens_by_shard = shards.delivered(
        texts.mapInArrow(emit_tokens, PACKED_BLOCK_SCHEMA)
    ).groupBy("shard")
    rare_totals = model.rare_totals(
        tokens_by_shard.applyInArrow(
            lambda tokens: pa.table(request_word_totals(shards, tokens)),
            PACKED_BLOCK_SCHEMA,
        )
    )
    counts_by_shard = group_by_shard(
        single=model.single, repeated=model.repeated, totals=rare_totals
    )
    partial_scores = shards.delivered(
        tokens_by_shard.cogroup(counts_by_shard).applyInArrow(
            score_tokens, PACKED_BLOCK_SCHEMA
        )
    )
    return partial_scores.groupBy("shard").applyInArrow(
        _merge_partial_scores, _TOTALS_SCHEMA
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a smoothed unigram model.
    ``n_known`` counts the tokens seen in training. Null text is treated as empty, so it has only the end token.
    Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    row_key = F.xxhash64("doc_id", F.isnull("doc_id"), "text").alias("row")
    totals = stage(_totals_by_row(docs.select(row_key, "text"), model))
    scored = docs.select("doc_id", row_key).join(totals, "row").drop("row")
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
