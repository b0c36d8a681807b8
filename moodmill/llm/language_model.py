"""Fit a hierarchical Pitman-Yor bigram model by Gibbs sampling. See ``restaurants`` for the model definition.

In Chinese restaurant process terms, each context is a restaurant, each bigram a dish and each occurrence a customer.
A sweep resamples the table count of every bigram, given the previous sweep's totals. The table count deltas are then
shuffled by word, and each word's table count in the parent restaurant is resampled in turn.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.draws import DEFAULT_SEED
from moodmill.llm.batches import slice_batches, slice_text_batches
from moodmill.llm.bigrams import (
    count_pairs,
    count_words,
    merge_pair_counts,
    hash_pairs,
    tokenize_and_hash,
)
from moodmill.llm.frequent import head_threshold
from moodmill.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Shards,
    pack,
    unpack_all,
    unpack_each,
)
from moodmill.llm.restaurants import (
    LanguageModel,
    LanguageModelConfig,
    WordTotalsLookup,
    group_by_shard,
    unpack_kind,
    request_word_totals,
)
from moodmill.llm.seating import PitmanYor
from moodmill.llm.staging import stage

COMMON_WORDS = 2**20
TOKENS_PER_SHARD = 1_600_000


def _build_model_config(
    texts: DataFrame, context_prior: PitmanYor, parent_prior: PitmanYor, seed: int
) -> LanguageModelConfig:
    spark = texts.sparkSession
    partial_counts = texts.mapInArrow(count_words, "word long, count long")
    with ExitStack() as cleanup_stack:
        counts = stage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            until=cleanup_stack,
        )
        n_tokens, n_words = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        common_words = counts.where(
            F.col("count") > head_threshold(counts, COMMON_WORDS)
        ).toArrow()
    ranked_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )["word"].to_numpy()
    shards = Shards.for_records(spark, n_tokens, TOKENS_PER_SHARD)
    return LanguageModelConfig(
        context_prior,
        parent_prior,
        seed,
        n_tokens,
        n_words,
        spark.sparkContext.broadcast(ranked_words),
        shards,
    )


def _build_bigram_counts(texts: DataFrame, config: LanguageModelConfig) -> DataFrame:
    """Return two blocks per shard: singleton bigrams (``is_single``) and repeated bigrams, each with one table."""
    shards = config.shards

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = config.codes()
        for batch in slice_text_batches(batches):
            words, indices, _ = tokenize_and_hash(batch["text"])
            pairs = count_pairs(encoder.encode(words), indices)
            yield shards.send(shards.of(hash_pairs(pairs[0], pairs[1])), pairs)

    def merge_counts(blocks: pa.Table) -> pa.Table:
        pairs = merge_pair_counts(unpack_all(blocks, 3))
        single = pairs[:2].compress(pairs[2] == 1, axis=1)
        repeated = pairs.compress(pairs[2] > 1, axis=1)
        packed = [pack(single), pack(np.vstack([repeated, np.ones_like(repeated[0])]))]
        return pa.table(
            {
                "shard": [blocks["shard"][0].as_py()] * 2,
                "parcel": packed,
                "is_single": [True, False],
            }
        )

    partial_counts = shards.delivered(
        texts.mapInArrow(count_bigrams, PACKED_BLOCK_SCHEMA)
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, f"{PACKED_BLOCK_SCHEMA}, is_single boolean"
    )


def _sum_by_word(records: np.ndarray) -> np.ndarray:
    word_indices, words = pd.factorize(records[0])
    return np.vstack(
        [
            words,
            *(
                np.bincount(word_indices, values, len(words)).astype(np.int64)
                for values in records[1:]
            ),
        ]
    )


def _word_count_deltas(dishes: np.ndarray) -> np.ndarray:
    """Aggregate bigram records into per-word deltas: (code, count, tables as context, tables as word).

    Input records are (context, word, customers, tables). The last two fields default to 1 if omitted.
    """
    customers, tables = dishes[2:] if len(dishes) > 2 else np.ones_like(dishes)
    zeros = np.zeros_like(tables)
    return _sum_by_word(
        np.block(
            [list(dishes[:2]), [zeros, customers], [tables, zeros], [zeros, tables]]
        )
    )


def _update_word_counts(
    model: LanguageModel,
    dishes: DataFrame,
    n_parent_tables: int,
    sweep: int,
    n_retained: int,
) -> DataFrame:
    """Return word counts with the last ``n_retained`` samples, plus a new one built from the deltas in ``dishes``."""
    config = model.setting
    shards = model.setting.shards
    n_fields = model.word_fields
    draws = config.draws(np.zeros(1, np.int64), sweep, "parent")
    rate = (
        config.parent.draw_opening_rates(np.array([n_parent_tables]), draws)
        * config.uniform
    )

    def emit_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "parcel"):
            deltas = _sum_by_word(
                np.hstack(list(map(_word_count_deltas, unpack_each(batch))))
            )
            yield shards.send(shards.of(deltas[0]), deltas)

    def resample_parent_tables(blocks: pa.Table) -> pa.Table:
        previous = unpack_kind(blocks, "words", n_fields)
        combined = np.hstack(
            [previous[[0, 1, -3, -2]], unpack_kind(blocks, "gains", 4)]
        )
        codes, counts, context_tables, word_tables = _sum_by_word(combined)
        parent_tables = config.parent.draw_tables(
            word_tables, np.full(len(codes), rate), config.draws(codes, sweep)
        )
        words = np.vstack(
            [
                codes,
                counts,
                *previous[n_fields - 3 * n_retained :],
                context_tables,
                word_tables,
                parent_tables,
            ]
        )
        return pa.table({"shard": blocks["shard"][:1], "parcel": [pack(words)]})

    deltas = shards.delivered(
        dishes.select("parcel").mapInArrow(emit_deltas, PACKED_BLOCK_SCHEMA)
    )
    return group_by_shard(words=model.words, gains=deltas).applyInArrow(
        resample_parent_tables, PACKED_BLOCK_SCHEMA
    )


def _run_gibbs_sweep(
    model: LanguageModel, sweep: int, n_retained: int, until: ExitStack | None
) -> LanguageModel:
    """Run one Gibbs sweep and return the model with the new sample and the last ``n_retained`` earlier samples."""
    config = model.setting
    n_fields = model.dish_fields
    common_totals, (*_, n_parent_customers, n_parent_tables) = (
        model.common_totals(),
        model.grand_totals(),
    )

    def request_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            request_word_totals(config.shards, batch)
            for batch in slice_batches(batches, "parcel")
        )

    def resample_tables(blocks: pa.Table) -> pa.Table:
        bigrams = unpack_kind(blocks, "dishes", n_fields)
        totals = WordTotalsLookup(common_totals.value, blocks)
        (context_indices, contexts), (word_indices, words) = pd.factorize(
            bigrams[0]
        ), pd.factorize(bigrams[1])
        opening_rates = config.contexts.draw_opening_rates(
            totals[contexts][-3], config.draws(contexts, sweep, "open")
        )
        parent_probs = config.parent.draw_probabilities(
            *totals[words][-2:],
            n_parent_customers,
            n_parent_tables,
            config.uniform,
            config.draws(words, sweep, "menu"),
        )
        draws = config.draws(hash_pairs(bigrams[0], bigrams[1]), sweep, "seat")
        tables = config.contexts.draw_tables(
            bigrams[2],
            opening_rates[context_indices] * parent_probs[word_indices],
            draws,
        )
        resampled = np.vstack([bigrams[:3], bigrams[n_fields - n_retained :], tables])
        deltas = np.vstack([bigrams[:2], np.zeros_like(tables), tables - bigrams[-1]])
        packed = {
            "parcel": [pack(resampled)],
            "changes": [pack(deltas.compress(deltas[3], axis=1))],
        }
        return pa.table({"shard": blocks["shard"][:1], **packed})

    rare_totals = model.rare_totals(
        model.repeated.select("shard", "parcel").mapInArrow(
            request_totals, PACKED_BLOCK_SCHEMA
        )
    )
    grouped = group_by_shard(dishes=model.repeated, totals=rare_totals)
    repeated = stage(
        grouped.applyInArrow(resample_tables, f"{PACKED_BLOCK_SCHEMA}, changes binary"),
        until,
    )
    deltas = repeated.select(F.col("changes").alias("parcel"))
    words = stage(
        _update_word_counts(model, deltas, n_parent_tables, sweep, n_retained), until
    )
    common_totals.destroy()
    return replace(model, n_seatings=n_retained + 1, words=words, repeated=repeated)


def fit_language_model(
    docs: DataFrame,
    context_prior: PitmanYor = PitmanYor(discount=0.9, strength=100.0),
    parent_prior: PitmanYor = PitmanYor(discount=0.5, strength=10.0),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row, including duplicates. Null text is treated as empty.

    Sampling starts with one table per bigram, which is equivalent to Kneser-Ney smoothing. The first ``burn_in``
    sweeps are discarded and the next ``samples`` are retained. The result does not depend on partitioning. Words are
    identified by 63-bit hashes. If the input is empty, every token maps to the unknown word, with probability 1.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(f"cannot keep {samples} sweeps after {burn_in}")
    config = _build_model_config(docs.select("text"), context_prior, parent_prior, seed)
    bigrams = stage(_build_bigram_counts(docs.select("text"), config))
    model = LanguageModel(
        config,
        1,
        bigrams.limit(0),
        bigrams.where("is_single"),
        bigrams.where("NOT is_single"),
    )
    # Delete each sweep's staged data as soon as the next sweep has written its own.
    cleanup_stacks = [ExitStack() for _ in range(burn_in + samples)]
    model = replace(
        model,
        words=stage(
            _update_word_counts(model, bigrams, config.n_words, 0, 0), cleanup_stacks[0]
        ),
    )
    for n_completed, (previous_stack, next_stack) in enumerate(
        pairwise([*cleanup_stacks, None])
    ):
        with previous_stack:
            model = _run_gibbs_sweep(
                model, n_completed + 1, max(n_completed - burn_in, 0), next_stack
            )
    return model
