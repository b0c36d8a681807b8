"""Bigram extraction and counting, using compact word codes to reduce the language model's shuffle size."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from moodmill.llm.batches import (
    hash_strings,
    split_lowercase_words,
    find_run_starts,
    mix64,
    slice_text_batches,
)


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary as negative 63-bit hashes, each token's vocabulary index, and each text's token count.

    A text's tokens are its lowercased words plus an end-of-text marker, the empty string. The marker is also the
    context of a text's first token, so rolling the tokens by one position gives their contexts.
    """
    tokenized = split_lowercase_words(texts)
    word_hashes = hash_strings(
        pa.concat_arrays([tokenized.distinct, pa.array([""], tokenized.distinct.type)])
    )
    indices = np.insert(
        tokenized.indices, tokenized.offsets[1:], len(tokenized.distinct)
    )
    return (
        (word_hashes | np.uint64(2**63)).view(np.int64),
        indices,
        np.diff(tokenized.offsets) + 1,
    )


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        word_hashes, indices, _ = tokenize_and_hash(batch["text"])
        yield pa.record_batch({"word": word_hashes, "count": np.bincount(indices)})


class WordCodes:
    """Encodes common words as their rank, which compresses well. Other words keep their hash, which is negative."""

    def __init__(self, common: np.ndarray) -> None:
        self._ranks = pd.Index(common)

    def encode(self, word_hashes: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(word_hashes)
        return np.where(ranks >= 0, ranks, word_hashes)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each pair of 64-bit values into a single 64-bit hash."""
    return (mix64(first.view(np.uint64) + 1) + second.view(np.uint64)).view(np.int64)


def count_pairs(codes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return (context, word, count) for the distinct bigrams in a token sequence."""
    pairs, counts = np.unique(
        np.roll(indices, 1).astype(np.int64) * len(codes) + indices, return_counts=True
    )
    return np.stack([codes[pairs // len(codes)], codes[pairs % len(codes)], counts])


def merge_pair_counts(pairs: np.ndarray) -> np.ndarray:
    """Sum the counts per bigram and sort by context for the best compression."""
    contexts = pd.factorize(pairs[0], sort=True)[0]
    words = pd.factorize(pairs[1])[0]
    pairs = pairs.take(np.argsort(contexts * len(words) + words), axis=1)
    starts = find_run_starts(pairs[0], pairs[1])
    return np.vstack([pairs[:2, starts], np.add.reduceat(pairs[2], starts)])
