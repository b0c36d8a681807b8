"""Compute exact token counts without materializing token ids.

Each distinct pre-token in the corpus is tokenized once to get its subword count. Each document is reduced to its
pre-token frequencies, which are joined to those counts and summed. The most frequent pre-tokens (the head) would skew
that join, so they are broadcast up to a fixed size and joined map-side; only the rest (the tail) are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    list_parent_indices,
    segment_sums,
    slice_text_batches,
)
from moodmill.llm.frequent import head_threshold
from moodmill.llm.pretokens import Pretokenizer, to_byte_level_string
from moodmill.llm.staging import stage

HEAD_BYTES = 16 * 2**20

_PARTIAL_COUNTS_SCHEMA = "doc_id long, n_bytes long, head_tokens long, tail array<struct<pretoken: string, frequency: long>>"


def _build_vocabulary(texts: DataFrame, tokenizer_broadcast: Broadcast) -> DataFrame:
    """Return each distinct pre-token with its corpus frequency (``count``) and subword count (``pieces``)."""

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = Pretokenizer(tokenizer_broadcast.value)
        for batch in slice_text_batches(batches):
            pretokens = pretokenizer.split(batch["text"])
            yield pa.record_batch(
                {
                    "pretoken": pretokens.distinct,
                    "count": np.bincount(pretokens.indices),
                }
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = Pretokenizer(tokenizer_broadcast.value)
        special_tokens = pretokenizer.specials
        tokenize = pretokenizer.tokenizer.model.tokenize
        for batch in batches:
            piece_counts = [
                (
                    1
                    if text in special_tokens
                    else len(tokenize(to_byte_level_string(text.encode())))
                )
                for text in batch["pretoken"].tolist()
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))

    batch_counts = texts.select("text").mapInArrow(
        count_pretokens, "pretoken string, count long"
    )
    corpus_counts = batch_counts.groupBy("pretoken").agg(F.sum("count").alias("count"))
    return corpus_counts.mapInArrow(
        add_piece_counts, "pretoken string, count long, pieces int"
    )


def _join_head(
    pretokens: TokenizedTexts, head: pa.Table
) -> tuple[np.ndarray, pa.ListArray]:
    """Return, per text, the token count of its head pre-tokens and the frequencies of its tail pre-tokens."""
    n_texts = len(pretokens.offsets) - 1
    n_distinct = max(len(pretokens.distinct), 1)
    keys, frequency = np.unique(
        list_parent_indices(pretokens.offsets) * n_distinct + pretokens.indices,
        return_counts=True,
    )
    text_idx, pretoken_idx = np.divmod(keys, n_distinct)
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))

    head_positions = pc.index_in(head["pretoken"], pretokens.distinct)
    piece_counts = np.zeros(n_distinct, np.int64)
    piece_counts[head_positions.drop_null().to_numpy()] = (
        head["pieces"].filter(head_positions.is_valid()).to_numpy()
    )
    in_tail = piece_counts[pretoken_idx] == 0
    tail = pa.StructArray.from_arrays(
        [pretokens.distinct.take(pretoken_idx[in_tail]), pa.array(frequency[in_tail])],
        ["pretoken", "frequency"],
    )
    return segment_sums(piece_counts[pretoken_idx] * frequency, offsets), to_list_array(
        sizes_to_offsets(in_tail)[offsets], tail
    )


def count_tokens(
    docs: DataFrame, tokenizer: str, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, using a definition from ``read_tokenizer``.

    No tokens are added or truncated, and a special token in the text counts as one token. Null text has zero bytes
    and zero tokens. Duplicate rows and null ids are preserved. Other columns are ignored. ``head_bytes`` limits the
    broadcast size and does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokenizer_broadcast = sc.broadcast(tokenizer)
    vocabulary = stage(_build_vocabulary(texts, tokenizer_broadcast))
    in_head = F.col("count") > head_threshold(
        vocabulary, head_bytes, F.octet_length("pretoken") + 8
    )
    head_broadcast = sc.broadcast(
        vocabulary.filter(in_head).select("pretoken", "pieces").toArrow()
    )

    def count_head_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pretokenizer = Pretokenizer(tokenizer_broadcast.value)
        for batch in slice_text_batches(batches):
            head_tokens, tail = _join_head(
                pretokenizer.split(batch["text"]), head_broadcast.value
            )
            n_bytes = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "head_tokens": head_tokens,
                    "tail": tail,
                }
            )

    partial_counts = stage(
        texts.mapInArrow(count_head_tokens, _PARTIAL_COUNTS_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    tail_tokens = (
        partial_counts.select("row", F.inline("tail"))
        .join(vocabulary.filter(~in_head), "pretoken")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("tail_tokens"))
    )
    n_tokens = F.col("head_tokens") + F.coalesce("tail_tokens", F.lit(0))
    return partial_counts.join(tail_tokens, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
