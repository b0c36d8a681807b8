"""Encode a corpus to BPE token ids and decode ids to text, without a shuffle.

Each task splits its texts into pre-tokens, encodes the uncached ones with a trie, and assembles each document's
ids with array operations. Results match the ``tokenizers`` library without added special tokens.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    split_ranges_by_size,
    slice_text_batches,
)
from moodmill.llm.bpe_trie import TrieEncoder
from moodmill.llm.pretokens import Pretokenizer, unspell

# Per-task memory limits: bytes of words per trie, bytes of encodings cached across slices, and ids per decode batch.
TRIE_BYTES = 2**17
MAX_CACHE_BYTES = 2**25
DECODE_BATCH_IDS = 2**21

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._pretokenizer = Pretokenizer(tokenizer_json)
        self._trie = TrieEncoder(json.loads(tokenizer_json)["model"])
        self._forget()

    def _forget(self) -> None:
        special_tokens = self._pretokenizer.specials
        self._words = pa.array(list(special_tokens), pa.string())
        self._ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], _TOKEN_IDS_TYPE
        )

    def _learn(self, words: pa.Array) -> None:
        # Sort the words to maximize prefix sharing within each trie.
        words = words.filter(pc.invert(pc.is_in(words, self._words))).sort()
        encoded = [
            pa.array(
                self._trie.encode(
                    words[start:stop].cast(pa.binary()).to_numpy(zero_copy_only=False)
                ),
                _TOKEN_IDS_TYPE,
            )
            for start, stop in split_ranges_by_size(
                pc.binary_length(words).to_numpy(), TRIE_BYTES
            )
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *encoded])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        pretokens = self._pretokenizer.split(texts)
        self._learn(pretokens.distinct)
        ids_per_pretoken = self._ids.take(
            pc.index_in(pretokens.distinct, self._words)
        ).take(pretokens.indices)
        return to_list_array(
            ids_per_pretoken.offsets.to_numpy()[pretokens.offsets],
            ids_per_pretoken.values,
        )


class _Decoder:
    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._restores_bytes = config["decoder"] is not None
        if self._restores_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unknown kind of decoder: {config['decoder']['type']}")
        to_bytes = unspell if self._restores_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            added_token["id"]: added_token["content"].encode()
            for added_token in config["added_tokens"]
        }
        # The trailing null entry is a sentinel for out-of-vocabulary ids.
        self._pieces = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._pieces) - 1
        tokens = self._pieces.take(
            np.minimum(
                ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
                unknown_id,
            )
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(offsets, tokens.drop_null()),
            b"" if self._restores_bytes else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame, tokenizer_json: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row's full text with a tokenizer from ``read_tokenizer``, returning ``doc_id`` and ``ids``.

    ``with_decoded`` adds a ``decoded`` column in the same pass, matching the output of ``decode_ids``. A special token
    in the text encodes to a single id. Null text yields an empty list. Duplicate rows and null ``doc_id`` values are
    preserved. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_broadcast.value)
        decoder = _Decoder(tokenizer_broadcast.value) if with_decoded else None
        for batch in slice_text_batches(batches):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", decoder(encoded["ids"]))
                if decoder
                else encoded
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and the ``decoded`` text.

    A byte-level decoder restores the bytes, replacing invalid UTF-8 with U+FFFD; without a decoder, tokens are joined
    with spaces. Null and unknown ids are skipped, and a null list is treated as empty. Other columns are ignored.
    """
    tokenizer_broadcast = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(tokenizer_broadcast.value)
        for batch in batches:
            for start, stop in split_ranges_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), DECODE_BATCH_IDS
            ):
                batch_slice = batch[start:stop]
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "decoded": decoder(batch_slice["ids"]),
                    }
                )

    inputs = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return inputs.mapInArrow(decode, "doc_id long, decoded string")
