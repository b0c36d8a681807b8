"""Token counts, ids and decoded texts must match those of the tokenizers library."""

import json
import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from moodmill.llm import bpe
from moodmill.llm.bpe_trie import TrieEncoder
from moodmill.llm.pretokens import Pretokenizer, read_tokenizer, to_byte_level_string
from moodmill.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    tokenizer_file,
)
from tests.support import assert_same_rows, create_dataframe, collect_tuples

PIECES = [
    *"aAsté×ßÿµªº1½.,!'\" \t\n\r\x0b\x1c\x85\xa0",
    *"\u1680\u180e\u2003\u200b\u2028\u3000\u0301\u0338Σİ漢😀\0<|>",
    *[
        "  ",
        " the",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "...",
        "aaaaaaa",
        "2026",
    ],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def definition(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(9)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 60_000),
        "ab" * 20_000,
        " " * 5000,
        "twice over",
        "twice over",
        "no id",
    ]
    return texts, [*range(len(texts) - 3), -1, -1, None]


@pytest.mark.parametrize("head_bytes", [0, 2000, 2**24])
def test_token_counts_match_reference_regardless_of_broadcast_size(
    spark, definition, documents, head_bytes
):
    texts, ids = documents
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encoding))
        for doc_id, text, encoding in zip(ids, texts, encodings)
    ]
    assert_same_rows(
        collect_tuples(
            count_tokens(make_corpus(spark, texts, ids), definition, head_bytes)
        ),
        expected,
    )


def test_encode_and_decode_match_reference(spark, definition, documents):
    (texts, ids), reference = documents, Tokenizer.from_str(definition)
    encoded = [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    decoded = reference.decode_batch(encoded, skip_special_tokens=False)
    docs_df = make_corpus(spark, texts, ids)
    assert_same_rows(
        collect_tuples(bpe.encode_texts(docs_df, definition, with_decoded=True)),
        list(zip(ids, encoded, decoded)),
    )
    assert_same_rows(
        collect_tuples(
            bpe.decode_ids(bpe.encode_texts(docs_df, definition), definition)
        ),
        list(zip(ids, decoded)),
    )


def test_decoding_skips_null_and_unknown_ids(spark, definition):
    encoded_df = create_dataframe(
        spark,
        "doc_id long, ids array<int>",
        [(0, None), (1, [158, None, -4, 10**6, 300])],
    )
    expected = Tokenizer.from_str(definition).decode([158, 300])
    assert sorted(collect_tuples(bpe.decode_ids(encoded_df, definition))) == [
        (0, ""),
        (1, expected),
    ]


def test_handles_empty_input(spark, definition):
    empty_df = make_corpus(spark, [])
    assert (
        count_tokens(empty_df, definition).count()
        == bpe.encode_texts(empty_df, definition).count()
        == 0
    )


def test_pretokenizer_matches_reference_at_chunk_boundaries(definition):
    characters = [chr(code) for code in range(0x3100)]
    text = "".join(f"a{char} \n{char}.{char}, b" for char in characters)
    pretokenizer = Pretokenizer(definition)
    actual = pretokenizer.split(pa.array([text]))
    reference = pretokenizer.tokenizer
    normalized = (
        reference.normalizer.normalize_str(text) if reference.normalizer else text
    )
    expected = [
        pretoken for pretoken, _ in reference.pre_tokenizer.pre_tokenize_str(normalized)
    ]
    assert [
        to_byte_level_string(pretoken.encode())
        for pretoken in actual.distinct.take(actual.indices).to_pylist()
    ] == expected


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 12:
        pair = tuple(
            rng.choices([token for token in vocabulary if len(token) < 4], k=2)
        )
        if "".join(pair) not in vocabulary:
            vocabulary["".join(pair)] = len(vocabulary)
            merges.append(pair)
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    reference = BPE(vocabulary, merges)
    actual = TrieEncoder({"vocab": vocabulary, "merges": merges}).encode(
        [word.encode() for word in words]
    )
    assert actual == [
        [token.id for token in reference.tokenize(word)] for word in words
    ]


def test_rejects_unsupported_tokenizer(definition, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(definition) | {"pre_tokenizer": {"type": "Metaspace"}})
    )
    with pytest.raises(ValueError):
        read_tokenizer("other.json", str(tmp_path))
