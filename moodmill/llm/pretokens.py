"""Split texts into pre-tokens, the units that a byte-level BPE tokenizer never merges across.

Vectorised operations first split texts into chunks at boundaries that no pre-token can span. A chunk that is a single
word in Latin letters is one pre-token. Every other distinct chunk goes through the tokenizer's own special tokens,
normaliser and pre-tokenizer, which avoids having to match the library's Unicode tables.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moodmill.llm.batches import TokenizedTexts, to_list_array, utf8_bytes

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_TO_ALPHABET = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
_FROM_ALPHABET = {code_point: byte for byte, code_point in _TO_ALPHABET.items()}

# Normalisers and pre-tokenizers, as (type, pattern), for which the chunk boundaries are known to be valid.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_KNOWN_NORMALIZERS = {("NFC", None), ("Lowercase", None), ("Replace", r"\s+")}
_KNOWN_PRETOKENIZERS = (
    [("ByteLevel", None)],
    [("Split", _WORD_PATTERN), ("ByteLevel", None)],
)
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def to_byte_level_string(data: bytes) -> str:
    """Encode bytes in the alphabet used by byte-level vocabularies."""
    return data.decode("latin-1").translate(_TO_ALPHABET)


def unspell(spelled: str) -> bytes:
    return spelled.translate(_FROM_ALPHABET).encode("latin-1")


def _flatten_steps(component: dict | None) -> list[dict]:
    if component and component["type"] == "Sequence":
        return component.get("normalizers") or component.get("pretokenizers") or []
    return [component] if component else []


def _step_signatures(steps: list[dict]) -> list[tuple[str, str | None]]:
    return [(step["type"], step.get("pattern", {}).get("Regex")) for step in steps]


def _is_plain_tag(added: dict) -> bool:
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return bool(re.fullmatch(r"<[|/]?\w+\|?>", added["content"])) and not any(
        map(added.get, options)
    )


def read_tokenizer(path: str, base_dir: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, resolving a relative path against ``base_dir`` or ``$TOKENIZER_DIR``.

    Raises ValueError unless it defines a byte-level BPE tokenizer that this module can reproduce exactly.
    """
    with open(
        os.path.join(base_dir or os.environ.get("TOKENIZER_DIR", ""), path),
        encoding="utf-8",
    ) as file:
        definition = file.read()
    config = json.loads(definition)
    model = config["model"]
    pretokenizers = _flatten_steps(config["pre_tokenizer"])
    if not (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and _KNOWN_NORMALIZERS.issuperset(
            _step_signatures(_flatten_steps(config["normalizer"]))
        )
        and _step_signatures(pretokenizers) in _KNOWN_PRETOKENIZERS
        and pretokenizers[0].get("use_regex", True)
        and not pretokenizers[-1]["add_prefix_space"]
        and all(map(_is_plain_tag, config["added_tokens"]))
    ):
        raise ValueError(f"{path} is no byte-level BPE tokenizer of a known kind")
    return definition


def _split_into_chunks(texts: pa.Array) -> TokenizedTexts:
    """Split before each run of ASCII whitespace, and before a comma or period that follows an ASCII letter."""
    data, offsets = utf8_bytes(texts)
    is_space = (data == ord(" ")) | (data - np.uint8(9) <= 4)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3, so never split after characters with those leads.
    for is_lead_byte, length in ((data == 0xC2, 2), (data - np.uint8(0xE1) <= 2, 3)):
        is_boundary[np.flatnonzero(is_lead_byte) + length] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return TokenizedTexts(
        np.searchsorted(boundaries, offsets),
        chunks.indices.to_numpy(),
        chunks.dictionary.cast(pa.string()),
    )


class Pretokenizer:
    """Reproduces a tokenizer's pre-tokenization. A pre-token is a piece of normalised text or a key of ``specials``."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = {
            token.content: token_id
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        ).split
        self._normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        self._cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        (probe,) = self._pretokens_of(" A")
        self._keeps_space = " " in probe
        self._keeps_case = "A" in probe

    def _pretokens_of(self, chunk: str) -> list[str]:
        pretokens = []
        for index, part in enumerate(self._around_specials(chunk)):
            if index % 2:
                pretokens.append(part)
            else:
                pretokens += [
                    unspell(piece).decode()
                    for piece, _ in self._cut(self._normalize(part))
                ]
        return pretokens

    def _as_pretokens(self, words: pa.Array) -> pa.ListArray:
        words = words if self._keeps_space else pc.ascii_ltrim_whitespace(words)
        return to_list_array(
            np.arange(len(words) + 1),
            words if self._keeps_case else pc.utf8_lower(words),
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split each text into pre-tokens. Null text is treated as empty."""
        chunks = _split_into_chunks(texts)
        is_word = pc.match_substring_regex(chunks.distinct, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        word_pretokens = self._as_pretokens(chunks.distinct.filter(is_word))
        other_pretokens = pa.array(
            map(self._pretokens_of, chunks.distinct.filter(~is_word).to_pylist()),
            word_pretokens.type,
        )
        pretoken_lists = pa.concat_arrays([word_pretokens, other_pretokens])
        chunk_to_list = (
            np.where(
                is_word, np.cumsum(is_word), len(word_pretokens) + np.cumsum(~is_word)
            )
            - 1
        )
        pretokens = pretoken_lists.values.dictionary_encode()
        ids_by_chunk = to_list_array(pretoken_lists.offsets, pretokens.indices).take(
            chunk_to_list[chunks.indices]
        )
        return TokenizedTexts(
            ids_by_chunk.offsets.to_numpy()[chunks.offsets],
            ids_by_chunk.values.to_numpy(),
            pretokens.dictionary,
        )
