"""Helpers for building small synthetic test corpora."""

import os
import random
import re

import pytest

from moodmill.llm.pretokens import read_tokenizer
from tests.support import create_dataframe

# Every test document has extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "counts",
    "score",
    "row",
    "tokens",
    "label",
    "document",
    "matches",
    "toxic",
    "kept",
)
SCHEMA = "doc_id long, text string, source string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\xa0b\u2003c\x85d\x1ce\0f",
    "ÉCOLE École e\u0301cole İstanbul \u212a ΟΔΟΣ 👩\u200d👩\u200d👧 漢字",
    "same same same same same same same",
    "line\nline\n\n \nline \nline\r\nline",
]


def make_corpus(spark, texts, ids=None, sources=None):
    """Create a DataFrame of documents with three partitions. Ids are sequential from 0 by default."""
    rows = zip(
        ids or range(len(texts)), texts, sources or [None] * len(texts), strict=True
    )
    return create_dataframe(
        spark, SCHEMA, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(3)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_prose(seed, n_words):
    """Generate sentences of random pseudo-words mixed with a few English stop words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tus", "ba", "shi", "do", "vel", "é"]

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            [""] * 20 + [",", ".", ".\n"]
        )

    return " ".join(generate_word() for _ in range(n_words))


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return read_tokenizer(name)
