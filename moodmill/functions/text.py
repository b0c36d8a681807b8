"""Clean and tokenize comment text."""

import string
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Noise is anything but ASCII letters, digits, _ and whitespace, e.g. accented letters, emoji and non-breaking spaces.
# Java matches an explicitly enumerated character class with a single lookup, which is faster than [^\w\s].
_NOISE_PATTERN = rf"[^{string.ascii_letters}{string.digits}_ \t\n\x0b\f\r]+"
# Matches any whitespace run except a single space, so that most strings do not need to be rebuilt.
_IRREGULAR_SPACE_PATTERN = r"\s(?:\s+|(?<! ))"
# Unicode whitespace. Excludes four ASCII separator controls that Python treats as whitespace but Unicode does not.
_UNICODE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)
_MENTION_PATTERN = r"[@#]\w+"


def clean_text(text: Column | str) -> Column:
    """Normalize text for training: lowercase, remove noise characters and collapse whitespace, without trimming."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(text), _NOISE_PATTERN, ""),
        _IRREGULAR_SPACE_PATTERN,
        " ",
    )


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(_UNICODE_SPACE))


def clean_ad_hoc_text(text: Column | str) -> Column:
    """Normalize text for ad hoc requests: trim, remove noise characters and lowercase, preserving inner whitespace."""
    return F.lower(F.regexp_replace(strip_whitespace(text), _NOISE_PATTERN, ""))


@cache
def _accented_letters() -> tuple[str, str]:
    """Return the characters whose canonical decomposition starts with an ASCII letter, and their base letters."""
    base_by_char = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x3000)
    }
    accent_map = {
        accented: base
        for accented, base in base_by_char.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(accent_map), "".join(accent_map.values())


def fold_accents(text: Column | str) -> Column:
    """Replace accented Latin letters with their base letters.

    Cleaning the result is equivalent to cleaning the text's canonical decomposition (NFD), since cleaning removes
    everything else that decomposition produces.
    """
    return F.translate(text, *_accented_letters())


def clean_text_sql(column: str, strip_accents: bool = False) -> str:
    """Return the Spark SQL equivalent of ``clean_text``, for models that run without this library."""
    accented, unaccented = _accented_letters()
    text = (
        f"translate({column}, '{accented}', '{unaccented}')"
        if strip_accents
        else column
    )
    return f"regexp_replace(regexp_replace(lower({text}), r'{_NOISE_PATTERN}', ''), r'{_IRREGULAR_SPACE_PATTERN}', ' ')"


def split_tokens(cleaned: Column) -> Column:
    """Split on spaces and drop trailing empty tokens, matching MLlib's ``Tokenizer``.

    Leading and inner empty tokens are kept. Empty text yields one empty token, and space-only text yields none.
    """
    trimmed = F.rtrim(cleaned)
    return F.when((trimmed == "") & (cleaned != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )


def mentions(text: Column | str) -> Column:
    """Extract the distinct @handles and #hashtags, lowercased and including their prefix."""
    matches = F.regexp_extract_all(text, F.lit(_MENTION_PATTERN), 0)
    return F.array_distinct(F.transform(matches, lambda mention: F.lower(mention)))


def _not_in_sql(operand: str, words: Iterable[str]) -> str:
    """Build a SQL ``NOT IN`` predicate. ``Column.isin`` would make several JVM calls per word."""
    literals = ", ".join(
        "'"
        + "".join(char if char.isalnum() else f"\\U{ord(char):08X}" for char in word)
        + "'"
        for word in words
    )
    return f"{operand} NOT IN ({literals})" if literals else "true"


def is_not_stop_word(word_col: str, stop_words: Iterable[str]) -> Column:
    """Check that the value of the string column ``word_col`` is not a stop word."""
    return F.expr(_not_in_sql(f"`{word_col}`", stop_words))


def remove_stop_words(tokens_col: str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from the array column ``tokens_col``, preserving order and duplicates."""
    return F.expr(
        f"filter(`{tokens_col}`, token -> {_not_in_sql('token', stop_words)})"
    )
