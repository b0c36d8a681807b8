"""Parse JSON objects whose fields may be missing or of the wrong type."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.times import is_full_match

_STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"
_NUMBER_PATTERN = r"\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\s*"


def _sentinel_value(text: Column | str) -> Column:
    """Return a sentinel that the input cannot forge, since it would have to contain its own MD5 digest."""
    return F.md5(text)


def parse_json_object(text: Column | str, field_names: Iterable[str]) -> Column:
    """Parse the given fields into a struct, or return null unless the text is exactly one complete JSON object.

    All fields are strings. Non-string values are returned as JSON text, and null or missing values as null.
    """
    schema = ", ".join(f"{name}: string" for name in (*field_names, _END_SENTINEL))
    # Spark ignores trailing content after a JSON value. Appending a sentinel forces it to parse the entire input.
    with_sentinel = F.concat(
        F.lit("["),
        text,
        F.lit(f', {{"{_END_SENTINEL}": "'),
        _sentinel_value(text),
        F.lit('"}]'),
    )
    parsed = F.from_json(with_sentinel, f"array<struct<{schema}>>", _STRICT_SYNTAX)
    # Use an array filter instead of a conditional so that the text is parsed only once.
    validated = F.filter(
        F.array(parsed),
        lambda values: F.get(values, 1)[_END_SENTINEL] == _sentinel_value(text),
    )
    return F.get(F.flatten(validated), 0)


def as_number(text: Column) -> Column:
    """Cast text to a double, or return null if it is not a decimal number."""
    return F.when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))


def as_whole_number(text: Column) -> Column:
    """Cast text to a long, parsing ``7.0`` and ``7e0`` as 7. Return null for fractional or invalid values."""
    decimal_value = text.try_cast("decimal(38,18)")
    return F.coalesce(
        text.try_cast("long"),
        F.when(decimal_value == F.floor(decimal_value), decimal_value.try_cast("long")),
    )


def as_number_map(text: Column | str) -> Column:
    """Parse a JSON object into a map of its numeric fields, or return null if the text is not an object."""
    fields = F.from_json(text, "map<string,string>", _STRICT_SYNTAX)
    numbers = F.transform_values(fields, lambda _, value: as_number(value))
    return F.map_filter(numbers, lambda _, value: value.isNotNull())
