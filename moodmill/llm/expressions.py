"""Column expressions that several corpus operators share."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but a space or U+0009 to U+000D, which is all that Java takes for white space.
WORD_PATTERN = r"\S+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def typed_literal(value: object, kind: str) -> Column:
    """Nested lists and dicts as a literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses in ``body``; an array function would repeat it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is computed once a row, however many later filters and projections use it."""
    return rows.withColumn(name, F.explode(F.array(value)))


def unique_column_name(rows: DataFrame, wanted: str) -> str:
    """A column name that clashes with none of the table's."""
    taken = {name.lower() for name in rows.columns}
    while wanted in taken:
        wanted += "_"
    return wanted
