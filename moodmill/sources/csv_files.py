"""Strict RFC 4180 parser for CSV files of labelled comments. Columns are resolved from each file's header.

Spark's CSV source reads a multiline file in a single task, applies one schema to all files, and tolerates malformed
quoting. This module instead reads files as lines, in splits of any size, and uses one grammar for both record
boundaries and fields: a field that starts with a quote extends to its closing quote, including line breaks, and a
quote anywhere else does not open a quoted field.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.functions.times import is_full_match
from moodmill.operators.partitioning import lookup_join
from moodmill.sources.files import ALL_FILES_OPTIONS
from moodmill.sources.scratch import materialized

# Accepted header names for the comment text and its manual label.
TEXT_COLUMN_NAMES = ("texto",)
LABEL_COLUMN_NAMES = ("etiqueta", "sentimiento")

_QUOTED = r'(?:"[^"]*+")++'
_VALID_FIELD = rf'(?:{_QUOTED}|[^",\n]*+)'
# Matches any field, valid or malformed, that leaves no quote open.
_CLOSED_FIELD = rf'(?:{_QUOTED})?+(?!")[^,\n]*+'

_SPLIT_KEY = ["path", "split_start"]


def has_closed_quotes(text: Column | str) -> Column:
    """Return whether ``text``, parsed from the start of a record, ends outside a quoted field."""
    return is_full_match(text, f"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+")


def _split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them, or return null if its quoting is malformed."""
    is_valid = is_full_match(record, f"{_VALID_FIELD}(?:,{_VALID_FIELD})*+")
    return F.when(
        is_valid,
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_VALID_FIELD}),")),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def _strip_carriage_return(record: Column) -> Column:
    return F.regexp_replace(record, r"\r\z", "")


def file_name() -> Column:
    """Extract the file name from a record's ``path``. Parts of a restored file resolve to the original file name."""

    def decode_path(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract(
        "path", r"/file_name=([^/]*)/part=[^/]*/[^/]*\z", 1
    )
    basename = F.substring_index("path", "/", -1)
    return F.when(
        partition_value != "", decode_path(decode_path(partition_value))
    ).otherwise(decode_path(basename))


def read_lines(
    spark: SparkSession, path: str, *, streaming: bool = False, **options: str
) -> DataFrame:
    """Read the files under a path as lines, each with the ``path`` and ``split_start`` of its input split."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.options(**ALL_FILES_OPTIONS, **options).text(path, lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value",
    )


def _with_quote_state(df: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Add columns indicating whether each line or split starts and ends inside a quoted field.

    Each row toggles the quote state ``n_flips`` times. If ``resets`` is true, the state is first reset to closed.
    """
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flips_before_reset = F.max(F.expr("if(resets, all_flips - n_flips, 0)")).over(
        cumulative_window
    )
    return (
        df.withColumn("all_flips", F.sum("n_flips").over(cumulative_window))
        .withColumn("ends_inside", (F.col("all_flips") - flips_before_reset) % 2 == 1)
        .withColumn(
            "starts_inside", F.lag("ends_inside", 1, False).over(ordered_window)
        )
    )


def _find_column_index(column_names: Column, accepted_names: Sequence[str]) -> Column:
    return (
        F.coalesce(
            *(
                F.nullif(F.array_position(column_names, name), F.lit(0))
                for name in accepted_names
            )
        ).cast("int")
        - 1
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return each split's column layout, whether it ``starts_inside`` a record, and that record's starting split."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.expr("max(place) FILTER (WHERE resets) AS last_reset"),
        F.expr("collect_list(place) FILTER (WHERE n_flips = 1) AS flips"),
        F.expr("min(place) FILTER (WHERE closes) AS first_close"),
        F.expr("min_by(value, place) AS first_line"),
    )
    n_flips = F.expr("size(filter(flips, place -> place >= coalesce(last_reset, 0)))")
    file_window = Window.partitionBy("path").orderBy("split_start")
    splits = _with_quote_state(
        splits.withColumns({"resets": F.isnotnull("last_reset"), "n_flips": n_flips}),
        file_window,
    )
    candidate_split_start = F.expr(
        "if(starts_inside AND first_close IS NULL, NULL, split_start)"
    )
    column_names = F.transform(
        _split_fields(_strip_carriage_return(F.col("header"))),
        lambda name: F.lower(F.trim(_unquote_field(name))),
    )
    splits_with_header = splits.withColumn(
        "header", F.first("first_line").over(file_window)
    ).withColumn("names", column_names)
    return splits_with_header.select(
        *_SPLIT_KEY,
        "starts_inside",
        "first_close",
        F.max(candidate_split_start)
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_split"),
        F.size("names").alias("n_columns"),
        _find_column_index(F.col("names"), TEXT_COLUMN_NAMES).alias("text_column"),
        _find_column_index(F.col("names"), LABEL_COLUMN_NAMES).alias("label_column"),
    )


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each record's lines to the split where it starts, concatenate them, and extract the fields."""
    record_split_start = F.expr(
        "if(starts_inside AND coalesce(place <= first_close, true), earlier_split, split_start)"
    )
    assigned_lines = lookup_join(lines, splits, _SPLIT_KEY, "place").withColumns(
        {
            "line": F.struct("split_start", "place", "value"),
            "split_start": record_split_start,
        }
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy(
        "line.split_start", "line.place"
    )
    records = (
        _with_quote_state(assigned_lines, split_window)
        .withColumn("number", F.count_if(~F.col("starts_inside")).over(split_window))
        .filter("split_start > 0 OR number > 1")
        .groupBy(*_SPLIT_KEY, "number", "n_columns", "text_column", "label_column")
        .agg(F.sort_array(F.collect_list("line"))["value"].alias("lines"))
        .withColumn("record", _strip_carriage_return(F.array_join("lines", "\n")))
        .filter("record != ''")
        .withColumn("fields", _split_fields(F.col("record")))
        .withColumn(
            "is_sound",
            F.expr(
                "(array_size(fields) <= n_columns AND text_column + label_column > 0) IS TRUE"
            ),
        )
    )
    return records.select(
        *_SPLIT_KEY,
        F.count_if("is_sound")
        .over(Window.partitionBy(*_SPLIT_KEY).orderBy("number"))
        .alias("place"),
        _unquote_field(F.get("fields", "text_column")).alias("texto"),
        _unquote_field(F.get("fields", "label_column")).alias("sentimiento"),
        F.expr("if(is_sound, NULL, record) AS malformed"),
        F.size("lines").cast("long").alias("n_lines"),
    )


@contextmanager
def parsed_records(
    lines: DataFrame, *, require_columns: bool = True
) -> Iterator[DataFrame]:
    """Parse the output of ``read_lines`` and yield the non-blank records, materialized until the context exits.

    Columns: ``path`` and ``split_start`` of the split where a record starts; ``place``, its position among that split's
    valid records; ``texto`` and ``sentimiento``, null if empty or missing; ``n_lines``; and ``malformed``, the raw text
    of a record with invalid quoting or more fields than its header. The first line of each file is its header. If it
    lacks the text or label column, ValueError is raised or, if ``require_columns`` is false, all records in the file
    are marked malformed.
    """
    opens_quote = ~has_closed_quotes("value")
    closes_quote = has_closed_quotes(F.concat(F.lit('"'), "value"))
    annotated_lines = lines.withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "opens": opens_quote,
            "closes": closes_quote,
        }
    )
    # Persist so that both passes see the same splits. A lost cache block is recomputed from the same split.
    annotated_lines = annotated_lines.selectExpr(
        "*", "opens != closes AS resets", "CAST(opens AS int) AS n_flips"
    ).persist()
    try:
        with materialized(_describe_splits(annotated_lines)) as splits:
            invalid_splits = splits.filter(
                "text_column IS NULL OR label_column IS NULL"
            )
            if require_columns and (
                invalid_file := invalid_splits.select(file_name()).first()
            ):
                raise ValueError(
                    f"the header of {invalid_file[0]} lacks {TEXT_COLUMN_NAMES[0]}, or {' or '.join(LABEL_COLUMN_NAMES)}"
                )
            with materialized(_assemble_records(annotated_lines, splits)) as records:
                annotated_lines.unpersist()
                yield records
    finally:
        annotated_lines.unpersist()
