"""Helpers for building test inputs and comparing results."""

import os
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.schemas import INPUT_TABLES
from moodmill.sources.files import Folder
from moodmill.sources.inputs import input_path

TRAINING_COMMENTS = [
    (0, "Great service", "positivo", "2026-04-01T00:00:00"),
    (1, "great app, lovely design", "positivo", "2026-04-01T23:59:59.999999"),
    (2, "Lovely!", "POSITIVO", "2026-04-02T00:00:00"),
    (3, "Awful service", "negativo", "2026-04-02T12:00:00"),
    (4, "the app is awful and slow", "negativo", "2026-04-04T12:00:00"),
    (5, "The parcel came on Monday", "neutral", "yesterday"),
    (6, None, "neutral", "2026-04-01T12:00:00"),
    (7, "slow", None, None),
]


def parse_timestamp(text):
    """Parse a UTC timestamp into the naive datetime form that ``collect_dicts`` returns."""
    return datetime.fromisoformat(text)


def create_arrow_table(schema, rows):
    """Create an Arrow table from a DDL schema and tuple or dict rows. Dicts may omit null columns."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, fields)


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_parquet(directory, schema, rows):
    """Write rows to a new Parquet file in a directory and return the directory."""
    os.makedirs(directory, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        f"{directory}/{len(os.listdir(directory))}.parquet",
    )
    return directory


def write_csv(directory, filename, lines, line_end="\n", header="texto,etiqueta"):
    """Write a CSV file of comments, including its header, to a directory."""
    os.makedirs(directory, exist_ok=True)
    Path(directory, filename).write_bytes(
        "".join(line + line_end for line in [header, *lines]).encode()
    )


def list_parquet_files(directory):
    """Return the paths of all Parquet files under a directory."""
    return {str(file) for file in Path(directory).rglob("*.parquet")}


@contextmanager
def stopped_at_move(n_moves):
    """Simulate a job crash by failing file or directory renames after the first ``n_moves``."""
    original_move, attempts = Folder.move, count()

    def move_or_fail(*args):
        if next(attempts) >= n_moves:
            raise ConnectionError("simulated crash")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move", move_or_fail)
        yield


def document(number, **fields):
    """Build a stored prediction with ``number`` as its hex storage id. Omitted fields are null."""
    return {"storage_id": f"{number:024x}", **fields}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_dicts(data):
    """Collect a DataFrame or Arrow table as dicts, converting timestamps to naive UTC and maps to dicts."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = table.to_pylist(maps_as_pydicts="strict")
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_tuples(data, *columns):
    """Collect the given columns (all by default) as a list of tuples, preserving row order."""
    return [
        tuple(row.values())
        for row in collect_dicts(data.select(list(columns)) if columns else data)
    ]


def collect_column(data, column):
    return [value for (value,) in collect_tuples(data, column)]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets of tuples, comparing floats to nine significant digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in the data directory."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{input_path(data_dir, name)}')"
        )
    return connection


def assert_matches_sql(result_df, connection, sql):
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected = connection.sql(sql)
    spark_type_names = {"VARCHAR": "string", "INTEGER": "int"}
    expected_types = [
        spark_type_names.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_tuples(result_df), expected.fetchall())
