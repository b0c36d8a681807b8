import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmill.sources.scratch import CHECKPOINT_SETTING, materialize
from moodmill.sources.table import Batch, RefreshedTable, Table
from tests.support import (
    collect_column,
    list_parquet_files,
    create_dataframe,
    stopped_at_move,
    write_parquet,
)

SCHEMA = "n long, part string"


@pytest.fixture
def table(spark, path):
    return Table(spark, path("a table, with spaces"), SCHEMA, partition_by="part")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_dataframe(spark, SCHEMA, pairs).coalesce(1)


def collect_sorted_numbers(df):
    return sorted(collect_column(df, "n"))


def test_table_is_empty_before_first_write_and_after_clear(table, rows):
    assert not table.exists() and collect_sorted_numbers(table.read()) == []
    assert table.append(rows((1, "a"))) == 1
    table.clear()
    assert table.exists() and collect_sorted_numbers(table.read()) == []


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_external_parquet_readers_see_exactly_the_current_rows(
    spark, path, rows, partition_by
):
    for start in (1, 3):
        Table(spark, path("table"), SCHEMA, partition_by=partition_by).replace(
            rows((start, "a"), (start + 1, "b"))
        )
    Table(spark, path("table"), SCHEMA, partition_by=partition_by).append(
        rows((5, "a")), batch=Batch("feed", 0)
    )
    assert (
        collect_sorted_numbers(spark.read.parquet(path("table")))
        == collect_sorted_numbers(pq.read_table(path("table")))
        == [3, 4, 5]
    )
    assert duckdb.sql(
        f"SELECT sum(n) FROM '{path('table')}/**/*.parquet'"
    ).fetchall() == [(12,)]


def test_partition_overwrite_preserves_files_in_other_partitions(table, rows):
    table.append(rows((1, "a"), (2, "b"), (3, None), (4, "c")))
    untouched_files = list_parquet_files(f"{table.path}/part=c")
    table.replace(rows((5, "a")), partitions=["a", "b", None])
    assert collect_sorted_numbers(table.read()) == [4, 5] and collect_sorted_numbers(
        table.read(["a"])
    ) == [5]
    assert table.partitions() == ["a", "c"] and untouched_files < list_parquet_files(
        table.path
    )


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, "a")))
    failing_df = spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("lost")).alias("n")
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert collect_sorted_numbers(table.read()) == [1]


def test_row_count_mismatch_aborts_rewrite(table, rows):
    table.append(rows((1, "a"), (2, "a")))
    stored_df = table.read()
    with pytest.raises(RuntimeError, match="wrote 1 rows, not 2"):
        table.rewrite(stored_df, stored_df.filter("n = 1"), expected_rows=2)
    assert collect_sorted_numbers(table.read()) == [1, 2] and not list_parquet_files(
        f"{table.path}_work"
    )


@pytest.mark.parametrize("n_moves", range(5))
def test_rewrite_interrupted_at_any_rename_is_recovered_by_next_rewrite(
    table, rows, n_moves
):
    table.append(rows((1, "a"), (2, "b")))
    with pytest.raises(ConnectionError), stopped_at_move(n_moves):
        table.replace(table.read().withColumn("n", F.col("n") * 10))
    assert table.generation() is None
    assert (
        collect_sorted_numbers(table.read_for_rewrite()) == [10, 20]
        and table.generation()
    )


@pytest.mark.parametrize("n_moves", range(3))
def test_batch_interrupted_at_any_rename_is_appended_exactly_once(table, rows, n_moves):
    table.append(rows((1, "a")))
    with pytest.raises(ConnectionError), stopped_at_move(n_moves):
        table.append(rows((2, "a"), (3, "b")), batch=Batch("feed", 0))
    table.append(rows((2, "a"), (3, "b")), batch=Batch("feed", 0))
    assert collect_sorted_numbers(table.read()) == [1, 2, 3]


def test_append_is_idempotent_per_stream_and_batch(spark, table, rows):
    def append(n, batch):
        return Table(spark, table.path, SCHEMA, partition_by="part").append(
            rows((n, "a")), batch=batch
        )

    batches = [
        Batch("first", 0),
        Batch("first", 0),
        Batch("second", 0),
        Batch("first", 1),
    ]
    assert [append(n, batch) for n, batch in enumerate(batches)] == [1, 0, 1, 1]
    table.replace(table.read())
    assert append(9, Batch("first", 1)) == 0
    assert collect_sorted_numbers(table.read()) == [0, 2, 3]


def test_replace_rejects_batch_from_different_checkpoint(table, rows):
    table.replace(rows((1, "a")), batch=Batch("first", 0))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.replace(rows((2, "a")), batch=Batch("second", 0))
    assert collect_sorted_numbers(table.read()) == [1]


def test_rewrite_preserves_concurrently_appended_rows(table, rows):
    table.append(rows((1, "a")))
    stored_df = table.read()
    table.append(rows((2, "a")))
    table.rewrite(stored_df, rows((10, "a")))
    assert collect_sorted_numbers(table.read()) == [2, 10]


def test_concurrent_appends_are_all_committed(table, rows):
    with ThreadPoolExecutor(12) as pool:
        assert (
            list(pool.map(table.append, [rows((n, str(n % 3))) for n in range(24)]))
            == [1] * 24
        )
    assert collect_sorted_numbers(table.read()) == list(range(24))


def test_refreshed_table_deletes_only_files_written_by_current_run(spark, path, rows):
    RefreshedTable(spark, path("table"), SCHEMA).replace(rows((1, "a")))
    current_run_table = RefreshedTable(spark, path("table"), SCHEMA)
    for n in (2, 3, 4):
        current_run_table.replace(rows((n, "a")))
    [retained_file] = list_parquet_files(path("table_work"))
    assert collect_sorted_numbers(pq.read_table(retained_file)) == [
        1
    ] and collect_sorted_numbers(current_run_table.read()) == [4]


def test_write_rejects_directory_with_unmanaged_files(spark, path, rows):
    table = Table(spark, write_parquet(path("other"), SCHEMA, [(1, "a")]), SCHEMA)
    for write in (table.replace, table.append):
        with pytest.raises(FileExistsError):
            write(rows((2, "a")))
    assert os.listdir(path("other")) == ["0.parquet"]


def test_materialize_writes_to_session_checkpoint_directory(spark, rows):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    [file] = materialize(rows((1, "a"))).inputFiles()
    assert checkpoint_dir.removeprefix("file:") in file
