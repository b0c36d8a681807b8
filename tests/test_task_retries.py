"""Results that depend on a row's position in its partition must remain correct after a task fails and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from moodmill.jobs.ingest import to_bronze
from moodmill.operators.numbering import with_position
from moodmill.sources.csv_files import parsed_records, read_lines
from moodmill.sources.store import PredictionStore
from moodmill.sources.table import Batch
from tests.support import collect_column, collect_tuples, write_csv


@pytest.fixture
def losing_tasks(tmp_path):
    """Yield a function that makes every task computing a DataFrame fail midway through its first attempt."""
    failure_marker = tmp_path / "a task was lost"

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                failure_marker.touch()
                raise ConnectionError("simulated loss of an executor")
            yield batch

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


@pytest.mark.parametrize("batch", [None, Batch("feed", 0)])
def test_records_are_stored_and_counted_exactly_once_with_unique_ids(
    spark, path, losing_tasks, batch
):
    store = PredictionStore(spark, path("store"))
    assert (
        store.append(
            losing_tasks(spark.range(0, 1000, 1, 3).toDF("comment_id")), batch=batch
        )
        == 1000
    )
    assert sorted(collect_column(store.read(), "comment_id")) == list(range(1000))
    assert len(set(collect_column(store.read(), "storage_id"))) == 1000


def test_csv_records_are_numbered_without_gaps(spark, path, losing_tasks):
    for start in (0, 50):
        write_csv(
            path("raw"),
            f"{start}.csv",
            [f"{n},neutral" for n in range(start, start + 50)],
        )
    with parsed_records(losing_tasks(read_lines(spark, path("raw")))) as records:
        comments_df = to_bronze(records, 0, F.current_timestamp())
        assert sorted(collect_tuples(comments_df, "id", "texto")) == [
            (n, str(n)) for n in range(100)
        ]


def test_sorted_rows_are_numbered_without_gaps(spark, losing_tasks):
    numbered_df, _ = with_position(
        losing_tasks(spark.range(0, 1000, 1, 3)), [F.desc("id")]
    )
    assert sorted(collect_tuples(numbered_df)) == [(n, 999 - n) for n in range(1000)]
