"""Test that jobs modifying the predictions table are idempotent and preserve unrelated data."""

import json
from datetime import date
from pathlib import Path

import pytest

from moodmill.jobs.answers import get_statistics
from moodmill.jobs.archive import Archive, archive_before
from moodmill.jobs.backfill import (
    backfill_all,
    backfill_days,
    backfill_unscored,
    rescore_version,
)
from moodmill.jobs.maintenance import append_batches, compact, deduplicate_store
from moodmill.jobs.reporting import DailyCounts, export_json
from moodmill.operators.audits import find_problems
from moodmill.operators.filters import DayRange
from moodmill.schemas import (
    BRONZE_COMMENTS,
    PREDICTION_BATCHES,
    PREDICTIONS,
    RECORD_FIELDS,
)
from moodmill.sources.store import PredictionStore
from moodmill.sources.table import Batch, Table
from tests.support import (
    TRAINING_COMMENTS,
    parse_timestamp,
    collect_column,
    list_parquet_files,
    document,
    create_dataframe,
    collect_dicts,
    stopped_at_move,
    collect_tuples,
    write_parquet,
)

STORED_DOCUMENTS = [
    document(
        1,
        comment_id=0,
        text_original="Great service",
        ingested_at=parse_timestamp("2026-04-01"),
        model_version="old",
    ),
    document(
        2,
        comment_id=3,
        text_original="another text",
        ingested_at=parse_timestamp("2026-04-03"),
        model_version="kept",
    ),
    document(
        3, comment_id=0, model_version="old", ingested_at=parse_timestamp("2026-04-05")
    ),
    document(4, text_original="awful", model_version="old"),
]


@pytest.fixture
def bronze_path(spark, path):
    return write_parquet(path("bronze"), BRONZE_COMMENTS, TRAINING_COMMENTS)


@pytest.fixture
def store(spark, path):
    store = PredictionStore(spark, path("store"))
    store.append(create_dataframe(spark, PREDICTIONS, STORED_DOCUMENTS))
    return store


def read_sorted_records(store):
    return sorted(collect_dicts(store.read()), key=lambda row: row["storage_id"])


def test_full_backfill_overwrites_store_and_is_idempotent(
    spark, path, bronze_path, store, model
):
    assert backfill_all(spark, bronze_path, model, path("store")) == 7
    first_run_rows = read_sorted_records(store)
    backfill_all(spark, bronze_path, model, path("store"))
    assert read_sorted_records(store) == first_run_rows
    assert sorted(row["comment_id"] for row in first_run_rows) == [0, 1, 2, 3, 4, 5, 7]
    assert (
        collect_tuples(find_problems(store.read().dropna(subset="ingested_at"))) == []
    )
    assert collect_column(
        Table(spark, path("store_quarantine/bronze"), BRONZE_COMMENTS).read(), "id"
    ) == [6]


def test_missing_bronze_table_does_not_truncate_store(spark, path, store, model):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        backfill_all(spark, path("mistyped"), model, path("store"))
    assert len(read_sorted_records(store)) == len(STORED_DOCUMENTS)


def test_range_backfill_overwrites_only_partitions_in_range(
    spark, path, bronze_path, store, model
):
    untouched_files = {
        file for file in list_parquet_files(store.path) if "2026-04-03" not in file
    }
    day_range = DayRange(date(2026, 4, 2), date(2026, 4, 3))
    assert backfill_days(spark, bronze_path, model, path("store"), day_range) == 2
    first_run_rows = read_sorted_records(store)
    backfill_days(spark, bronze_path, model, path("store"), day_range)
    assert read_sorted_records(
        store
    ) == first_run_rows and untouched_files < list_parquet_files(store.path)
    assert sorted(
        collect_tuples(day_range.select(store.read()), "comment_id", "model_version")
    ) == [(2, "v1.0.0"), (3, "v1.0.0")]


def test_backfill_unscored_appends_only_new_id_and_text_pairs(
    spark, path, bronze_path, store, model
):
    before = read_sorted_records(store)
    appended_df = backfill_unscored(spark, bronze_path, model, path("store"))
    assert sorted(collect_column(appended_df, "comment_id")) == [1, 2, 3, 4, 5, 7]
    assert backfill_unscored(spark, bronze_path, model, path("store")).count() == 0
    after = read_sorted_records(store)
    assert (
        after[: len(before)] == before
        and len({row["storage_id"] for row in after}) == len(after) == 10
    )


def test_rescoring_updates_documents_from_retired_model_in_place(
    spark, path, store, model
):
    before = read_sorted_records(store)
    assert rescore_version(spark, path("store"), "old", model) == 2
    after = read_sorted_records(store)
    files = list_parquet_files(store.path)
    assert after[1:3] == before[1:3]
    assert [(row["text_clean"], row["prediction"]) for row in after[::3]] == [
        ("great service", "positivo"),
        ("awful", "negativo"),
    ]
    assert sum(after[0]["probabilities"].values()) == pytest.approx(1)
    assert (
        rescore_version(spark, path("store"), "old", model) == 0
        and list_parquet_files(store.path) == files
    )


def test_deduplication_keeps_first_record_with_all_columns(spark, path, store):
    before = read_sorted_records(store)
    store.append(
        create_dataframe(
            spark,
            PREDICTIONS,
            [{**row, "storage_id": None} for row in STORED_DOCUMENTS[:2]],
        )
    )
    assert collect_column(
        deduplicate_store(spark, path("store")).orderBy("storage_id"), "n_copies"
    ) == [2, 2, 1, 1]
    assert set(collect_column(deduplicate_store(spark, path("store")), "n_copies")) == {
        1
    }
    assert read_sorted_records(store) == before


def test_deduplication_rewrites_only_files_with_duplicates(spark, store):
    before = read_sorted_records(store)
    store.append(
        create_dataframe(
            spark, PREDICTIONS, [{**STORED_DOCUMENTS[0], "storage_id": None}]
        )
    )
    untouched_files = {
        file for file in list_parquet_files(store.path) if "2026-04-01" not in file
    }
    assert collect_column(
        deduplicate_store(spark, store.path).orderBy("storage_id"), "n_copies"
    ) == [2, 1, 1, 1]
    deduplicated_files = list_parquet_files(store.path)
    generation = store.generation()
    assert (
        untouched_files
        and untouched_files < deduplicated_files
        and read_sorted_records(store) == before
    )
    assert deduplicate_store(spark, store.path).count() == len(STORED_DOCUMENTS)
    assert (list_parquet_files(store.path), store.generation()) == (
        deduplicated_files,
        generation,
    )


def test_deduplication_preserves_null_probability_as_distinct_from_zero(spark, path):
    documents = [
        document(n, probabilities={"neutral": value})
        for n, value in enumerate([None, 0.0, None])
    ]
    PredictionStore(spark, path("store")).append(
        create_dataframe(spark, PREDICTIONS, documents)
    )
    deduplicated_df = deduplicate_store(spark, path("store")).orderBy("storage_id")
    assert collect_tuples(deduplicated_df, "probabilities", "n_copies") == [
        ({"neutral": None}, 2),
        ({"neutral": 0.0}, 1),
    ]


def test_deduplication_skips_partitions_outside_date_range(spark, path, store):
    store.append(
        create_dataframe(
            spark,
            PREDICTIONS,
            [{**row, "storage_id": None} for row in STORED_DOCUMENTS],
        )
    )
    untouched_files = {
        file for file in list_parquet_files(store.path) if "2026-04-01" not in file
    }
    assert collect_column(
        deduplicate_store(
            spark, path("store"), DayRange(date(2026, 4, 1), date(2026, 4, 2))
        ),
        "n_copies",
    ) == [2]
    assert (
        untouched_files < list_parquet_files(store.path)
        and len(read_sorted_records(store)) == 2 * len(STORED_DOCUMENTS) - 1
    )


@pytest.mark.parametrize("n_moves", [None, 0, 4, 7])
def test_compaction_merges_small_files_and_recovers_from_interruption(
    spark, store, n_moves
):
    for base_id in (10, 20):
        store.append(
            create_dataframe(
                spark,
                PREDICTIONS,
                [
                    document(base_id),
                    document(base_id + 1, ingested_at=parse_timestamp("2026-04-01")),
                ],
            )
        )
    before = read_sorted_records(store)
    n_files = len(list_parquet_files(store.path))
    if n_moves is None:
        assert compact(spark, store.path) == 6
    else:
        with pytest.raises(ConnectionError), stopped_at_move(n_moves):
            compact(spark, store.path)
    assert compact(spark, store.path) == 0
    assert read_sorted_records(store) == before and (
        n_files,
        len(list_parquet_files(store.path)),
    ) == (8, 4)


def test_compaction_merges_only_small_files_in_large_partition(spark, path):
    store = PredictionStore(spark, path("store"))
    store.append(spark.range(20_000).toDF("comment_id"))
    [large_file] = list_parquet_files(store.path)
    store.append(spark.range(0, 30, 1, 30).toDF("comment_id"), batch=Batch("feed", 0))
    assert compact(spark, path("store"), small_bytes=50_000) == 30
    assert (
        large_file in list_parquet_files(store.path)
        and len(list_parquet_files(store.path)) == 2
        and store.read().count() == 20_030
    )


def test_compaction_partitions_flat_directory_by_day(spark, path):
    for row in STORED_DOCUMENTS:
        write_parquet(path("store"), PREDICTIONS, [row])
    assert compact(spark, path("store")) == 4
    assert PredictionStore(spark, path("store")).partitions() == [
        "2026-04-01",
        "2026-04-03",
        "2026-04-05",
        None,
    ]


@pytest.mark.parametrize("n_moves", [0, 1, 2, 3, 5])
def test_archiving_recovers_from_interruption_and_preserves_statistics(
    spark, path, store, n_moves
):
    store.append(
        create_dataframe(
            spark,
            PREDICTIONS,
            [document(5, ingested_at=parse_timestamp("2026-04-04T23:59:59.999999"))],
        )
    )
    before = read_sorted_records(store)
    expected_stats = get_statistics(spark, store.path)
    untouched_files = {
        file
        for file in list_parquet_files(store.path)
        if "2026-04-05" in file or "DEFAULT" in file
    }
    assert archive_before(spark, store.path, path("archive"), date(2026, 4, 2)) == 1
    with pytest.raises(ConnectionError), stopped_at_move(n_moves):
        archive_before(spark, store.path, path("archive"), date(2026, 4, 5))
    archive_before(spark, store.path, path("archive"), date(2026, 4, 5))

    archived_rows = read_sorted_records(Archive(spark, path("archive")))
    assert [row.pop("archived_by").day for row in archived_rows] == [2, 5, 5]
    assert (
        archived_rows == [*before[:2], before[4]]
        and list_parquet_files(store.path) == untouched_files
    )
    assert (
        get_statistics(spark, store.path, archive_path=path("archive"))
        == expected_stats
    )


def delivered(spark, *batch_ids):
    """Build synthetic micro-batches, each with one valid and one truncated JSON document."""
    valid_json = json.dumps(
        {"prediction": "neutral", "ingested_at": "2026-04-01T10:00:00"}
    )
    return create_dataframe(
        spark,
        PREDICTION_BATCHES,
        [
            (n, *row)
            for n in batch_ids
            for row in enumerate([valid_json, valid_json[:-1]])
        ],
    )


def test_append_batches_skips_already_processed_batches(spark, path, store):
    before = read_sorted_records(store)
    assert append_batches(delivered(spark, 5, 5, 7), path("store")) == 2
    assert append_batches(delivered(spark, 7, 6), path("store")) == 1
    after = read_sorted_records(store)
    assert after[:4] == before and [row["batch_id"] for row in after[4:]] == [5, 7, 6]
    quarantine = Table(spark, path("store_quarantine/batches"), PREDICTION_BATCHES)
    assert sorted(collect_column(quarantine.read(), "batch_id")) == [5, 6, 7]


def test_daily_counts_include_each_batch_once_even_if_already_stored(
    spark, path, store
):
    append_batches(delivered(spark, 1), path("store"))
    counts = DailyCounts(spark, path("counts"))
    counts.recount(store.read())
    for batch_ids in ((1, 2), (2, 3), (2, 3)):
        counts.merge(delivered(spark, *batch_ids))
    assert collect_tuples(counts.read().filter("prediction = 'neutral'")) == [
        ("2026-04-01", "neutral", 3, 2)
    ]


def test_json_export_includes_all_fields_and_overwrites_previous_export(
    spark, path, store
):
    for _ in range(2):
        export_json(spark, path("store"), path("export"))
    files = Path(path("export")).rglob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [list(record) for record in records] == [["id", *RECORD_FIELDS]] * len(
        STORED_DOCUMENTS
    )
