"""Tests for streaming jobs across stops, restarts, and crashes before or after a write."""

import logging
import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodmill.jobs.backfill import backfill_all
from moodmill.jobs.end_to_end import validate_and_count_daily, run_end_to_end
from moodmill.jobs.maintenance import compact
from moodmill.operators.features import Featurizer
from moodmill.schemas import BRONZE_COMMENTS, COMMENT_STREAM, PREDICTIONS
from moodmill.sources.bronze import BronzeTable, read_bronze
from moodmill.sources.store import PredictionStore
from moodmill.sources.table import Table
from moodmill.streaming.dashboards import (
    ClosedDays,
    LatestPredictions,
    LiveWordCloud,
    RunningStats,
)
from moodmill.streaming.feeds import read_feed
from moodmill.streaming.following import follow_store
from moodmill.streaming.ingest import start_csv_ingest
from moodmill.streaming.monitors import IntakeHealth, NegativeAlerts, ViralBursts
from moodmill.streaming.runner import StreamRun, await_and_count_late_rows
from moodmill.streaming.scoring import start_scoring
from tests.support import (
    TRAINING_COMMENTS,
    parse_timestamp,
    collect_column,
    list_parquet_files,
    document,
    create_dataframe,
    collect_tuples,
    write_csv,
    write_parquet,
)

NOON = parse_timestamp("2026-05-01T12:00")


def line(line_id, text="great", minutes=0):
    return line_id, text, None, NOON + timedelta(minutes=minutes)


@pytest.fixture
def send(spark, path):
    """Return a function that writes rows to the inbox and runs a job from the test's checkpoint until caught up."""

    def write_and_run(start_query, rows, schema=COMMENT_STREAM):
        input_dir = write_parquet(path("inbox"), schema, rows)
        start_query(
            read_feed(spark, input_dir, schema=schema),
            StreamRun.catch_up(path("checkpoint")),
        ).awaitTermination()

    return write_and_run


@contextmanager
def crash(when):
    """Simulate a stream failure just 'before' or 'after' it first moves staged files into a table."""
    original_move_in = Table._move_in

    def failing_move_in(*args, **kwargs):
        if when == "after":
            original_move_in(*args, **kwargs)
        raise ConnectionError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Table, "_move_in", failing_move_in)
        yield


@pytest.fixture
def store(spark, path):
    return PredictionStore(spark, path("store"))


@pytest.fixture
def scorer(path, model):
    return lambda feed, run: start_scoring(feed, model, path("store"), run)


@pytest.mark.parametrize("when", ["before", "after"])
def test_scorer_and_downstream_consumers_process_exactly_once_after_crash(
    spark, path, send, scorer, store, when
):
    with crash(when):
        send(scorer, [line(1), line(2)])
    send(scorer, [line(3)])
    compact(spark, path("store"))
    assert sorted(collect_column(store.read(), "comment_id")) == [1, 2, 3]
    stats = RunningStats(spark, path("stats"))
    follow_store(store, stats, StreamRun.catch_up(path("following")))
    assert sorted(collect_tuples(stats.read())) == [
        ("distribution", "positivo", 3),
        ("trend", "2026-05-01", 3),
    ]


def test_empty_batches_are_skipped_and_null_texts_quarantined(
    spark, path, send, scorer, store, caplog
):
    caplog.set_level(logging.INFO, "moodmill")
    send(scorer, [])
    send(scorer, [line(1, None)])
    assert not store.exists()
    send(scorer, [line(2, ""), line(3, None)])
    assert caplog.messages == ["Batch 2: stored 1 predictions"]
    assert sorted(
        collect_column(
            Table(spark, path("store_quarantine/lines"), COMMENT_STREAM).read(),
            "line_id",
        )
    ) == [1, 3]


def test_storage_ids_follow_write_order_and_new_checkpoint_does_not_overwrite(
    spark, path, send, scorer, store, model
):
    backfill_all(
        spark,
        write_parquet(path("bronze"), BRONZE_COMMENTS, TRAINING_COMMENTS[:2]),
        model,
        path("store"),
    )
    send(scorer, [(1, "old", "2001-01-01T00:00:00", NOON)])
    model_v2 = replace(model, version="v2")
    run = StreamRun(path("second checkpoint"), "100 milliseconds")
    query = start_scoring(read_feed(spark, path("inbox")), model_v2, path("store"), run)
    query.processAllAvailable()
    query.stop()
    ordered_rows = collect_tuples(
        store.read().orderBy("storage_id"), "comment_id", "batch_id", "model_version"
    )
    assert ordered_rows == [
        (0, None, "v1.0.0"),
        (1, None, "v1.0.0"),
        (1, 0, "v1.0.0"),
        (1, 0, "v2"),
    ]


@pytest.fixture
def once_scorer(path, model):
    return lambda feed, run: start_scoring(
        feed, model, path("store"), run, once_per_id=True
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_redelivered_lines_are_deduplicated_after_crash(send, store, once_scorer, when):
    ids = [-(2**63), -1, 1, 63, 64, 2**63 - 1]
    with crash(when):
        send(once_scorer, [line(1), *map(line, ids)])
    send(once_scorer, [*map(line, ids), line(3, minutes=100_000)])
    assert sorted(collect_column(store.read(), "comment_id")) == sorted([*ids, 3])


def test_deduplication_ignores_ids_generated_for_text_lines(
    spark, path, send, store, scorer, once_scorer
):
    os.mkdir(path("texts"))
    Path(path("texts/a.txt")).write_text("one\ntwo\nthree\n")
    scorer(
        read_feed(spark, path("texts"), "text"),
        StreamRun.catch_up(path("text checkpoint")),
    ).awaitTermination()
    send(
        once_scorer, [(n, "great", None, datetime.now(timezone.utc)) for n in range(5)]
    )
    assert sorted(collect_column(store.read(), "comment_id")) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        4,
    ]


def test_seen_line_ids_are_merged_into_one_bitmap_across_batches(
    path, send, once_scorer
):
    for line_id in range(3):
        send(once_scorer, [line(line_id)])
    [file] = list_parquet_files(path("store_line_ids"))
    assert collect_tuples(pq.ParquetFile(file).read()) == [(0, 0b111)]


def test_scorer_reads_each_batch_once(spark, path, once_scorer):
    input_dir = write_parquet(
        path("inbox"), COMMENT_STREAM, [line(1), line(2), line(3, None)]
    )
    query = once_scorer(
        read_feed(spark, input_dir), StreamRun.catch_up(path("checkpoint"))
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_read_feed_streams_lines_from_socket_address(spark):
    lines_df = read_feed(spark, "socket://feed.invalid:9999")
    assert lines_df.isStreaming and lines_df.columns == ["value"]


@pytest.mark.parametrize("when", ["before", "after"])
def test_csv_ingest_resumes_without_reloading_files_or_reusing_ids(spark, path, when):
    def run_ingest():
        start_csv_ingest(
            spark, path("raw"), path("bronze"), StreamRun.catch_up(path("checkpoint"))
        ).awaitTermination()

    BronzeTable(spark, path("bronze")).append(
        create_dataframe(spark, BRONZE_COMMENTS, [{"id": 40, "texto": "old"}])
    )
    write_csv(path("raw"), "z.csv", ["first,neutral", "second,neutral"])
    with crash(when):
        run_ingest()
    write_csv(path("raw"), "a.csv", ["neutral,third"], header="etiqueta,texto")
    write_csv(path("raw"), "b.csv", ["no label"], header="texto")
    run_ingest()
    bronze_rows = sorted(
        collect_tuples(read_bronze(spark, path("bronze")), "id", "texto")
    )
    assert bronze_rows == list(enumerate(["old", "first", "second", "third"], 40))


def test_files_with_old_modification_times_are_not_skipped(spark, path, scorer, store):
    for index, modified_at in enumerate([NOON, NOON - timedelta(days=400)]):
        write_csv(path("raw"), f"{index}.csv", ["a parcel,neutral"])
        write_parquet(path("inbox"), COMMENT_STREAM, [line(index)])
        for file in (f"raw/{index}.csv", f"inbox/{index}.parquet"):
            os.utime(path(file), (modified_at.timestamp(),) * 2)
        start_csv_ingest(
            spark, path("raw"), path("bronze"), StreamRun.catch_up(path("watching"))
        ).awaitTermination()
        scorer(
            read_feed(spark, path("inbox")), StreamRun.catch_up(path("scoring"))
        ).awaitTermination()
    assert (read_bronze(spark, path("bronze")).count(), store.read().count()) == (2, 2)


def test_end_to_end_run_is_idempotent(spark, path):
    write_csv(path("raw"), "a.csv", ["great,positivo", "awful,negativo"])
    feed = read_feed(
        spark,
        write_parquet(
            path("inbox"), COMMENT_STREAM, [line(1), line(2), line(3, "awful")]
        ),
    )
    for _ in range(2):
        counts_df = run_end_to_end(spark, path("raw"), feed, path("work"), Featurizer())
        assert sorted(collect_tuples(counts_df)) == [
            (NOON.date(), "negativo", 1),
            (NOON.date(), "positivo", 2),
        ]


@pytest.mark.parametrize("classes", [[], ["neutral", "mixto"], [None]])
def test_validation_fails_on_empty_store_or_unknown_class(spark, classes):
    with pytest.raises(RuntimeError):
        validate_and_count_daily(
            create_dataframe(
                spark, "day date, prediction string", [(None, name) for name in classes]
            )
        )


def test_day_is_published_once_after_allowed_lateness_expires(spark, path, send):
    closed_days = ClosedDays(spark, path("days"))

    def send_predictions_at(*timestamps):
        send(
            closed_days.start,
            [
                document(0, prediction="neutral", ingested_at=parse_timestamp(ts))
                for ts in timestamps
            ],
            PREDICTIONS,
        )

    send_predictions_at("2026-05-01T08:00", "2026-05-02T00:09:59.999")
    assert collect_tuples(closed_days.read()) == []
    with crash("after"):
        send_predictions_at("2026-05-01T23:59:59.9999", "2026-05-02T00:10")
    send_predictions_at("2026-05-01T09:00")
    assert collect_tuples(closed_days.read()) == [(date(2026, 5, 1), "neutral", 2)]


def test_word_cloud_includes_earlier_counts_when_word_enters_top_n(spark, path, send):
    word_cloud = LiveWordCloud(spark, path("words"), size=1)
    word_cloud.BATCHES_PER_COMPACTION = 2
    with crash("after"):
        send(
            word_cloud.start,
            [document(0, prediction="neutral", text_clean="early early early late")],
            PREDICTIONS,
        )
    send(
        word_cloud.start,
        [document(1, prediction="neutral", text_clean="late late late")],
        PREDICTIONS,
    )
    assert collect_tuples(word_cloud.read()) == [("neutral", 1, "late", 4)]
    assert dict(collect_tuples(word_cloud.read_counts(), "word", "n_uses")) == {
        "early": 3,
        "late": 4,
    }


def test_latest_predictions_are_correct_after_batch_replay(spark, path, send):
    latest = LatestPredictions(spark, path("lists"), size=2)
    with crash("after"):
        send(latest.start, [document(9), document(1)], PREDICTIONS)
    send(latest.start, [document(5)], PREDICTIONS)
    assert [
        (pos, int(storage_id, 16))
        for pos, storage_id in sorted(
            collect_tuples(latest.read(), "pos", "storage_id")
        )
    ] == [(1, 9), (2, 5)]


def test_intake_health_evicts_expired_ids_and_counts_duplicates_once(spark, path, send):
    monitor = IntakeHealth(spark, path("health"), horizon=timedelta(hours=1))
    queries = []

    def start_and_record_query(feed, run):
        queries.append(monitor.start(feed, run))
        return queries[-1]

    send(start_and_record_query, [line(1), line(2), line(3, minutes=600)])
    send(start_and_record_query, [line(1), line(3, minutes=600)])
    assert collect_tuples(
        monitor.read().orderBy("hour_start"), "n_rows", "n_lines"
    ) == [(3, 2), (2, 1)]
    [state_operator] = queries[-1].lastProgress.stateOperators
    n_lines_in_state = state_operator.numRowsTotal - monitor.read().count()
    assert n_lines_in_state == 1 and "rocksdbGetCount" in state_operator.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("when", ["before", "after"])
def test_intake_health_counts_rows_and_distinct_lines_exactly_once_after_crash(
    spark, path, send, when
):
    monitor = IntakeHealth(spark, path("health"))
    send(monitor.start, [line(1)])
    with crash(when):
        send(monitor.start, [line(1), line(2, None)])
    send(monitor.start, [line(2, None), line(3)])
    assert collect_tuples(monitor.read(), "n_rows", "n_lines", "n_no_text") == [
        (5, 3, 1)
    ]


def test_duplicate_lines_are_preaggregated_before_state_store_lookup(spark, path):
    monitor = IntakeHealth(spark, path("health"))
    input_dir = write_parquet(path("inbox"), COMMENT_STREAM, [line(1)] * 5000)
    query = monitor.start(
        read_feed(spark, input_dir), StreamRun.catch_up(path("checkpoint"))
    )
    query.awaitTermination()
    assert collect_tuples(monitor.read(), "n_rows", "n_lines") == [(5000, 1)]
    assert query.lastProgress.stateOperators[0].customMetrics["rocksdbGetCount"] < 50


def test_late_lines_retract_alerts_and_duplicates_do_not_restore_them(
    spark, path, send, model
):
    alerts = NegativeAlerts(spark, path("alerts"), min_lines=2)
    negative_lines = [line(1, "awful"), line(2, "awful")]
    send(
        lambda feed, run: alerts.start(feed, run, model),
        [*negative_lines, line(3, minutes=10_000)],
    )
    assert alerts.read().count() == 4
    send(
        lambda feed, run: alerts.start(feed, run, model),
        [*negative_lines, line(4, minutes=15), line(5, minutes=15)],
    )
    assert collect_tuples(alerts.read()) == [(NOON - timedelta(minutes=45), 2, 2)]


def test_bursts_span_restarts_and_closed_bursts_below_threshold_are_dropped(
    spark, path, send
):
    bursts = ViralBursts(spark, path("bursts"), min_lines=3)
    with crash("after"):
        send(bursts.start, [line(1, "Wow"), line(2, "wow!", 10), line(3, "alone", 10)])
    send(bursts.start, [line(2, "wow!", 10), line(4, "wow", 20), line(5, "later", 60)])
    send(bursts.start, [line(1, "Wow"), line(6, "wow", 61)])
    assert collect_tuples(bursts.read()) == [
        ("wow", NOON, NOON + timedelta(minutes=20), 3)
    ]
    stored_df = Table(
        spark, path("bursts"), "text_clean string, status string", partition_by="status"
    ).read()
    assert sorted(collect_tuples(stored_df)) == [
        ("later", "open"),
        ("wow", "open"),
        ("wow", "over"),
    ]


def test_single_catch_up_run_closes_expired_bursts_and_reports_late_rows(spark, path):
    bursts = ViralBursts(spark, path("bursts"), min_lines=2)

    def run_and_count_late_rows(lines):
        feed = read_feed(spark, write_parquet(path("inbox"), COMMENT_STREAM, lines))
        return await_and_count_late_rows(
            bursts.start(feed, StreamRun.catch_up(path("checkpoint")))
        )

    assert (
        run_and_count_late_rows(
            [
                line(1, "wow"),
                line(2, "wow"),
                line(3, "alone", 30),
                line(4, "newest", 600),
            ]
        )
        == 0
    )
    stored_rows = collect_tuples(
        spark.read.parquet(path("bursts")), "text_clean", "status"
    )
    assert sorted(stored_rows) == [("newest", "open"), ("wow", "over")]
    run_and_count_late_rows([line(5, "newest", 601)])
    assert (
        run_and_count_late_rows([line(6, "too late", 5), line(7, "newest", 602)]) == 1
    )
