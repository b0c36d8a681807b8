"""Streaming dashboards must match batch queries over the store, regardless of which job modified it."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from moodmill.jobs.backfill import backfill_all, backfill_days
from moodmill.jobs.maintenance import (
    append_batches,
    compact,
    import_predictions,
    withdraw_version,
)
from moodmill.schemas import (
    BRONZE_COMMENTS,
    COMMENT_STREAM,
    PREDICTION_BATCHES,
    PREDICTIONS,
)
from moodmill.sources.store import PredictionStore
from moodmill.streaming.dashboards import (
    ClosedDays,
    LatestPredictions,
    LiveWordCloud,
    RunningStats,
)
from moodmill.streaming.following import follow_store
from moodmill.streaming.runner import StreamRun
from tests.support import parse_timestamp, document, create_dataframe

IMPORTED_DOCUMENTS = [
    document(
        n,
        prediction="neutral",
        text_clean="old parcel",
        ingested_at=parse_timestamp(f"2026-04-0{n}"),
        model_version="old",
    )
    for n in (1, 2, 5)
]


@pytest.fixture
def store(spark, path):
    import_predictions(
        create_dataframe(spark, PREDICTIONS, IMPORTED_DOCUMENTS), path("store")
    )
    return PredictionStore(spark, path("store"))


def test_follow_store_reads_appends_incrementally(spark, path, store):
    queries = []

    class RunningStatsSpy(RunningStats):
        def start(self, documents, run):
            queries.append(super().start(documents, run))
            return queries[-1]

    follow_store(
        store,
        RunningStatsSpy(spark, path("stats")),
        StreamRun.catch_up(path("following")),
    )
    store.append(create_dataframe(spark, PREDICTIONS, [document(9)]))
    follow_store(
        store,
        RunningStatsSpy(spark, path("stats")),
        StreamRun.catch_up(path("following")),
    )
    assert [
        sum(batch.numInputRows for batch in query.recentProgress) for query in queries
    ] == [3, 1]


def test_running_stream_rebuilds_after_store_overwrite(spark, path, store):
    totals, stop_event = [], threading.Event()

    class RowCountSink:
        def start(self, documents, run):
            if stop_event.is_set():
                raise InterruptedError
            count_df = documents.groupBy().count()
            return run.start(
                count_df,
                lambda batch_df, _: totals.append(batch_df.collect()[0][0]),
                "complete",
            )

    def wait_for_total(total):
        deadline = time.monotonic() + 120
        while total not in totals and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            follow_store,
            store,
            RowCountSink(),
            StreamRun(path("following"), "100 milliseconds"),
        )
        wait_for_total(3)
        store.replace(store.read().limit(2))
        wait_for_total(2)
        stop_event.set()
        store.replace(store.read())
    assert totals == [3, 2] and isinstance(future.exception(), InterruptedError)
