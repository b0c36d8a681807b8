"""Keep a dashboard table in sync with a predictions store across appends and rewrites."""

import time
from dataclasses import replace
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodmill import schemas
from moodmill.sources.store import PredictionStore
from moodmill.streaming.feeds import read_feed
from moodmill.streaming.runner import POLL_SECONDS, StreamRun

# Committing a rewrite takes far less time than this, so a timeout means the job that started it has failed.
REWRITE_TIMEOUT_SECONDS = 600


class Panel(Protocol):
    def start(self, documents_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the query that keeps the panel up to date. A new checkpoint rebuilds it from scratch."""

    def clear(self) -> None:
        """Reset the panel to reflect an empty store."""


def _await_stable_generation(store: PredictionStore) -> str:
    deadline = time.monotonic() + REWRITE_TIMEOUT_SECONDS
    while (generation := store.generation()) is None:
        if time.monotonic() > deadline:
            raise RuntimeError(
                f"a rewrite of {store.path} stopped midway; run that job again"
            )
        time.sleep(POLL_SECONDS)
    return generation


def _stream_generation(
    store: PredictionStore, generation: str, panel: Panel, run: StreamRun, options: dict
) -> None:
    def is_current() -> bool:
        return store.generation() == generation

    if store.read().isEmpty():
        panel.clear()
    documents_df = read_feed(
        store.spark, store.path, schema=schemas.PREDICTIONS, **options
    )
    query = panel.start(
        documents_df,
        replace(run, checkpoint=f"{run.checkpoint}/{generation}", is_valid=is_current),
    )
    try:
        while not query.awaitTermination(POLL_SECONDS) and is_current():
            pass
    except StreamingQueryException:
        if is_current():
            raise
    finally:
        query.stop()


def follow_store(
    store: PredictionStore, panel: Panel, run: StreamRun, **options: str
) -> None:
    """Stream a store's existing documents to a panel, then each file appended by any job exactly once.

    A backfill, compaction or other rewrite starts a new generation of the store, and the panel is rebuilt with a
    separate checkpoint. Returns when a catch-up run completes. Options are passed to Spark's file source.
    """
    while True:
        generation = _await_stable_generation(store)
        _stream_generation(store, generation, panel, run, options)
        if store.generation() == generation:
            return
