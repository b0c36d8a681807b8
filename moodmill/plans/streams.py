"""Queries that replay stored tables through the streaming jobs and return their output tables.

The input is replayed in batches. After each batch the job processes all available data and stops, so every
subsequent batch is processed by a restart from the checkpoint.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.concurrency import concurrently
from moodmill.functions.times import parse_time, utc_day
from moodmill.jobs.backfill import backfill_all
from moodmill.jobs.end_to_end import run_end_to_end
from moodmill.jobs.ingest import import_bronze
from moodmill.jobs.maintenance import compact, import_predictions, withdraw_version
from moodmill.operators.classifier import DEFAULT_VERSION, fit_model
from moodmill.plans import common
from moodmill.schemas import RECORD_FIELDS
from moodmill.sources.bronze import BronzeTable
from moodmill.sources.csv_layout import restore_comment_files
from moodmill.sources.files import Folder
from moodmill.sources.inputs import read_input
from moodmill.sources.models import load_model, save_model
from moodmill.sources.scratch import scratch_folder
from moodmill.sources.store import PredictionStore
from moodmill.streaming.dashboards import (
    ClosedDays,
    LatestPredictions,
    LiveWordCloud,
    RunningStats,
)
from moodmill.streaming.feeds import REPLAY_BATCH_COLUMN, Replay
from moodmill.streaming.following import follow_store
from moodmill.streaming.ingest import start_csv_ingest
from moodmill.streaming.learning import start_learning
from moodmill.streaming.monitors import IntakeHealth, NegativeAlerts, ViralBursts
from moodmill.streaming.runner import StreamRun
from moodmill.streaming.scoring import start_appending, start_scoring


def _replay_stream(
    df: DataFrame,
    work: Folder,
    start: Callable[[DataFrame, StreamRun], StreamingQuery],
    order: str | None = None,
) -> None:
    replay = Replay(work)
    stream = replay.stage_in_order(df, [order]) if order else replay.stage(df)
    for _ in replay:
        start(stream, replay.run).awaitTermination()


def _read_stored_predictions(spark: SparkSession, work: Folder) -> DataFrame:
    return PredictionStore(spark, work / "predictions").read()


def _score_feed(
    lines: DataFrame,
    data_dir: str,
    file_format: str = "parquet",
    once_per_id: bool = False,
) -> DataFrame:
    spark = lines.sparkSession
    work_dir = scratch_folder(spark, "score")
    replay = Replay(work_dir)
    store_path = work_dir / "predictions"
    model, feed = concurrently(
        spark,
        lambda: common.fit_and_reload_model(spark, data_dir, work_dir),
        lambda: replay.stage(lines, file_format=file_format),
    )
    for _ in replay:
        start_scoring(
            feed, model, store_path, replay.run, once_per_id=once_per_id
        ).awaitTermination()
    return _read_stored_predictions(spark, work_dir)


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed as a stream, append the results to a predictions table, and return that table.

    Duplicate deliveries are all stored, and lines without text are quarantined. Lines without a parseable event
    time fall back to their arrival time.
    """
    return common.flatten_probabilities(
        _score_feed(common.read_feed_lines(spark, data_dir), data_dir), *RECORD_FIELDS
    )


def stream_score_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed as plain text lines, assigning generated keys and processing-time timestamps.

    ``batch_id`` and ``comment_id`` form the composite key. Empty lines are also scored.
    """
    predictions = _score_feed(
        common.read_feed_lines(spark, data_dir).select("value").dropna(),
        data_dir,
        file_format="text",
    )
    return predictions.select(
        "batch_id", "comment_id", "text_original", "prediction", "confidence"
    )


def stream_score_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a feed that contains duplicate deliveries, storing each line exactly once.

    Lines are deduplicated by id, regardless of delay and across restarts. Identical texts with different ids are kept.
    """
    predictions = _score_feed(
        common.read_feed_lines(spark, data_dir), data_dir, once_per_id=True
    )
    return predictions.select("comment_id", "prediction", "confidence", "ingested_at")


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    first_trained_on: date = date(2026, 5, 1),
    switched_on: date = date(2026, 5, 5),
) -> DataFrame:
    """Score the feed with an initial model, then restart from the same checkpoint with a retrained model.

    The initial model is trained on comments ingested before ``first_trained_on`` and scores the lines that arrive
    before ``switched_on``. Each record includes the model version that scored it.
    """
    work_dir = scratch_folder(spark, "rollover")
    comments = common.read_labelled_comments(spark, data_dir)
    featurizer = common.featurizer(spark, data_dir)
    initial_train = comments.filter(
        utc_day(parse_time("ingested_at")) < first_trained_on
    )
    replay = Replay(work_dir)
    versions = ("v1.0.0", "v1.1.0")
    feed, *_ = concurrently(
        spark,
        lambda: replay.stage(
            common.read_feed_lines(spark, data_dir),
            (utc_day("received_at") >= switched_on).cast("int"),
        ),
        lambda: save_model(
            spark,
            fit_model(initial_train, featurizer, versions[0]),
            work_dir / "models",
        ),
        lambda: save_model(
            spark, fit_model(comments, featurizer, versions[1]), work_dir / "models"
        ),
    )
    for batch_index in replay:
        model = load_model(spark, work_dir / "models", versions[batch_index])
        start_scoring(
            feed, model, work_dir / "predictions", replay.run
        ).awaitTermination()
    return _read_stored_predictions(spark, work_dir).selectExpr(
        "comment_id AS line_id", "model_version", "prediction", "confidence"
    )


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a predictions table, append the scored feed to it, and count its records by origin and class.

    Both jobs use the same saved model. Streamed records get higher storage ids, so they come first in listings.
    """
    work_dir = scratch_folder(spark, "backfill-stream")
    model = common.fit_and_reload_model(spark, data_dir, work_dir)
    replay = Replay(work_dir)
    store_path = work_dir / "predictions"
    _, feed = concurrently(
        spark,
        lambda: backfill_all(spark, common.bronze_path(data_dir), model, store_path),
        lambda: replay.stage(common.read_feed_lines(spark, data_dir)),
    )
    for _ in replay:
        start_scoring(feed, model, store_path, replay.run).awaitTermination()
    origin = F.expr("if(batch_id IS NULL, 'backfill', 'stream') AS origin")
    grouped = _read_stored_predictions(spark, work_dir).groupBy(origin, "prediction")
    return grouped.agg(
        F.count("*").alias("n_docs"), F.avg("confidence").alias("mean_confidence")
    )


def stream_feed_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline as two chained streams: one scores the feed into the store, the other aggregates it.

    Returns the sections of ``prediction_stats`` for all scored records.
    """
    work_dir = scratch_folder(spark, "live")
    lines = common.read_feed_lines(spark, data_dir)
    stats = RunningStats(spark, work_dir / "stats")
    replay = Replay(work_dir)
    store_path = work_dir / "predictions"
    model, feed = concurrently(
        spark,
        lambda: common.fit_and_reload_model(spark, data_dir, work_dir),
        lambda: replay.stage(lines),
    )
    store = PredictionStore(spark, store_path)
    stats_run = StreamRun.catch_up(work_dir / "following")
    work_dir.create("predictions")
    for _ in replay:
        start_scoring(feed, model, store_path, replay.run).awaitTermination()
        follow_store(store, stats, stats_run)
    return stats.read()


def csv_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from scratch: ingest, train, score the feed, and count by day and class.

    Also serves as a smoke test: it fails if no predictions were stored or a stored class is unknown.
    """
    work_dir = scratch_folder(spark, "end-to-end")
    replay = Replay(work_dir, n_instalments=1)
    _, feed, featurizer = concurrently(
        spark,
        lambda: restore_comment_files(
            read_input(spark, data_dir, "csv_records"), work_dir / "raw"
        ),
        lambda: replay.stage(common.read_feed_lines(spark, data_dir)),
        lambda: common.featurizer(spark, data_dir),
    )
    replay.deliver(0)
    return run_end_to_end(
        spark, work_dir / "raw", feed, work_dir / "system", featurizer
    )


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into a copy of the bronze table as they arrive, and return the new comments.

    New ids continue the bronze id sequence without gaps. ``seq`` is a comment's position among the valid records
    of its file.
    """
    work_dir = scratch_folder(spark, "watch")
    replay = Replay(work_dir)
    records = read_input(spark, data_dir, "csv_records")
    batched_records = records.withColumn(
        REPLAY_BATCH_COLUMN, replay.instalment_of("file_name")
    )
    concurrently(
        spark,
        lambda: import_bronze(common.bronze(spark, data_dir), work_dir / "bronze"),
        lambda: restore_comment_files(
            batched_records, replay.staging, group_by=[REPLAY_BATCH_COLUMN]
        ),
    )
    for _ in replay:
        start_csv_ingest(
            spark, replay.inbox, work_dir / "bronze", replay.run
        ).awaitTermination()
    new_comments = (
        BronzeTable(spark, work_dir / "bronze").read().filter("file_name IS NOT NULL")
    )
    return new_comments.select("file_name", "seq", "id", "texto", "sentimiento")


def stream_update_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on a stream of bronze comments, and return the saved weights of each class's used buckets.

    Each comment is read only once, and the weights match ``model_weights`` regardless of micro-batch boundaries.
    """
    work_dir = scratch_folder(spark, "learn")
    featurizer = common.featurizer(spark, data_dir)
    comments = common.bronze(spark, data_dir)
    models_path = work_dir / "models"
    _replay_stream(
        comments,
        work_dir,
        lambda feed, run: start_learning(
            feed, featurizer, models_path, DEFAULT_VERSION, run
        ),
    )
    weights = (
        load_model(spark, models_path, DEFAULT_VERSION)
        .parameters(spark)
        .filter("n_terms > 0")
    )
    return weights.select("label", "bucket", "log_prior", "log_likelihood")


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the class distribution and daily trend as predictions are stored.

    Returns the sections of ``prediction_stats`` for the whole store. Late documents are never dropped.
    """
    work_dir = scratch_folder(spark, "stats")
    stats = RunningStats(spark, work_dir / "stats")
    _replay_stream(
        common.read_documents(spark, data_dir).select("prediction", "ingested_at"),
        work_dir,
        stats.start,
    )
    return stats.read()


def stream_dashboard_follows_store(
    spark: SparkSession, data_dir: str, withdrawn: str = "v0.8.0"
) -> DataFrame:
    """Keep statistics and word clouds in sync with a store across import, appends, version withdrawal and compaction.

    Both panels read only from the store and are refreshed after each change. Returns the sections of
    ``prediction_stats``, plus a section named after each class with its 50 most frequent content words.
    """
    work_dir = scratch_folder(spark, "dashboard")
    store = PredictionStore(spark, work_dir / "predictions")
    replay = Replay(work_dir)
    stats = RunningStats(spark, work_dir / "stats")
    word_cloud = LiveWordCloud(
        spark, work_dir / "words", common.stop_words(spark, data_dir)
    )
    refresh_panels = partial(
        concurrently,
        spark,
        lambda: follow_store(
            store, stats, StreamRun.catch_up(work_dir / "following-stats")
        ),
        lambda: follow_store(
            store, word_cloud, StreamRun.catch_up(work_dir / "following-words")
        ),
    )
    import_predictions(common.read_documents(spark, data_dir), store.path)
    refresh_panels()
    batches = replay.stage(read_input(spark, data_dir, "prediction_batches"))
    for _ in replay:
        start_appending(batches, store.path, replay.run).awaitTermination()
        refresh_panels()
    withdraw_version(spark, store.path, withdrawn)
    refresh_panels()
    compact(spark, store.path)
    refresh_panels()
    return (
        stats.read()
        .union(word_cloud.read().drop("word_rank"))
        .toDF("section", "item", "n")
    )


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's final class counts once, ten minutes after the day ends.

    Emitted rows are immutable, so reports can rely on them. The trade-off is that documents arriving after that are
    excluded, and the most recent day has no rows yet.
    """
    work_dir = scratch_folder(spark, "closed-days")
    closed_days = ClosedDays(spark, work_dir / "days")
    documents = common.read_documents(spark, data_dir)
    _replay_stream(
        documents.select("storage_id", "prediction", "ingested_at"),
        work_dir,
        closed_days.start,
        order="storage_id",
    )
    return closed_days.read()


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a word cloud per class as predictions are stored.

    The words and counts match ``top_content_words``. All words are counted from the start of the stream, so a
    word that enters the cloud later includes its earlier occurrences.
    """
    work_dir = scratch_folder(spark, "cloud")
    word_cloud = LiveWordCloud(
        spark, work_dir / "words", common.stop_words(spark, data_dir)
    )
    _replay_stream(
        common.read_documents(spark, data_dir).select("prediction", "text_clean"),
        work_dir,
        word_cloud.start,
    )
    return word_cloud.read()


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lists of the latest 50 predictions, overall and per class.

    Predictions are ranked by descending storage id, regardless of arrival order. The overall list is named
    'all'.
    """
    work_dir = scratch_folder(spark, "latest")
    latest = LatestPredictions(spark, work_dir / "lists")
    _replay_stream(
        common.read_documents(spark, data_dir).drop("text_clean", "probabilities"),
        work_dir,
        latest.start,
    )
    return latest.read()


def stream_intake_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feed health metrics: volume, duplicates, unusable texts, missing timestamps and late lines.

    ``n_rows`` counts all deliveries; the other columns count distinct lines. A line is late if it arrived more
    than ten minutes after its event time.
    """
    work_dir = scratch_folder(spark, "health")
    health = IntakeHealth(spark, work_dir / "hours")
    _replay_stream(common.read_feed_lines(spark, data_dir), work_dir, health.start)
    return health.read()


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed and maintain an alert for each one-hour sliding window in which most lines are negative.

    Windows slide every 15 minutes and require at least ten lines. Lines are deduplicated and windowed by event
    time; late data is never dropped.
    """
    work_dir = scratch_folder(spark, "alerts")
    lines = common.read_feed_lines(spark, data_dir)
    alerts = NegativeAlerts(spark, work_dir / "alerts")
    replay = Replay(work_dir)
    model, feed = concurrently(
        spark,
        lambda: common.fit_and_reload_model(spark, data_dir, work_dir),
        lambda: replay.stage(lines),
    )
    for _ in replay:
        alerts.start(feed, replay.run, model).awaitTermination()
    return alerts.read()


def stream_viral_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of identical text in the feed, including bursts that are still active.

    A burst has at least five lines and ends after an inactivity gap of more than ten minutes. Texts are compared
    after cleaning.
    """
    work_dir = scratch_folder(spark, "viral")
    bursts = ViralBursts(spark, work_dir / "bursts")
    _replay_stream(
        common.read_feed_lines(spark, data_dir),
        work_dir,
        bursts.start,
        order="received_at",
    )
    return bursts.read()
