"""CLI command handlers, one per job. Each declares its arguments and returns the result to print, if any."""

from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.cli.arguments import (
    DAY_RANGE_ARGS,
    FEED_ARGS,
    INPUT_ARGS,
    MODEL_ARGS,
    STREAM_ARGS,
    FEATURIZER_ARGS,
    TRAINING_ARGS,
)
from moodmill.jobs import (
    answers,
    archive,
    backfill,
    ingest,
    maintenance,
    reporting,
    training,
)
from moodmill.jobs.end_to_end import run_end_to_end
from moodmill.operators.classifier import DEFAULT_VERSION, SentimentModel
from moodmill.operators.features import Featurizer
from moodmill.operators.filters import DayRange
from moodmill.operators.listing import PageRequest
from moodmill.plans.catalog import all_queries
from moodmill.sources.connectors import Connector
from moodmill.sources.inputs import read_stop_words
from moodmill.sources.models import load_model, release_model, save_model
from moodmill.sources.pipelines import export_pipeline, import_pipeline
from moodmill.sources.store import open_existing_store, read_predictions
from moodmill.streaming import dashboards, monitors
from moodmill.streaming.feeds import read_feed
from moodmill.streaming.following import follow_store
from moodmill.streaming.ingest import start_csv_ingest
from moodmill.streaming.learning import start_learning
from moodmill.streaming.runner import StreamRun, await_and_count_late_rows
from moodmill.streaming.scoring import start_scoring

Handler = Callable[[SparkSession, Namespace], object]

COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _load_model_from_args(spark: SparkSession, args: Namespace) -> SentimentModel:
    return load_model(spark, args.models, args.version)


def _build_featurizer(spark: SparkSession, args: Namespace) -> Featurizer:
    return Featurizer(
        read_stop_words(spark, args.stop_words), args.buckets, args.fold_accents
    )


def _parse_day_range(args: Namespace) -> DayRange:
    return DayRange.parse(args.first_day, args.last_day)


def _build_stream_config(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.catch_up else args.interval)


def _build_connector(args: Namespace) -> Connector:
    return Connector(args.location, args.using, dict(args.option or ()))


def _resolve_new_version(args: Namespace) -> str:
    return args.version or DEFAULT_VERSION


def _rate_limit_options(args: Namespace) -> dict[str, str]:
    return {"maxBytesPerTrigger": args.max_bytes} if args.max_bytes else {}


def _read_feed_from_args(
    spark: SparkSession, args: Namespace, schema: str = schemas.COMMENT_STREAM
) -> DataFrame:
    return read_feed(
        spark, args.source, args.format, schema, **_rate_limit_options(args)
    )


@_register_command("ingest", "--raw", "--bronze", "--seed", "--now", "--days-back")
def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the bronze table with comments from CSV files."""
    settings = {"now": args.now, "days_back": args.days_back}
    return {
        "comments": ingest.ingest_csv(
            spark, args.raw, args.bronze, args.seed, **settings
        )
    }


@_register_command("watch", "--raw", "--bronze", "--max-bytes", *STREAM_ARGS)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to the bronze table as they arrive."""
    start_csv_ingest(
        spark,
        args.raw,
        args.bronze,
        _build_stream_config(args),
        **_rate_limit_options(args),
    ).awaitTermination()


@_register_command("import-bronze", *INPUT_ARGS, "--bronze")
def _import_bronze(spark: SparkSession, args: Namespace) -> dict:
    """Initialize a bronze table with comments from external files or a database."""
    return {
        "comments": ingest.import_bronze(
            _build_connector(args).read(spark, schemas.BRONZE_COMMENTS), args.bronze
        )
    }


@_register_command("merge", *INPUT_ARGS, "--bronze")
def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Upsert a batch of dated comments into the bronze table."""
    merged = ingest.upsert_bronze(
        _build_connector(args).read(spark, schemas.DATED_COMMENTS), args.bronze
    )
    return dict(merged.groupBy("outcome").count().collect())


@_register_command("validate", "--bronze", "--output", "--strict")
def _validate(spark: SparkSession, args: Namespace) -> dict:
    """Validate bronze comments, rejecting those with no valid label or no text."""
    validated = ingest.validate_bronze(
        spark, args.bronze, args.output, strict=args.strict
    )
    return (
        validated.selectExpr(
            "count_if(accepted) AS accepted", "count_if(NOT accepted) AS rejected"
        )
        .first()
        .asDict()
    )


@_register_command("features", "--bronze", "--output", *FEATURIZER_ARGS)
def _features(spark: SparkSession, args: Namespace) -> dict:
    """Build the silver table of tokens and TF-IDF features."""
    return {
        "comments": training.build_silver(
            spark, args.bronze, args.output, _build_featurizer(spark, args)
        ).count()
    }


@_register_command(
    "train", "--bronze", "--metrics", *MODEL_ARGS, *FEATURIZER_ARGS, *TRAINING_ARGS
)
def _train(spark: SparkSession, args: Namespace) -> dict:
    """Train, evaluate and save a model version."""
    settings = {
        name: getattr(args, name)
        for name in ("labels", "smoothing", "train_fraction", "seed")
    }
    paths = (args.bronze, args.models, args.metrics)
    featurizer = _build_featurizer(spark, args)
    metrics = training.train_and_evaluate(
        spark, *paths, featurizer, version=_resolve_new_version(args), **settings
    )
    return metrics.first().asDict()


@_register_command(
    "retrain", "--bronze", "--metrics", "--models", "--candidate", "--f1-target"
)
def _retrain(spark: SparkSession, args: Namespace) -> list[dict]:
    """Train a candidate model and promote it if it performs at least as well as the current model."""
    metrics = training.retrain(
        spark, args.bronze, args.models, args.metrics, args.candidate, args.f1_target
    )
    return [row.asDict() for row in metrics.collect()]


@_register_command("release", "--models", "--candidate")
def _release(spark: SparkSession, args: Namespace) -> None:
    """Promote a saved model version without evaluating it, for example to roll back."""
    release_model(spark, args.models, args.candidate)


@_register_command("learn", *FEED_ARGS, *MODEL_ARGS, *FEATURIZER_ARGS, *STREAM_ARGS)
def _learn(spark: SparkSession, args: Namespace) -> None:
    """Incrementally train a model version on a stream of labelled comments."""
    comments = _read_feed_from_args(spark, args, schemas.BRONZE_COMMENTS)
    start_learning(
        comments,
        _build_featurizer(spark, args),
        args.models,
        _resolve_new_version(args),
        _build_stream_config(args),
    ).awaitTermination()


@_register_command("import-model", "--pipeline", *MODEL_ARGS)
def _import_model(spark: SparkSession, args: Namespace) -> dict:
    """Save a fitted MLlib pipeline as a model version."""
    model = import_pipeline(args.pipeline, _resolve_new_version(args))
    save_model(spark, model, args.models)
    return {"labels": model.labels, "train_rows": model.counts.total_rows}


@_register_command("export-model", "--pipeline", *MODEL_ARGS)
def _export_model(spark: SparkSession, args: Namespace) -> None:
    """Export a model version as an MLlib pipeline, for use without this library."""
    export_pipeline(_load_model_from_args(spark, args), args.pipeline)


@_register_command("predict", *MODEL_ARGS, "text")
def _predict(spark: SparkSession, args: Namespace) -> list[dict]:
    """Score the given texts without storing the predictions."""
    return answers.predict(spark, _load_model_from_args(spark, args), args.text)


@_register_command("backfill", "--bronze", "--store", *MODEL_ARGS)
def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Score the entire bronze table and overwrite the prediction store."""
    return {
        "scored": backfill.backfill_all(
            spark, args.bronze, _load_model_from_args(spark, args), args.store
        )
    }


@_register_command("backfill-days", "--bronze", "--store", *MODEL_ARGS, *DAY_RANGE_ARGS)
def _backfill_days(spark: SparkSession, args: Namespace) -> dict:
    """Backfill an inclusive date range, overwriting its stored predictions."""
    return {
        "scored": backfill.backfill_days(
            spark,
            args.bronze,
            _load_model_from_args(spark, args),
            args.store,
            _parse_day_range(args),
        )
    }


@_register_command("backfill-missing", "--bronze", "--store", *MODEL_ARGS)
def _backfill_missing(spark: SparkSession, args: Namespace) -> dict:
    """Score and append the bronze comments that have no prediction yet."""
    return {
        "scored": backfill.backfill_unscored(
            spark, args.bronze, _load_model_from_args(spark, args), args.store
        ).count()
    }


@_register_command("rescore", "--store", "--withdrawn", *MODEL_ARGS)
def _rescore(spark: SparkSession, args: Namespace) -> dict:
    """Rescore the documents scored by a withdrawn model version."""
    return {
        "scored": backfill.rescore_version(
            spark, args.store, args.withdrawn, _load_model_from_args(spark, args)
        )
    }


@_register_command(
    "stream", *FEED_ARGS, "--store", *MODEL_ARGS, *STREAM_ARGS, "--once-per-id"
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Score the live feed and write the predictions to the store."""
    feed = _read_feed_from_args(spark, args)
    model = _load_model_from_args(spark, args)
    start_scoring(
        feed,
        model,
        args.store,
        _build_stream_config(args),
        once_per_id=args.once_per_id,
    ).awaitTermination()


@_register_command("health", *FEED_ARGS, "--output", "--horizon", *STREAM_ARGS)
def _health(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the feed's hourly volume and data quality metrics."""
    monitor = monitors.IntakeHealth(spark, args.output, horizon=args.horizon)
    monitor.start(
        _read_feed_from_args(spark, args), _build_stream_config(args)
    ).awaitTermination()


@_register_command("viral", *FEED_ARGS, "--output", *STREAM_ARGS)
def _detect_bursts(spark: SparkSession, args: Namespace) -> dict:
    """Maintain a table of duplicate-text bursts and report the number of late rows."""
    query = monitors.ViralBursts(spark, args.output).start(
        _read_feed_from_args(spark, args), _build_stream_config(args)
    )
    return {"too_late": await_and_count_late_rows(query)}


@_register_command(
    "alerts", *FEED_ARGS, *MODEL_ARGS, "--output", "--horizon", *STREAM_ARGS
)
def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the hours in which the feed's sentiment was mostly negative."""
    monitor = monitors.NegativeAlerts(spark, args.output, horizon=args.horizon)
    monitor.start(
        _read_feed_from_args(spark, args),
        _build_stream_config(args),
        _load_model_from_args(spark, args),
    ).awaitTermination()


@_register_command(
    "follow",
    "panel",
    "--store",
    "--output",
    "--stop-words",
    "--max-bytes",
    *STREAM_ARGS,
)
def _sync_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Keep a dashboard table in sync with changes made to the store by any job."""
    panel_factories = {
        "stats": dashboards.RunningStats,
        "closed-days": dashboards.ClosedDays,
        "latest": dashboards.LatestPredictions,
        "words": lambda *panel_args: dashboards.LiveWordCloud(
            *panel_args, read_stop_words(spark, args.stop_words)
        ),
    }
    if args.panel == "closed-days" and args.max_bytes:
        raise ValueError(
            "closed-days must see all stored days in one batch, or it would close them too early"
        )
    follow_store(
        open_existing_store(spark, args.store),
        panel_factories[args.panel](spark, args.output),
        _build_stream_config(args),
        **_rate_limit_options(args),
    )


@_register_command("import-predictions", *INPUT_ARGS, "--id-column", "--store")
def _import_predictions(spark: SparkSession, args: Namespace) -> dict:
    """Initialize a prediction store with documents from external files or a database."""
    documents = _build_connector(args).read(
        spark, f"`{args.id_column}` string, {schemas.RECORD}"
    )
    with_storage_id = documents.withColumnRenamed(args.id_column, "storage_id")
    return {"documents": maintenance.import_predictions(with_storage_id, args.store)}


@_register_command("append", *INPUT_ARGS, "--store")
def _append(spark: SparkSession, args: Namespace) -> dict:
    """Append micro-batches of JSON documents to the store, skipping duplicates."""
    batches = _build_connector(args).read(spark, schemas.PREDICTION_BATCHES)
    return {"added": maintenance.append_batches(batches, args.store)}


@_register_command("deduplicate", "--store", *DAY_RANGE_ARGS)
def _deduplicate(spark: SparkSession, args: Namespace) -> dict:
    """Remove duplicates left in the store by retried writes, optionally within a date range."""
    return {
        "documents": maintenance.deduplicate_store(
            spark, args.store, _parse_day_range(args)
        ).count()
    }


@_register_command("compact", "--store")
def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact the small files in each day partition."""
    return {"moved": maintenance.compact(spark, args.store)}


@_register_command("withdraw", "--store", "--withdrawn")
def _withdraw(spark: SparkSession, args: Namespace) -> dict:
    """Delete a model version's predictions from the store."""
    return {"removed": maintenance.withdraw_version(spark, args.store, args.withdrawn)}


@_register_command("archive", "--store", "--archive", "--before")
def _archive(spark: SparkSession, args: Namespace) -> dict:
    """Move documents dated before the cutoff to an archive."""
    return {
        "archived": archive.archive_before(spark, args.store, args.archive, args.before)
    }


@_register_command("review", "--store", "--bronze", "--output", "--share")
def _review(spark: SparkSession, args: Namespace) -> dict:
    """Queue low-confidence predictions for manual review."""
    routed = reporting.queue_for_review(
        spark, args.store, args.bronze, args.output, args.share
    )
    return dict(routed.groupBy("route").count().collect())


@_register_command(
    "list", "--store", "--sentiment", *DAY_RANGE_ARGS, "--limit", "--cursor"
)
def _list(spark: SparkSession, args: Namespace) -> dict:
    """Print a page of predictions, most recently stored first."""
    return answers.list_page(
        spark,
        args.store,
        PageRequest(args.sentiment, _parse_day_range(args), args.limit, args.cursor),
    )


@_register_command("stats", "--store", "--with-archive", *DAY_RANGE_ARGS)
def _stats(spark: SparkSession, args: Namespace) -> dict:
    """Print the class distribution and the daily trend."""
    return answers.get_statistics(
        spark, args.store, _parse_day_range(args), args.with_archive
    )


@_register_command(
    "top-words", "predicted_class", "--store", "--words", *DAY_RANGE_ARGS
)
def _top_words(spark: SparkSession, args: Namespace) -> list[dict]:
    """Print the most frequent words for a predicted class."""
    return answers.get_top_words_for_class(
        spark, args.store, args.predicted_class, args.words, _parse_day_range(args)
    )


@_register_command("recount", "--store", "--output")
def _recount(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily class counts table from the entire store."""
    reporting.DailyCounts(spark, args.output).recount(
        read_predictions(spark, args.store)
    )


@_register_command("merge-counts", *INPUT_ARGS, "--output")
def _merge_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the daily class counts table from micro-batches of JSON documents."""
    batches = _build_connector(args).read(spark, schemas.PREDICTION_BATCHES)
    reporting.DailyCounts(spark, args.output).merge(batches)


@_register_command("export", "--store", "--output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the store as JSON Lines."""
    reporting.export_json(spark, args.store, args.output)


@_register_command(
    "publish",
    "--store",
    *DAY_RANGE_ARGS,
    "--target",
    "--using",
    "--option",
    "--id-column",
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Append the documents in a date range to external files or a database."""
    reporting.publish(
        spark,
        args.store,
        _build_connector(args),
        _parse_day_range(args),
        args.id_column,
    )


@_register_command("dashboard", "--store", "--output")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write each dashboard dataset to its own directory."""
    reporting.refresh_dashboard(spark, args.store, args.output)


@_register_command("end-to-end", "--raw", *FEED_ARGS, "--output", *FEATURIZER_ARGS)
def _end_to_end(spark: SparkSession, args: Namespace) -> list[dict]:
    """Ingest, train and score the feed, then print the counts per day and class."""
    counts = run_end_to_end(
        spark,
        args.raw,
        _read_feed_from_args(spark, args),
        args.output,
        _build_featurizer(spark, args),
    )
    return [row.asDict() for row in counts.orderBy("day", "prediction").collect()]


@_register_command("query", "query", "--data", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory and write the result to a new Parquet directory."""
    all_queries()[args.query](spark, args.data).write.parquet(args.output)
