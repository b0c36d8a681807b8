"""End-to-end pipeline from CSV files and a streaming feed to daily class counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.labels import LABELS
from moodmill.jobs.ingest import ingest_csv
from moodmill.jobs.training import train_on_all
from moodmill.operators.classifier import DEFAULT_VERSION
from moodmill.operators.features import Featurizer
from moodmill.sources.bronze import BronzeTable
from moodmill.sources.models import has_model, load_model
from moodmill.sources.store import PredictionStore
from moodmill.streaming.runner import StreamRun
from moodmill.streaming.scoring import start_scoring


def validate_and_count_daily(documents: DataFrame) -> DataFrame:
    """Count documents per day and class, raising if the input is empty or contains an unknown class."""
    unknown_class_expr = F.expr(
        f"min(coalesce(prediction, '')) FILTER (WHERE (prediction IN {LABELS}) IS NOT TRUE)"
    )
    n_docs, unknown_class = documents.agg(F.count("*"), unknown_class_expr).first()
    if not n_docs:
        raise RuntimeError("no prediction was stored")
    if unknown_class is not None:
        raise RuntimeError(f"the unknown class {unknown_class!r} was stored")
    return documents.groupBy("day", "prediction").agg(F.count("*").alias("n_docs"))


def run_end_to_end(
    spark: SparkSession,
    raw_path: str,
    feed: DataFrame,
    work_path: str,
    featurizer: Featurizer,
) -> DataFrame:
    """Ingest, train, score the available feed data, and count the stored predictions.

    All tables are stored under ``work_path``. A rerun skips completed steps and scores only
    new lines.
    """
    bronze_path, models_path, store_path, checkpoint_path = (
        f"{work_path}/{name}"
        for name in ("bronze", "models", "predictions", "checkpoint")
    )
    if not BronzeTable(spark, bronze_path).exists():
        ingest_csv(spark, raw_path, bronze_path)
    if not has_model(spark, models_path, DEFAULT_VERSION):
        train_on_all(spark, bronze_path, models_path, featurizer)
    model = load_model(spark, models_path, DEFAULT_VERSION)
    start_scoring(
        feed, model, store_path, StreamRun.catch_up(checkpoint_path)
    ).awaitTermination()
    return validate_and_count_daily(PredictionStore(spark, store_path).read())
