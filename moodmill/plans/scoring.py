"""Batch scoring queries. Queries that modify the prediction store operate on a copy."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.functions.times import format_day
from moodmill.jobs.backfill import (
    backfill_all,
    backfill_days,
    backfill_unscored,
    rescore_version,
)
from moodmill.jobs.maintenance import import_predictions
from moodmill.operators.classifier import SentimentModel
from moodmill.operators.filters import DayRange
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.operators.records import score_request_bodies
from moodmill.plans import common
from moodmill.schemas import RECORD_FIELDS
from moodmill.sources.inputs import read_input
from moodmill.sources.pipelines import export_pipeline
from moodmill.sources.scratch import scratch_folder
from moodmill.sources.store import read_predictions

BACKFILL_WEEK = DayRange(date(2026, 4, 1), date(2026, 4, 7))


def _model_and_store_copy(
    spark: SparkSession, data_dir: str
) -> tuple[SentimentModel, str]:
    work_dir = scratch_folder(spark, "backfill")
    model, _ = concurrently(
        spark,
        lambda: common.fit_and_reload_model(spark, data_dir, work_dir),
        lambda: import_predictions(
            common.read_documents(spark, data_dir), work_dir / "predictions"
        ),
    )
    return model, work_dir / "predictions"


def predicted_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model, classify every bronze comment with text, and count the comments in each class.

    This is the minimal end-to-end run of the classifier and writes no data.
    """
    comments = ensure_min_partitions(
        common.bronze(spark, data_dir).filter("texto IS NOT NULL")
    )
    by_class = (
        common.fitted_model(spark, data_dir)
        .score(comments, "texto")
        .groupBy("prediction")
    )
    return by_class.agg(
        F.count("*").alias("n_comments"), F.avg("confidence").alias("mean_confidence")
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, confidence and probabilities for each ad hoc request, without persisting them.

    If the body is not a JSON object, or its ``text`` is missing or blank, the request gets the ``status``
    'text required' and no scores.
    """
    model = common.fit_and_reload_model(
        spark, data_dir, scratch_folder(spark, "requests")
    )
    responses = score_request_bodies(
        ensure_min_partitions(read_input(spark, data_dir, "predict_requests")), model
    )
    return common.flatten_probabilities(
        responses, "request_id", "status", "prediction", "confidence", "probabilities"
    )


def exported_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model as an MLlib pipeline and score bronze with it as an external application would.

    Returns one row per comment with text. The scores match those of a backfill, confirming that the export is
    complete.
    """
    pipeline_path = scratch_folder(spark, "export-model") / "pipeline"
    export_pipeline(common.fitted_model(spark, data_dir), pipeline_path)
    comments = (
        common.bronze(spark, data_dir)
        .filter("texto IS NOT NULL")
        .selectExpr("id", "texto AS text")
    )
    scored = PipelineModel.load(pipeline_path).transform(
        ensure_min_partitions(comments)
    )
    return scored.select(
        "id",
        "prediction",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all bronze comments, overwrite the predictions table, and read it back.

    Returns one record per comment with text, labelled or not, preserving its bronze id and timestamp. Comments
    without text are quarantined.
    """
    work_dir = scratch_folder(spark, "backfill")
    model = common.fit_and_reload_model(spark, data_dir, work_dir)
    backfill_all(spark, common.bronze_path(data_dir), model, work_dir / "predictions")
    return common.flatten_probabilities(
        read_predictions(spark, work_dir / "predictions"), *RECORD_FIELDS
    )


def backfill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for unscored bronze comments and return the inserted records.

    A comment is considered scored if a document matches its id and exact text. Existing documents are unchanged.
    """
    model, store_path = _model_and_store_copy(spark, data_dir)
    inserted = backfill_unscored(spark, common.bronze_path(data_dir), model, store_path)
    return inserted.select(
        "comment_id", "prediction", "confidence", "ingested_at", "model_version"
    )


def backfill_date_range(
    spark: SparkSession, data_dir: str, days: DayRange = BACKFILL_WEEK
) -> DataFrame:
    """Overwrite a date range with new predictions, then count all stored documents by day, version and class.

    All existing documents in the range are removed, including streamed ones. Missing values appear as '' in
    the counts.
    """
    model, store_path = _model_and_store_copy(spark, data_dir)
    backfill_days(spark, common.bronze_path(data_dir), model, store_path, days)
    stored = read_predictions(spark, store_path).fillna(
        "", ["model_version", "prediction"]
    )
    counts = stored.groupBy("day", "model_version", "prediction").agg(
        F.count("*").alias("n_docs")
    )
    return counts.withColumn("day", format_day(F.col("day")))


def rescore_model_version(
    spark: SparkSession, data_dir: str, withdrawn: str = "v0.8.0"
) -> DataFrame:
    """Rescore the documents of a withdrawn model version in place and return all stored predictions.

    Ids and timestamps are preserved, so existing client cursors remain valid. Documents without text cannot be
    rescored and keep their version.
    """
    model, store_path = _model_and_store_copy(spark, data_dir)
    rescore_version(spark, store_path, withdrawn, model)
    return read_predictions(spark, store_path).select(
        "storage_id",
        "comment_id",
        "prediction",
        "confidence",
        "ingested_at",
        "model_version",
    )


def candidate_model_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by model version, stored class, and the class predicted by a newly trained model.

    This is a dry run of a backfill and writes no data. Missing versions and classes appear as ''.
    """
    stored = (
        common.read_repartitioned_documents(spark, data_dir)
        .filter("text_original IS NOT NULL")
        .selectExpr(
            "text_original",
            "coalesce(model_version, '') AS old_version",
            "coalesce(prediction, '') AS old_class",
        )
    )
    return (
        common.fitted_model(spark, data_dir)
        .score(stored, "text_original")
        .groupBy("old_version", "old_class", "prediction")
        .agg(F.count("*"), F.avg("confidence"))
        .toDF(
            "model_version",
            "old_prediction",
            "new_prediction",
            "n_docs",
            "mean_new_confidence",
        )
    )
