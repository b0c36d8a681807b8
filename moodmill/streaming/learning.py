"""Incremental model training on a stream of labelled comments."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators.classifier import SentimentModel
from moodmill.operators.comments import filter_labelled_comments
from moodmill.operators.features import Featurizer, TrainingCounts, count_terms
from moodmill.sources.models import model_row, model_table
from moodmill.sources.table import Batch
from moodmill.streaming.runner import StreamRun

logger = logging.getLogger(__name__)


def start_learning(
    comments: DataFrame,
    featurizer: Featurizer,
    models_path: str,
    version: str,
    run: StreamRun,
) -> StreamingQuery:
    """Start a query that, after each micro-batch, saves a model trained on all bronze comments so far.

    The state is one pair of counts per class and hash bucket, so its size is bounded. The model is
    identical to one fitted on the same data in a single batch.
    """
    spark = comments.sparkSession
    output_table = model_table(spark, models_path, version)

    def save_model(counts_df: DataFrame, batch: Batch) -> None:
        counts = TrainingCounts.from_cells(
            counts_df.toArrow().to_pandas(), featurizer.n_buckets
        )
        if counts.labels:
            output_table.replace(
                model_row(spark, SentimentModel(featurizer, counts, version))
            )
            logger.info(
                "Batch %d: model %s knows %d comments",
                batch.number,
                version,
                counts.total_rows,
            )

    running_counts = count_terms(
        featurizer.transform(filter_labelled_comments(comments), "texto"), ["label"]
    )
    return run.start(running_counts, save_model, "complete")
