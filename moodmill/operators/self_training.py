"""Self-training on unlabelled text, using high-confidence predictions as pseudo-labels."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.operators.classifier import SentimentModel
from moodmill.operators.features import (
    ROW_BUCKET,
    Featurizer,
    TrainingCounts,
    count_terms,
)
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.sources.inputs import create_small_dataframe
from moodmill.sources.scratch import materialize


def self_train(
    labelled: DataFrame,
    unlabelled: DataFrame,
    featurizer: Featurizer,
    version: str,
    n_refits: int = 3,
    min_confidence: float = 0.9,
) -> tuple[SentimentModel, DataFrame]:
    """Return the final model and a report of total and confident prediction counts per round and class.

    Each refit trains on the labelled comments plus the previous model's confident predictions. Labelled term
    counts are computed once and each distinct ``value`` is tokenized once. Each round then takes a single pass
    to score the unlabelled lines and compute term counts for the next model.
    """
    distinct_texts = (
        unlabelled.where("value IS NOT NULL")
        .groupBy("value")
        .agg(F.count("*").alias("copies"))
    )
    labelled_counts, features = concurrently(
        unlabelled.sparkSession,
        lambda: count_terms(featurizer.transform(labelled, "texto"), ["label"])
        .toArrow()
        .to_pandas(),
        lambda: ensure_min_partitions(
            materialize(
                featurizer.transform(distinct_texts, "value").select("copies", "tf")
            )
        ),
    )

    combined_counts = labelled_counts
    round_counts = []
    for round_no in range(n_refits + 1):
        training_counts = TrainingCounts.from_cells(
            combined_counts, featurizer.n_buckets
        )
        model = SentimentModel(featurizer, training_counts, version)
        pseudo_labelled = model.classify(features).selectExpr(
            "tf",
            "copies",
            "prediction AS label",
            f"confidence >= {float(min_confidence)}D AS is_confident",
        )
        term_counts = (
            count_terms(pseudo_labelled, ["label", "is_confident"], "copies")
            .toArrow()
            .to_pandas()
        )
        combined_counts = pd.concat(
            [labelled_counts, term_counts[term_counts["is_confident"]]]
        )
        round_counts.append(
            term_counts[term_counts["bucket"] == ROW_BUCKET].assign(round_no=round_no)
        )

    prediction_counts = pd.concat(round_counts).assign(
        n_confident=lambda pdf: pdf["n_rows"] * pdf["is_confident"]
    )
    totals = prediction_counts.groupby(["round_no", "label"], as_index=False)[
        ["n_rows", "n_confident"]
    ].sum()
    report = totals.rename(columns={"label": "prediction", "n_rows": "n_lines"})
    schema = "round_no int, prediction string, n_lines long, n_confident long"
    return model, create_small_dataframe(unlabelled.sparkSession, report, schema)
