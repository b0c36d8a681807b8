"""Evaluate each model version's stored predictions against ground truth and against other versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import LABELS, has_known_class
from moodmill.functions.times import parse_time
from moodmill.operators.comments import filter_labelled_comments
from moodmill.operators.evaluation import accuracy_and_f1, roc_auc
from moodmill.operators.partitioning import lookup_join
from moodmill.operators.records import COMMENT_KEY
from moodmill.operators.sketches import frequent_keys
from moodmill.sources.scratch import materialize

F1_TARGET = 0.6


def join_ground_truth(
    documents: DataFrame, bronze: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join stored documents to ground truth, returning ``columns``, ``label`` and the document count ``n_docs``.

    To avoid skew, documents with a hot key (a viral comment's id, or one reused by streams) are joined and
    pre-aggregated map-side. All others are shuffled once and have ``n_docs`` of 1. In both cases, a document
    must match a labelled comment on both id and full text.
    """
    labels = filter_labelled_comments(bronze).selectExpr(
        "id AS comment_id", "texto AS text_original", "label"
    )
    is_hot_key = F.col("comment_id").isin(frequent_keys(documents, "comment_id"))

    hot_labels = materialize(labels.filter(is_hot_key))
    hot_matches = lookup_join(
        documents.filter(is_hot_key), hot_labels, COMMENT_KEY, "storage_id"
    )
    hot_counts = hot_matches.groupBy(*columns, hot_labels["label"]).agg(
        F.count("*").alias("n_docs")
    )

    non_hot_docs = documents.filter(~is_hot_key).select(
        *COMMENT_KEY, *columns, F.lit(1).alias("n_docs")
    )
    return (
        non_hot_docs.join(labels, COMMENT_KEY)
        .drop(*COMMENT_KEY)
        .unionByName(hot_counts)
    )


def _ground_truth_by_version(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    columns = ["model_version", "prediction"]
    return join_ground_truth(documents.fillna("", columns), bronze, *columns)


def accuracy_by_version(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute accuracy and weighted F1 for each model version over its ``n_judged`` labelled documents."""
    metrics = accuracy_and_f1(
        _ground_truth_by_version(documents, bronze), ["model_version"], "n_docs"
    )
    return metrics.withColumnRenamed("test_rows", "n_judged")


def confusion_by_version(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the non-zero cells of each version's confusion matrix, with shares normalized by true label."""
    cells = _ground_truth_by_version(documents, bronze).groupBy(
        "model_version", "label", "prediction"
    )
    label_total = F.sum("n_docs").over(Window.partitionBy("model_version", "label"))
    return cells.agg(F.sum("n_docs").alias("n_docs")).withColumn(
        "label_share", F.col("n_docs") / label_total
    )


def auc_by_version(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute one-vs-rest ROC AUC per model version and ``label`` from the stored probabilities.

    Unlike accuracy, AUC depends neither on class balance nor on how overconfident a version is.
    """
    probabilities = [F.col("probabilities")[label].alias(label) for label in LABELS]
    labelled = join_ground_truth(
        documents.fillna("", "model_version"), bronze, "model_version", *probabilities
    )
    scores = (
        labelled.unpivot(
            ["model_version", "label", "n_docs"], list(LABELS), "scored_class", "score"
        )
        .filter("score BETWEEN 0 AND 1")
        .selectExpr(
            "model_version",
            "scored_class AS label",
            "score",
            "label = scored_class AS is_member",
            "n_docs",
        )
    )
    return roc_auc(scores, ["model_version", "label"], "n_docs")


def agreement_by_upgrade(documents: DataFrame) -> DataFrame:
    """Compute prediction agreement between successive versions that scored the same text. Requires no labels.

    Documents are deduplicated to the last stored prediction per text and version. Versions are sorted
    numerically, so v0.10.0 follows v0.9.0. ``n_reversed`` counts the changes between positive and negative.
    """
    dedup_key = ["text_original", "model_version"]
    classified = documents.filter(has_known_class()).dropna(subset=dedup_key)
    latest_predictions = classified.groupBy(*dedup_key).agg(
        F.max_by("prediction", "storage_id").alias("new_class")
    )
    version_parts = F.regexp_extract_all("model_version", F.lit("[0-9]+"), 0).try_cast(
        "array<long>"
    )
    version_window = Window.partitionBy("text_original").orderBy(
        version_parts, "model_version"
    )
    upgrades = latest_predictions.select(
        F.lag("model_version").over(version_window).alias("old_version"),
        F.col("model_version").alias("new_version"),
        F.lag("new_class").over(version_window).alias("old_class"),
        "new_class",
    )
    return (
        upgrades.dropna()
        .groupBy("old_version", "new_version")
        .agg(
            F.expr("count(*) AS n_texts"),
            F.expr("count_if(old_class != new_class) AS n_changed"),
            F.expr(
                "count_if(old_class != new_class AND 'neutral' NOT IN (old_class, new_class)) AS n_reversed"
            ),
            F.expr("count_if(old_class = new_class) / count(*) AS agreement"),
        )
    )


def model_cards(
    training_runs: DataFrame, documents: DataFrame, f1_target: float = F1_TARGET
) -> DataFrame:
    """Join each version's latest training metrics with its usage statistics; either side may be missing."""
    run = F.struct(parse_time("trained_at").alias("trained_at"), "f1_score", "accuracy")
    latest_runs = training_runs.groupBy("model_version").agg(F.max(run).alias("run"))
    usage = documents.groupBy("model_version").agg(
        F.expr("count(*) AS n_docs"),
        F.expr(
            "avg(confidence) FILTER (WHERE confidence BETWEEN 0 AND 1) AS mean_confidence"
        ),
        F.expr("max(ingested_at) AS last_at"),
    )
    versions = latest_runs.join(usage, "model_version", "full").filter(
        "model_version IS NOT NULL"
    )
    meets_target = (F.col("run.f1_score") >= f1_target).alias("meets_target")
    cards = versions.select(
        "model_version", "run.*", meets_target, "n_docs", "mean_confidence", "last_at"
    )
    return cards.fillna(0, "n_docs")
