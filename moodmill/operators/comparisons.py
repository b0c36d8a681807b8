"""Compare the classifier with its alternatives on the fixed holdout."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.functions.labels import LABELS
from moodmill.operators.classifier import SentimentModel, fit_model
from moodmill.operators.comments import split_fixed_holdout
from moodmill.operators.convergence import ITERATION_GUARD, report_iterations
from moodmill.operators.evaluation import accuracy_and_f1
from moodmill.operators.features import Featurizer, TrainingCounts, with_tfidf
from moodmill.sources.scratch import materialize


def compare_featurizers(labelled: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Compute holdout metrics for the given featurizer and for variants that fold accents or keep stop words."""
    variants = {
        "standard": featurizer,
        "fold_accents": replace(featurizer, folds_accents=True),
        "keep_stop_words": replace(featurizer, stop_words=()),
    }
    train, test = split_fixed_holdout(labelled)

    def fit_and_score(name: str) -> DataFrame:
        return (
            fit_model(train, variants[name])
            .score(test, "texto")
            .withColumn("variant", F.lit(name))
        )

    predictions = concurrently(
        labelled.sparkSession, *(partial(fit_and_score, name) for name in variants)
    )
    return accuracy_and_f1(reduce(DataFrame.union, predictions), ["variant"])


def compare_by_novelty(labelled: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Compute holdout metrics grouped by whether a test comment's token sequence also appears in training.

    A row-level split leaks common phrases into both sets, so the overall metrics partly measure memorization.
    The metrics for ``is_novel`` comments show how the model performs on unseen text.
    """
    featurized = featurizer.transform(labelled, "texto")
    tokens_hash = F.unhex(F.sha2(F.to_json("tokens"), 256)).alias("wording")
    train, test = split_fixed_holdout(
        materialize(featurized.select("id", "label", "tf", tokens_hash))
    )
    model = SentimentModel(featurizer, TrainingCounts.of(train, featurizer.n_buckets))
    # Pre-aggregate both sides by token hash so that common phrases do not skew the join.
    prediction_counts = (
        model.classify(test).groupBy("wording", "label", "prediction").count()
    )
    train_hashes = (
        train.select("wording").distinct().withColumn("is_novel", F.lit(False))
    )
    flagged_counts = prediction_counts.join(train_hashes, "wording", "left").fillna(
        True, "is_novel"
    )
    return accuracy_and_f1(flagged_counts, ["is_novel"], "count")


def compare_with_regression(
    labelled: DataFrame, featurizer: Featurizer, penalty: float = 30.0
) -> DataFrame:
    """Return one row with the holdout metrics of naive Bayes (``nb_``) and logistic regression (``lr_``).

    Both are fitted on the same rows and TF-IDF features. The L2 ``penalty`` is relative to the summed loss,
    not the mean, so regularization weakens as the training set grows.
    """
    features = materialize(
        featurizer.transform(labelled, "texto").select("id", "label", "tf")
    )
    train, test = split_fixed_holdout(features)
    nb_model = SentimentModel(
        featurizer, TrainingCounts.of(train, featurizer.n_buckets)
    )
    idf = nb_model.counts.idf
    train_rows = nb_model.counts.total_rows
    labels = F.lit(list(nb_model.labels))
    # Declare all classes even if one has no rows: a binary model retains a reference to its session, so it
    # cannot always be serialized to executors.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(LABELS)}}
    label_idx = (F.array_position(labels, F.col("label")) - 1.0).alias(
        "label_idx", metadata=label_metadata
    )
    lr_model = LogisticRegression(
        family="multinomial",
        labelCol="label_idx",
        regParam=penalty / train_rows,
        standardization=False,
        maxIter=ITERATION_GUARD,
        tol=1e-4,
    ).fit(with_tfidf(train, idf).select("features", label_idx))
    report_iterations("Logistic regression", lr_model.summary.totalIterations)

    nb_predictions = nb_model.classify(test).selectExpr(
        "'nb' AS model", "label", "prediction"
    )
    lr_predictions = lr_model.transform(with_tfidf(test, idf)).select(
        F.lit("lr"), "label", F.get(labels, F.col("prediction").cast("int"))
    )
    pivoted_metrics = [
        F.max(F.when(F.col("model") == model, F.col(metric))).alias(f"{model}_{suffix}")
        for model in ("nb", "lr")
        for metric, suffix in (("accuracy", "accuracy"), ("f1_score", "f1"))
    ]
    row_counts = [
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.zeroifnull(F.max("test_rows")).alias("test_rows"),
    ]
    return accuracy_and_f1(nb_predictions.union(lr_predictions), ["model"]).select(
        *row_counts, *pivoted_metrics
    )
