"""Queries that fit, inspect and compare models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.times import parse_time, utc_day
from moodmill.jobs.training import (
    build_silver,
    retrain,
    train_and_evaluate,
    train_with_class_report,
)
from moodmill.operators.classifier import fit_model
from moodmill.operators.comments import split_fixed_holdout, with_random_split
from moodmill.operators.comparisons import (
    compare_by_novelty,
    compare_featurizers,
    compare_with_regression,
)
from moodmill.operators.experiments import backtest_by_week, cross_validate
from moodmill.operators.explanations import explain_texts
from moodmill.operators.features import TrainingCounts
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.operators.self_training import self_train
from moodmill.operators.vocabulary import (
    count_collisions,
    unseen_tokens_per_day,
    build_vocabulary,
)
from moodmill.plans import common
from moodmill.sources.inputs import create_small_dataframe
from moodmill.sources.models import release_model, save_model
from moodmill.sources.scratch import scratch_folder


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled comments, save the model, and evaluate it on the rest.

    Returns one row, read from the run's JSON metrics. ``f1_score`` is weighted by class support in the holdout set.
    """
    work_dir = scratch_folder(spark, "train")
    featurizer = common.featurizer(spark, data_dir)
    metrics = train_and_evaluate(
        spark,
        common.bronze_path(data_dir),
        work_dir / "models",
        work_dir / "metrics.json",
        featurizer,
    )
    row_count_exprs = [
        "train_rows + test_rows AS labelled_rows",
        "train_rows",
        "test_rows",
    ]
    return metrics.selectExpr("model_version", *row_count_exprs, "accuracy", "f1_score")


def retrain_and_release(
    spark: SparkSession, data_dir: str, first_trained_on: date = date(2026, 3, 1)
) -> DataFrame:
    """Release a model trained on early comments, then retrain on all comments and release it if it passes validation.

    Returns one row per version, read from its JSON metrics. ``is_current`` marks the version that scoring will load.
    """
    work_dir = scratch_folder(spark, "release")
    train, _ = split_fixed_holdout(common.read_labelled_comments(spark, data_dir))
    initial_train = train.filter(utc_day(parse_time("ingested_at")) < first_trained_on)
    save_model(
        spark,
        fit_model(initial_train, common.featurizer(spark, data_dir), "v1.0.0"),
        work_dir / "models",
    )
    release_model(spark, work_dir / "models", "v1.0.0")
    metrics = retrain(
        spark,
        common.bronze_path(data_dir),
        work_dir / "models",
        work_dir / "metrics",
        "v1.1.0",
    )
    return metrics.select(
        "model_version", "train_rows", "test_rows", "accuracy", "f1_score", "is_current"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF weight of every hash bucket over the labelled comments.

    Returns one row per bucket, including unused ones: a word unseen in training gets the highest weight.
    """
    featurizer = common.featurizer(spark, data_dir)
    featurized = featurizer.transform(
        common.read_labelled_comments(spark, data_dir), "texto"
    )
    counts = TrainingCounts.of(featurized, featurizer.n_buckets)
    columns = {
        "bucket": range(counts.n_buckets),
        "doc_freq": counts.doc_freq,
        "idf": counts.idf,
    }
    return create_small_dataframe(
        spark, columns, "bucket int, doc_freq long, idf double"
    )


def build_silver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and return its features, one row per comment and bucket.

    Unlabelled comments are included. ``tf`` is the number of the comment's tokens in the bucket, and ``tfidf``
    weights it by the IDF fitted on the labelled comments.
    """
    silver_path = scratch_folder(spark, "features") / "silver"
    silver = build_silver(
        spark,
        common.bronze_path(data_dir),
        silver_path,
        common.featurizer(spark, data_dir),
    )
    return silver.selectExpr("id", "inline(features)")


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the model, and export its parameters.

    Returns one row per class and bucket. A text's score for a class is ``log_prior`` plus the sum of
    ``idf * log_likelihood`` over its tokens, so any tool that can hash the tokens can apply the model.
    """
    model = common.fit_and_reload_model(
        spark, data_dir, scratch_folder(spark, "weights")
    )
    return model.parameters(spark).drop("n_terms")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled comment with its train/test split, plus predictions for the holdout set.

    Use the rows where ``prediction`` differs from ``label`` for error analysis. Training rows are not scored.
    """
    comments = with_random_split(common.read_labelled_comments(spark, data_dir))
    train = comments.filter("split = 'train'")
    test = comments.filter("split = 'test'")
    scored = fit_model(train, common.featurizer(spark, data_dir)).score(test, "texto")
    combined = scored.unionByName(train, allowMissingColumns=True)
    return combined.select("id", "label", "split", "prediction", "confidence")


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and per-class precision, recall and F1 on the fixed holdout set.

    Returns one row per true class. Every fifth id is held out, so reports are comparable across
    experiments.
    """
    models_path = scratch_folder(spark, "report") / "models"
    featurizer = common.featurizer(spark, data_dir)
    return train_with_class_report(
        spark, common.bronze_path(data_dir), models_path, featurizer
    )


def holdout_by_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics separately for texts seen and unseen in training.

    Common phrases leak across the train/test split and inflate the metrics. The row where ``is_novel`` is true
    estimates performance on unseen text.
    """
    return compare_by_novelty(
        common.read_labelled_comments(spark, data_dir),
        common.featurizer(spark, data_dir),
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each comment, the token that most favours the predicted class over the runner-up.

    ``evidence`` is the token's contribution to the log odds between them. Both are null for a comment with no tokens.
    """
    comments = ensure_min_partitions(common.bronze(spark, data_dir))
    return explain_texts(comments, common.fitted_model(spark, data_dir), "id", "texto")


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hash collisions in the training vocabulary at several hash widths.

    Returns one row per width in bits; the model uses 14. ``colliding_share`` is the fraction of token occurrences
    that fall in a shared bucket. A high value means the model needs more buckets.
    """
    return count_collisions(
        build_vocabulary(
            common.read_labelled_comments(spark, data_dir),
            common.featurizer(spark, data_dir),
        )
    )


def unseen_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live feed's daily out-of-vocabulary rate relative to the training data.

    A rising ``unseen_rate`` signals a need to retrain. Lines are deduplicated and grouped by UTC arrival date.
    """
    featurizer = common.featurizer(spark, data_dir)
    lines = (
        common.read_feed_lines(spark, data_dir)
        .select("line_id", "value", "received_at")
        .distinct()
    )
    return unseen_tokens_per_day(
        lines,
        build_vocabulary(common.read_labelled_comments(spark, data_dir), featurizer),
        featurizer,
    )


def compare_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Naive Bayes with logistic regression, using the same features and the fixed holdout set.

    Returns one row with the accuracy and weighted F1 of both, to show the gain from a more expensive classifier.
    """
    return compare_with_regression(
        common.read_labelled_comments(spark, data_dir),
        common.featurizer(spark, data_dir),
    )


def compare_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accent folding or keeping stop words affects the holdout metrics.

    Returns one row per ``variant``, each trained from scratch. The default preprocessing drops accented letters,
    and its stop word removal also drops negations.
    """
    return compare_featurizers(
        common.read_labelled_comments(spark, data_dir),
        common.featurizer(spark, data_dir),
    )


def cross_validate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the classifier's smoothing parameter with five-fold cross-validation.

    Returns one row per smoothing value and fold. ``is_best`` marks the value with the highest mean F1.
    """
    return cross_validate(
        common.read_labelled_comments(spark, data_dir),
        common.featurizer(spark, data_dir),
    )


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each week's comments with a model trained only on the preceding weeks.

    Returns one row per UTC week after the first, showing how weekly retraining would have performed. Comments
    without a parseable timestamp are excluded.
    """
    return backtest_by_week(
        common.read_labelled_comments(spark, data_dir),
        common.featurizer(spark, data_dir),
    )


def self_train_on_feed(
    spark: SparkSession, data_dir: str, version: str = "v1.1.0"
) -> DataFrame:
    """Self-train on high-confidence pseudo-labels from the feed, and save the final model as a new version.

    Returns one row per model and class, counting the lines assigned to that class and those with a confidence of
    at least 0.9. Model 0 is trained only on the manual labels; three refits follow.
    """
    lines = (
        common.read_feed_lines(spark, data_dir).select("line_id", "value").distinct()
    )
    comments = common.read_labelled_comments(spark, data_dir)
    featurizer = common.featurizer(spark, data_dir)
    model, report = self_train(comments, lines, featurizer, version)
    save_model(spark, model, scratch_folder(spark, "self-train") / "models")
    return report
