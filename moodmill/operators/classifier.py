"""Multinomial naive Bayes on hashed TF-IDF features.

The model is equivalent to MLlib's ``HashingTF``, ``IDF`` and ``NaiveBayes``, but fits in a single pass:
a bucket's IDF is constant across rows, so it can be applied to the per-class totals after aggregation.
Scoring runs in the JVM without a shuffle, and is the same for tables, streams and ad hoc requests.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.features import Featurizer, TrainingCounts, with_tfidf
from moodmill.sources.inputs import create_small_dataframe

DEFAULT_VERSION = "v1.0.0"


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A fitted classifier. Its size is classes times buckets, regardless of the training set size."""

    featurizer: Featurizer
    counts: TrainingCounts
    version: str = DEFAULT_VERSION
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if not self.counts.labels:
            raise ValueError("there are no labelled comments to train on")
        if self.smoothing <= 0:
            raise ValueError(f"smoothing must be positive, got {self.smoothing}")

    @property
    def labels(self) -> tuple[str, ...]:
        """The classes seen in training, in descending order of frequency."""
        return self.counts.labels

    @property
    def log_prior(self) -> np.ndarray:
        """The log of each class's smoothed fraction of the training rows."""
        smoothed = self.counts.n_rows + self.smoothing
        return np.log(smoothed / smoothed.sum())

    @property
    def log_likelihood(self) -> np.ndarray:
        """The log of each bucket's smoothed fraction of the total TF-IDF, per class."""
        smoothed = self.counts.term_counts * self.counts.idf + self.smoothing
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    @cached_property
    def naive_bayes(self) -> NaiveBayesModel:
        """The equivalent MLlib model, fitted on one mean feature vector per class, weighted by class size."""
        counts = self.counts
        columns = {
            "label": np.arange(len(self.labels)),
            "n_rows": counts.n_rows,
            "mean": list(
                counts.term_counts * counts.idf / counts.n_rows[:, np.newaxis]
            ),
        }
        class_means = create_small_dataframe(
            SparkSession.active(),
            columns,
            "label long, n_rows long, mean array<double>",
        )
        estimator = NaiveBayes(
            smoothing=self.smoothing,
            weightCol="n_rows",
            rawPredictionCol="log_scores",
            probabilityCol="",
            predictionCol="",
        )
        return estimator.fit(
            class_means.withColumn("features", array_to_vector("mean")).coalesce(1)
        )

    def with_log_scores(self, featurized: DataFrame) -> DataFrame:
        """Add ``log_scores``, an array of log joint probabilities in label order, to rows with ``tf``."""
        scored = self.naive_bayes.transform(with_tfidf(featurized, self.counts.idf))
        return scored.withColumn(
            "log_scores", F.unwrap_udt("log_scores")["values"]
        ).drop("features")

    def classify(self, featurized: DataFrame) -> DataFrame:
        """Add ``prediction``, ``confidence``, ``probabilities`` and ``model_version`` to rows with ``tf``."""
        labels = F.lit(list(self.labels))
        scores = F.col("log_scores")
        max_score = F.array_max(scores)
        # Numerically stable softmax: subtracting the max score prevents overflow for any text length.
        exp_scores = [
            F.exp(scores[index] - max_score) for index in range(len(self.labels))
        ]
        normalizer = sum(exp_scores)
        outputs = {
            "prediction": F.element_at(
                labels, F.array_position(scores, max_score).cast("int")
            ),
            "confidence": 1 / normalizer,
            "probabilities": F.map_from_arrays(
                labels, F.array(*(exp_score / normalizer for exp_score in exp_scores))
            ),
            "model_version": F.lit(self.version),
        }
        return self.with_log_scores(featurized).withColumns(outputs).drop("log_scores")

    def score(
        self, df: DataFrame, text: Column | str, *, ad_hoc: bool = False
    ) -> DataFrame:
        """Classify a non-null text column, adding ``text_clean`` and the output columns of ``classify``."""
        return self.classify(self.featurizer.transform(df, text, ad_hoc=ad_hoc)).drop(
            "tokens", "tf"
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row per class and bucket with the parameters for external scoring and their term counts."""
        label_idx, bucket = np.indices(self.counts.term_counts.shape).reshape(2, -1)
        columns = {
            "label": np.array(self.labels)[label_idx],
            "bucket": bucket,
            "label_idx": label_idx,
            "idf": self.counts.idf[bucket],
            "log_prior": self.log_prior[label_idx],
            "log_likelihood": self.log_likelihood.ravel(),
            "n_terms": self.counts.term_counts.ravel(),
        }
        parameters_ddl = (
            "idf double, log_prior double, log_likelihood double, n_terms long"
        )
        return create_small_dataframe(
            spark, columns, f"label string, bucket int, label_idx int, {parameters_ddl}"
        )


def fit_model(
    labelled: DataFrame,
    featurizer: Featurizer,
    version: str = DEFAULT_VERSION,
    smoothing: float = 1.0,
) -> SentimentModel:
    """Fit the term weights and classifier on the output of ``comments.filter_labelled_comments``."""
    counts = TrainingCounts.of(
        featurizer.transform(labelled, "texto"), featurizer.n_buckets
    )
    return SentimentModel(featurizer, counts, version, smoothing)
