"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted linear model of Wang and Manning (2012). Each feature indicates whether a hashed n-gram occurs
in the lowercased text. Counting and fitting are distributed and use every labelled row. Only the most discriminative
n-grams are selected as features; all others have zero weight, so long texts do not accumulate noise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm.batches import slice_text_batches
from moodmill.llm.staging import stage
from moodmill.operators.partitioning import lookup_join

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22
THRESHOLD = 0.5
# Fitting normally stops at the convergence tolerance; this limit only guards against non-convergence.
MAX_ITERATIONS = 1000

# An odd multiplier near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLES_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Yield the text's hash buckets for each n-gram length. Whitespace and text boundaries are treated as spaces."""
    code_points = np.maximum(
        np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32),
        ord(" "),
    )
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            yield hashes >> (32 - BUCKET_BITS)


class _FeatureExtractor:
    """Maps a text to the feature indices of the selected buckets it contains."""

    def __init__(self, buckets: np.ndarray) -> None:
        self._numbers = np.zeros(2**BUCKET_BITS, np.min_scalar_type(len(buckets)))
        self._numbers[buckets] = np.arange(1, len(buckets) + 1)

    def __call__(self, text: str | None) -> np.ndarray:
        feature_ids = np.concatenate(
            [self._numbers.take(buckets) for buckets in ngram_buckets(text)]
        )
        return np.unique(feature_ids[feature_ids > 0]).astype(np.int32) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log-odds are the intercept plus the weights of the buckets present in a text."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text scores like text with no selected n-grams."""

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _FeatureExtractor(self.buckets)
            for texts in batches:
                log_odds = (
                    np.array(
                        [self.weights[extractor(text.as_py())].sum() for text in texts]
                    )
                    + self.intercept
                )
                yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return probability(text)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (text, toxic) for documents labelled 0 or 1. Conflicting labels resolve to toxic."""
    doc_labels = stage(
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return lookup_join(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"], "text"
    ).select("text", "toxic")


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency per class; bucket -1 holds the class totals."""
    counts = np.zeros((2, 2**BUCKET_BITS + 1), np.int32)
    for batch in slice_text_batches(batches):
        for text, toxic in zip(batch["text"].tolist(), batch["toxic"].tolist()):
            # NumPy advanced indexing increments a repeated index only once.
            counts[toxic][np.concatenate([[-1], *ngram_buckets(text)])] += 1
    nonzero_idx = np.flatnonzero(counts.any(axis=0))
    buckets = np.where(nonzero_idx < 2**BUCKET_BITS, nonzero_idx, -1)
    table = pa.table(
        {
            "bucket": buckets,
            "clean": counts[0, nonzero_idx],
            "toxic": counts[1, nonzero_idx],
        }
    )
    yield from table.to_batches(max_chunksize=2**16)


def _select_chi_squared_buckets(
    counts: DataFrame, n_clean: int, n_toxic: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by chi-squared against the label, and their smoothed log-count ratios."""
    clean = F.col("clean").cast("double")
    toxic = F.col("toxic").cast("double")
    denominator = (clean + toxic) * (n_clean + n_toxic - clean - toxic)
    chi_squared = F.try_divide(F.pow(toxic * n_clean - clean * n_toxic, 2), denominator)
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    ranked = counts.where((F.col("bucket") >= 0) & (chi_squared > 0)).orderBy(
        chi_squared.desc(), "bucket"
    )
    selected = (
        ranked.limit(n_features)
        .select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _vectorize_examples(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(buckets)
        for batch in slice_text_batches(batches):
            sparse_vectors = [
                {
                    "type": 0,
                    "size": len(buckets),
                    "indices": indices,
                    "values": ratios[indices],
                }
                for indices in map(extractor, batch["text"].tolist())
            ]
            yield pa.record_batch(
                [batch["toxic"].cast(pa.float64()), sparse_vectors],
                schema=to_arrow_schema(_EXAMPLES_SCHEMA),
            )

    return examples.mapInArrow(vectorize_batches, _EXAMPLES_SCHEMA)


def fit_toxicity(
    examples: DataFrame, n_features: int = 2048, penalty: float = 10.0
) -> ToxicityModel:
    """Fit a model on all (text, toxic) rows; ``penalty`` is the L2 strength relative to the summed loss.

    Rows whose label is neither 0 nor 1 are dropped, and duplicates are kept. If a class has no examples, or no n-gram
    separates the classes, every text scores the smoothed fraction of toxic examples (1/4 for an empty training set).
    """
    examples = examples.where(F.col("toxic").isin(0, 1)).select(
        "text", F.col("toxic").cast("int")
    )
    partial_counts = examples.mapInArrow(
        _count_buckets, "bucket long, clean int, toxic int"
    )
    counts = stage(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    n_clean, n_toxic = next(
        iter(counts.where("bucket = -1").select("clean", "toxic").collect()), (0, 0)
    )
    buckets, ratios = _select_chi_squared_buckets(counts, n_clean, n_toxic, n_features)
    if not len(buckets):
        return ToxicityModel(
            buckets, ratios, float(np.log((n_toxic + 0.5) / (n_clean + 1.5)))
        )

    estimator = LogisticRegression(
        regParam=penalty / (n_clean + n_toxic),
        standardization=False,
        tol=1e-4,
        maxIter=MAX_ITERATIONS,
    )
    lr_model = estimator.fit(stage(_vectorize_examples(examples, buckets, ratios)))
    if lr_model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the toxicity model did not converge in {MAX_ITERATIONS} iterations"
        )
    return ToxicityModel(
        buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the full-text ``score`` and ``predicted`` (1 if the score is at least 0.5) for each row.

    Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving all columns."""
    return docs.where(model.score(F.col("text")) < THRESHOLD)
