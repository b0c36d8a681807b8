"""Hashed TF-IDF feature extraction and term counts for model training."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import (
    clean_ad_hoc_text,
    clean_text,
    fold_accents,
    split_tokens,
    remove_stop_words,
)

N_BUCKETS = 2**14
# Every task gets a copy of the model, which takes 8 MB per class at this bucket count.
MAX_BUCKETS = 2**20

# Sentinel bucket emitted once per row, so terms and rows can be counted in a single pass.
ROW_BUCKET = -1


def hash_tokens(
    df: DataFrame, n_buckets: int, input_col: str = "tokens", output_col: str = "tf"
) -> DataFrame:
    """Add a sparse vector of token counts per bucket (MurmurHash3, seed 42; not SQL's ``hash``)."""
    return HashingTF(
        inputCol=input_col, outputCol=output_col, numFeatures=n_buckets
    ).transform(df)


def with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add the hash ``bucket`` of each row's ``token``."""
    hashed = hash_tokens(
        df.withColumn("_alone", F.array("token")), n_buckets, "_alone", "_hashed"
    )
    return hashed.withColumn("bucket", F.unwrap_udt("_hashed")["indices"][0]).drop(
        "_alone", "_hashed"
    )


def idf_weighting(idf: np.ndarray) -> ElementwiseProduct:
    """Build the IDF scaling transformer used by ``with_tfidf``."""
    return ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="features"
    )


def with_tfidf(df: DataFrame, idf: np.ndarray) -> DataFrame:
    """Add ``features``, the ``tf`` vector scaled by each bucket's inverse document frequency."""
    return idf_weighting(idf).transform(df)


@dataclass(frozen=True)
class Featurizer:
    """Text featurization settings, which must match between training and inference."""

    stop_words: tuple[str, ...] = ()
    n_buckets: int = N_BUCKETS
    folds_accents: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"a model has 1 to {MAX_BUCKETS} buckets, got {self.n_buckets}"
            )

    def tokenize(
        self, df: DataFrame, text_col: Column | str, *, ad_hoc: bool = False
    ) -> DataFrame:
        """Add ``text_clean``, ``all_tokens`` and ``tokens`` (with stop words removed).

        ``ad_hoc`` applies the cleaning rules for requests, which treat every whitespace character as a delimiter.
        """
        if self.folds_accents:
            text_col = fold_accents(text_col)
        cleaned = (
            F.regexp_replace(clean_ad_hoc_text(text_col), r"[\t-\r]", " ")
            if ad_hoc
            else clean_text(text_col)
        )
        return (
            df.withColumn("text_clean", cleaned)
            .withColumn("all_tokens", split_tokens(F.col("text_clean")))
            .withColumn("tokens", remove_stop_words("all_tokens", self.stop_words))
        )

    def transform(
        self, df: DataFrame, text_col: Column | str, *, ad_hoc: bool = False
    ) -> DataFrame:
        """Tokenize ``text_col``, which must not contain nulls, and add the term frequency vector ``tf``."""
        return hash_tokens(
            self.tokenize(df, text_col, ad_hoc=ad_hoc).drop("all_tokens"),
            self.n_buckets,
        )


def explode_terms(featurized: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``tf`` vector into one (``bucket``, ``tf``) row per non-zero bucket, plus one for ``ROW_BUCKET``."""
    return (
        featurized.select(*keep_cols, F.unwrap_udt("tf").alias("_tf"))
        .selectExpr(
            *keep_cols,
            f"inline(arrays_zip(array_append(_tf.indices, {ROW_BUCKET}), array_append(_tf.values, 1D)))"
            " AS (bucket, tf)",
        )
        .selectExpr(*keep_cols, "bucket", "CAST(tf AS long) AS tf")
    )


def count_terms(
    featurized: DataFrame, group_cols: Sequence[str], weight_col: str = "1"
) -> DataFrame:
    """Compute the term count (``n_terms``) and document frequency (``n_rows``) per group and bucket.

    ``weight_col`` holds the number of identical rows that each row represents. Regardless of input size,
    the result and each task's shuffle output are bounded by the number of groups times the number of buckets.
    """
    terms = explode_terms(
        featurized.withColumn("_copies", F.expr(weight_col)), *group_cols, "_copies"
    )
    return terms.groupBy(*group_cols, "bucket").agg(
        F.expr("sum(tf * _copies) AS n_terms"), F.expr("sum(_copies) AS n_rows")
    )


@dataclass(frozen=True, eq=False)
class TrainingCounts:
    """Sufficient statistics for fitting TF-IDF and naive Bayes.

    ``n_rows`` counts rows per label, ``term_counts`` counts tokens per label and bucket, and ``doc_freq`` is the
    document frequency per bucket. Counts are additive across disjoint datasets, so a model can be trained
    incrementally without rereading earlier data.
    """

    labels: tuple[str, ...]
    n_rows: np.ndarray
    term_counts: np.ndarray
    doc_freq: np.ndarray

    @classmethod
    def from_cells(cls, counts_pdf: pd.DataFrame, n_buckets: int) -> "TrainingCounts":
        """Aggregate collected ``count_terms`` output by ``label`` and bucket.

        Labels are sorted by descending frequency, then alphabetically. This order breaks ties between scores.
        """
        label_index, labels = pd.factorize(counts_pdf["label"], sort=True)
        term_counts, row_counts = np.zeros(
            (2, len(labels), n_buckets + 1), dtype=np.int64
        )
        np.add.at(
            term_counts,
            (label_index, counts_pdf["bucket"].to_numpy()),
            counts_pdf["n_terms"].to_numpy(),
        )
        np.add.at(
            row_counts,
            (label_index, counts_pdf["bucket"].to_numpy()),
            counts_pdf["n_rows"].to_numpy(),
        )
        n_rows = row_counts[:, ROW_BUCKET]
        doc_freq = row_counts[:, :n_buckets].sum(axis=0)
        order = np.argsort(-n_rows, kind="stable")
        return cls(
            tuple(labels[order]),
            n_rows[order],
            term_counts[order, :n_buckets],
            doc_freq,
        )

    @classmethod
    def of(cls, featurized: DataFrame, n_buckets: int) -> "TrainingCounts":
        """Compute training counts in one pass over rows with ``tf`` and a validated ``label``."""
        return cls.from_cells(
            count_terms(featurized, ["label"]).toArrow().to_pandas(), n_buckets
        )

    @property
    def n_buckets(self) -> int:
        return self.term_counts.shape[1]

    @property
    def total_rows(self) -> int:
        return int(self.n_rows.sum())

    @property
    def idf(self) -> np.ndarray:
        """Smoothed inverse document frequency, which is highest for buckets unseen in training."""
        return np.log((self.total_rows + 1) / (self.doc_freq + 1))
