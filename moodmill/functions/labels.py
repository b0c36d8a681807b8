"""Sentiment class labels and related column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names as they appear in ground-truth labels and stored predictions.
LABELS = ("positivo", "negativo", "neutral")


def hand_label(text: Column | str, labels: Sequence[str] = LABELS) -> Column:
    """Return the lowercased ground-truth label, or null if it is not in ``labels``. Whitespace is not trimmed."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin(*labels), lowercased)


def has_known_class() -> Column:
    """Check whether ``prediction`` exactly matches one of the class labels."""
    return F.col("prediction").isin(*LABELS)


def count_per_class() -> list[Column]:
    """Return one ``n_<class>`` aggregate per class, counting the rows with that ``prediction``."""
    return [
        F.count_if(F.col("prediction") == label).alias(f"n_{label}") for label in LABELS
    ]


def sum_class_counts() -> Column:
    """Sum the columns produced by ``count_per_class``."""
    return sum(F.col(f"n_{label}") for label in LABELS)


def class_probabilities() -> list[Column]:
    """Expand the ``probabilities`` map into one ``p_<class>`` column per class, with null for missing keys."""
    return [F.col("probabilities")[label].alias(f"p_{label}") for label in LABELS]
