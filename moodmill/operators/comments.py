"""Validate, split and merge bronze comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.draws import DEFAULT_SEED, random_fraction
from moodmill.functions.labels import LABELS, hand_label
from moodmill.functions.text import clean_text
from moodmill.functions.times import parse_day, parse_time, utc_day

TRAIN_FRACTION = 0.8
N_FOLDS = 5


def filter_labelled_comments(
    bronze: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return comments usable for training: those with non-null text and a valid manual label, added as ``label``."""
    labelled = bronze.withColumn("label", hand_label("sentimiento", labels))
    return labelled.filter("texto IS NOT NULL AND label IS NOT NULL")


def filter_invalid_comments(
    bronze: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return the comments excluded by ``filter_labelled_comments``, unchanged."""
    return bronze.filter(F.isnull("texto") | hand_label("sentimiento", labels).isNull())


def with_validation_flags(bronze: DataFrame) -> DataFrame:
    """Add ``label``, the flags ``label_ok``, ``text_ok`` and ``accepted``, and the UTC ingestion date as ``fecha``."""
    derived_columns = {
        "label": hand_label("sentimiento"),
        "text_ok": F.coalesce(clean_text("texto") != "", F.lit(False)),
        "fecha": utc_day(parse_time("ingested_at")).cast("string"),
    }
    return bronze.withColumns(derived_columns).selectExpr(
        "*",
        "label IS NOT NULL AS label_ok",
        "label IS NOT NULL AND text_ok AS accepted",
    )


def index_labels(labelled: DataFrame) -> DataFrame:
    """Return each class with its index in a model fitted on these rows, its row count and its share of rows."""
    by_frequency = Window.orderBy(F.desc("n_rows"), "label")
    label_counts = labelled.groupBy("label").agg(F.count("*").alias("n_rows"))
    return label_counts.select(
        "label",
        (F.row_number().over(by_frequency) - 1).alias("label_idx"),
        "n_rows",
        F.expr("n_rows / sum(n_rows) OVER () AS share"),
    )


def with_random_split(
    comments: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    key: Column | str = "id",
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), assigned pseudo-randomly from each comment's key.

    Every class is sampled at the same rate. The holdout is the complement of a predicate, so selecting it
    requires no join, and comments with identical text remain separate rows.
    """
    if not 0 < train_fraction <= 1:
        raise ValueError(
            f"the training fraction must be above 0 and at most 1, got {train_fraction}"
        )
    is_train = random_fraction(key, "split", seed) < train_fraction
    return comments.withColumn("split", F.when(is_train, "train").otherwise("test"))


def fold_index(n_folds: int = N_FOLDS) -> Column:
    """Return a comment's cross-validation fold, determined only by its id."""
    return F.pmod("id", n_folds).cast("int")


def split_fixed_holdout(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a train/test split that is stable across experiments, with fold 0 as the test set."""
    is_test = fold_index() == 0
    return comments.filter(~is_test), comments.filter(is_test)


def with_rejection_reason(incoming: DataFrame) -> DataFrame:
    """Add ``problem``, the reason a dated comment cannot be merged, or null if it is valid."""
    reason = F.when(F.isnull("id"), "missing_id").when(
        parse_day("fecha").isNull(), "unreadable_day"
    )
    return incoming.withColumn("problem", reason)


def compute_upsert_changes(bronze: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the bronze rows to insert or update for a batch of valid dated comments, tagged with ``outcome``.

    Incoming rows are deduplicated by id, keeping the latest date, then the greatest text and label, so the result
    is independent of row order. Updates keep their ``ingested_at``; inserts use midnight on the comment's date.
    """
    latest_records = incoming.groupBy("id").agg(
        F.max(F.struct("fecha", "texto", "sentimiento")).alias("sent")
    )
    # Unlike a single outer join, these two joins let Spark broadcast a small batch and shuffle only the bronze ids.
    updated = (
        bronze.join(latest_records, "id")
        .filter("NOT (sent.texto <=> texto AND sent.sentimiento <=> sentimiento)")
        .withColumns({name: F.col("sent")[name] for name in ("texto", "sentimiento")})
        .withColumn("outcome", F.lit("updated"))
        .drop("sent")
    )
    inserted = latest_records.join(bronze, "id", "left_anti").selectExpr(
        "id",
        "sent.texto",
        "sent.sentimiento",
        "sent.fecha || 'T00:00:00' AS ingested_at",
        "'inserted' AS outcome",
    )
    return updated.unionByName(inserted, allowMissingColumns=True)
