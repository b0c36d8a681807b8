"""Cursor-based pagination of stored predictions, most recently stored first."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.draws import DEFAULT_SEED, random_fraction
from moodmill.functions.labels import has_known_class
from moodmill.functions.storage_ids import STORAGE_ID_PATTERN
from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.operators.numbering import with_position
from moodmill.operators.partitioning import top_n_per_group
from moodmill.operators.records import with_defaults
from moodmill.schemas import RECORD_FIELDS

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000


@dataclass(frozen=True)
class PageRequest:
    """Request for one page. An empty sentiment or cursor is ignored, and the limit is capped at ``MAX_PAGE_SIZE``."""

    sentiment: str | None = None
    days: DayRange = ALL_DAYS
    limit: int = DEFAULT_PAGE_SIZE
    cursor: str | None = None

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError(f"the limit must be at least 1, got {self.limit}")
        if self.cursor and not re.fullmatch(STORAGE_ID_PATTERN, self.cursor):
            raise ValueError(f"the cursor {self.cursor!r} is not 24 hex digits")

    def _latest(self, documents: DataFrame, n: int) -> DataFrame:
        matches = self.days.select(documents)
        if self.sentiment:
            matches = matches.filter(F.col("prediction") == self.sentiment)
        if self.cursor:
            matches = matches.filter(F.col("storage_id") < self.cursor.lower())
        # Find the lower id bound first, so text columns are read only from row groups that can satisfy it.
        last_id = (
            matches.orderBy(F.desc("storage_id"))
            .limit(n)
            .agg(F.min("storage_id"))
            .scalar()
        )
        return (
            matches.filter(F.col("storage_id") >= last_id)
            .orderBy(F.desc("storage_id"))
            .limit(n)
        )

    def pages(self, documents: DataFrame, n_pages: int) -> DataFrame:
        """Fetch up to ``n_pages`` consecutive pages from the cursor in a single query, numbered by ``page_no``."""
        size = min(self.limit, MAX_PAGE_SIZE)
        row_index = F.row_number().over(Window.orderBy(F.desc("storage_id"))) - 1
        paged = (
            self._latest(documents, n_pages * size)
            .withColumn("place", row_index)
            .selectExpr(
                f"CAST(place DIV {size} + 1 AS int) AS page_no",
                f"place % {size} + 1 AS pos",
                "storage_id",
                *RECORD_FIELDS,
            )
        )
        return with_defaults(paged).withColumn(
            "next_cursor", F.min("storage_id").over(Window.partitionBy("page_no"))
        )

    def page(self, documents: DataFrame) -> DataFrame:
        """Return the page's documents in order, with defaults applied, a 1-based ``pos`` and ``next_cursor``."""
        return self.pages(documents, 1).drop("page_no").sortWithinPartitions("pos")


def build_page_index(
    documents: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Compute the cursors for every page of the unfiltered listing, so pages can be fetched in parallel."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"a page holds 1 to {MAX_PAGE_SIZE} documents, got {page_size}"
        )
    ids, _ = with_position(documents.select("storage_id"), [F.desc("storage_id")])
    paged = ids.withColumn("page_no", F.expr(f"position DIV {page_size} + 1"))
    pages = paged.groupBy("page_no").agg(
        F.count("*").cast("int").alias("n_docs"),
        F.max("storage_id").alias("first_id"),
        F.min("storage_id").alias("next_cursor"),
    )
    is_page_end = (F.col("position") + 1) % page_size == 0
    cursors = paged.filter(is_page_end).selectExpr(
        "page_no + 1 AS page_no", "storage_id AS page_cursor"
    )
    return pages.join(cursors, "page_no", "left").select(
        "page_no", "page_cursor", "n_docs", "first_id", "next_cursor"
    )


def sample_per_class(
    documents: DataFrame, sample_size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of documents with text, stratified by class and weighted by inverse sampling rate.

    Each document gets a uniform random key, and the lowest keys in each class are selected. A log2 histogram of
    the keys gives a cutoff that retains enough candidates, so only about twice the sample size is ranked.
    """
    keyed_docs = (
        documents.filter(has_known_class() & F.isnotnull("text_original"))
        .withColumn("ticket", random_fraction("storage_id", "review", seed))
        .selectExpr(
            "prediction",
            "storage_id",
            "text_original",
            "ticket",
            "floor(log2(ticket + 1e-18)) AS power",
        )
    )
    class_window = Window.partitionBy("prediction")
    is_needed = (
        F.sum("count").over(class_window.orderBy("power")) - F.col("count")
        < sample_size
    )
    # At most one row per class, so this is safe to broadcast.
    cutoffs = (
        keyed_docs.groupBy("prediction", "power")
        .count()
        .withColumn("is_needed", is_needed)
        .groupBy("prediction")
        .agg(
            F.expr("max(power) FILTER (WHERE is_needed) AS cut_off"),
            F.expr("sum(count) AS n_class"),
        )
    )
    candidates = keyed_docs.join(F.broadcast(cutoffs), "prediction").filter(
        "power <= cut_off"
    )
    return top_n_per_group(
        candidates, ["prediction"], ["ticket", "storage_id"], sample_size, "draw"
    ).select(
        "prediction",
        F.row_number().over(class_window.orderBy("storage_id")).alias("pos"),
        "storage_id",
        "text_original",
        "n_class",
        (F.col("n_class") / F.least("n_class", F.lit(sample_size))).alias("weight"),
    )
