"""Tables updated incrementally from a stream of stored predictions, so dashboards need not scan the store.

Each class has ``start``, which keeps its tables up to date, and ``read``, which any job may call at any time.
With a new checkpoint, a table is rebuilt from the beginning of the stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.labels import has_known_class
from moodmill.functions.times import utc_day
from moodmill.operators.partitioning import top_n_per_group
from moodmill.operators.records import with_defaults
from moodmill.operators.stats import N_LATEST, daily_class_counts, stats_sections
from moodmill.operators.words import CLOUD_SIZE, content_words, count_uses, most_used
from moodmill.sources.table import Batch, RefreshedTable, Table
from moodmill.streaming.runner import StreamRun


class RunningStats:
    """The class distribution and daily trend. State holds one count per day and class, so no late data is dropped."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RefreshedTable(
            spark, path, "section string, item string, n_docs long"
        )

    def start(self, documents_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.start(daily_class_counts(documents_df), self._take_in, "complete")

    def read(self) -> DataFrame:
        return self._table.read()

    def clear(self) -> None:
        self._table.clear()

    def _take_in(self, counts_df: DataFrame, batch: Batch) -> None:
        self._table.replace(stats_sections(counts_df))


class ClosedDays:
    """Final daily class counts, published once when the watermark passes the end of each day.

    The day's state is then evicted and any late documents for it are dropped. Published days are
    immutable, even if the stream is reprocessed from the beginning.
    """

    def __init__(
        self, spark: SparkSession, path: str, watermark_delay: str = "10 minutes"
    ) -> None:
        self._table = Table(spark, path, "day date, prediction string, n_docs long")
        self._allowance = watermark_delay

    def start(self, documents_df: DataFrame, run: StreamRun) -> StreamingQuery:
        counts_df = (
            documents_df.filter(has_known_class() & F.isnotnull("ingested_at"))
            .withWatermark("ingested_at", self._allowance)
            .groupBy(F.window("ingested_at", "1 day"), "prediction")
            .agg(F.count("*").alias("n_docs"))
            .withColumn("day", utc_day("window.start"))
        )
        return run.start(counts_df, self._take_in)

    def read(self) -> DataFrame:
        return self._table.read()

    def clear(self) -> None:
        """Do nothing, since published days are immutable."""

    def _take_in(self, counts_df: DataFrame, batch: Batch) -> None:
        published_days_df = self.read().select("day").distinct()
        self._table.append(
            counts_df.join(published_days_df, "day", "left_anti").hint("rebalance"),
            batch=batch,
        )


class LiveWordCloud:
    """The most frequent content words per class, and the running count of every word.

    Counts only increase, so the next top words are a subset of the previous ones plus those the micro-batch updated.
    The cost of a trigger therefore scales with the words in the batch rather than the vocabulary size. Updated totals
    are appended to a log, which is periodically compacted to remove stale totals.
    """

    BATCHES_PER_COMPACTION = 100

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: Sequence[str] = (),
        size: int = CLOUD_SIZE,
    ) -> None:
        word_count_ddl = "word string, n_uses long"
        self._totals = RefreshedTable(
            spark, f"{path}/totals", f"prediction string, {word_count_ddl}"
        )
        self._cloud = RefreshedTable(
            spark,
            f"{path}/cloud",
            f"prediction string, word_rank int, {word_count_ddl}",
        )
        self._stop_words = stop_words
        self._size = size

    def start(self, documents_df: DataFrame, run: StreamRun) -> StreamingQuery:
        totals_df = count_uses(content_words(documents_df, self._stop_words), "word")
        return run.start(totals_df, self._take_in, "update", large_state=True)

    def read(self) -> DataFrame:
        return self._cloud.read()

    def read_counts(self) -> DataFrame:
        """Return the running count of every content word, including those not in the word cloud."""
        return self._newest(self._totals.read())

    def clear(self) -> None:
        self._totals.clear()
        self._cloud.clear()

    def _take_in(self, updates_df: DataFrame, batch: Batch) -> None:
        updates_df.persist()
        try:
            if batch.number:
                self._totals.append(updates_df, batch=batch)
                candidates_df = self._newest(
                    updates_df.unionByName(
                        self._cloud.read_for_rewrite().drop("word_rank")
                    )
                )
            else:
                self._totals.replace(updates_df)
                candidates_df = updates_df
            self._cloud.replace(most_used(candidates_df, self._size))
        finally:
            updates_df.unpersist()
        if (batch.number + 1) % self.BATCHES_PER_COMPACTION == 0:
            self._totals.replace(self._newest(self._totals.read_for_rewrite()))

    @staticmethod
    def _newest(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("prediction", "word").agg(
            F.max("n_uses").alias("n_uses")
        )


class LatestPredictions:
    """The most recently stored documents, overall ('all') and per class. The output table serves as the state."""

    def __init__(self, spark: SparkSession, path: str, size: int = N_LATEST) -> None:
        display_ddl = "text_original string, prediction string, confidence double, ingested_at timestamp"
        self._table = RefreshedTable(
            spark, path, f"list_name string, pos int, storage_id string, {display_ddl}"
        )
        self._size = size

    def start(self, documents_df: DataFrame, run: StreamRun) -> StreamingQuery:
        display_df = documents_df.select(
            "storage_id", "text_original", "prediction", "confidence", "ingested_at"
        )
        list_names = F.array(
            F.lit("all"), F.when(has_known_class(), F.col("prediction"))
        )
        entries_df = (
            with_defaults(display_df)
            .withColumn("list_name", F.explode(list_names))
            .dropna(subset="list_name")
        )
        return run.start(entries_df, self._take_in)

    def read(self) -> DataFrame:
        return self._table.read()

    def clear(self) -> None:
        self._table.clear()

    def _latest(self, entries_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            entries_df, ["list_name"], [F.desc("storage_id")], self._size, "pos"
        )

    def _take_in(self, entries_df: DataFrame, batch: Batch) -> None:
        latest_df = self._latest(entries_df)
        if batch.number:
            # Deduplicate so that batch retries are idempotent.
            latest_df = self._latest(
                latest_df.unionByName(self._table.read_for_rewrite())
                .drop("pos")
                .distinct()
            )
        self._table.replace(latest_df)
