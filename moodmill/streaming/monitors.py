"""Streaming monitors for the live feed: ingestion health, negative sentiment spikes and viral comments.

Each class has ``start``, which keeps its table up to date, and ``read``, which any job may call at any time.

All monitors deduplicate lines. Without a ``horizon`` they keep every line id in state, which is exact for any
arrival order. A ``horizon`` sets a watermark: lines that first arrived before it are evicted and dropped. That
bounds the state, and is still exact for a feed ordered by arrival time, where only a duplicate can be that old.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.text import clean_text
from moodmill.functions.times import parse_time, utc_hour
from moodmill.operators.classifier import SentimentModel
from moodmill.operators.records import line_event_time
from moodmill.sources.scratch import materialized
from moodmill.sources.table import Batch, RefreshedTable
from moodmill.streaming.runner import StreamRun

TEN_MINUTES = timedelta(minutes=10)


def _micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _interval(duration: timedelta) -> str:
    return f"{_micros(duration)} microseconds"


def _gap_exceeds(
    earlier: Column | str, later: Column | str, threshold: timedelta
) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) > _micros(threshold)


def _with_optional_watermark(lines: DataFrame, horizon: timedelta | None) -> DataFrame:
    return (
        lines
        if horizon is None
        else lines.withWatermark("received_at", _interval(horizon))
    )


def _track_deliveries(df: DataFrame, *non_key_cols: str) -> DataFrame:
    """In update mode, emit each micro-batch's distinct rows with a running ``n_deliveries`` and an ``is_new`` flag.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a feed that keeps
    repeating one line causes no skew. In a stream, ``current_timestamp`` is the micro-batch timestamp, which is
    stable across retries. ``non_key_cols`` are determined by the other columns and excluded from the grouping key.
    """
    grouped = df.withColumn("batch_time", F.current_timestamp()).groupBy(
        *df.drop(*non_key_cols).columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    first_values = (F.first(name).alias(name) for name in non_key_cols)
    return grouped.agg(
        F.count("*").alias("n_deliveries"), is_new.alias("is_new"), *first_values
    )


class IntakeHealth:
    """Counts per arrival hour: deliveries, distinct lines, and lines that lack text, lack a timestamp or are late."""

    _LINE_COUNTS = {
        "n_lines": "is_line",
        "n_no_text": "lacks_text",
        "n_no_time": "lacks_time",
        "n_late": "is_late",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after: timedelta = TEN_MINUTES,
        horizon: timedelta | None = None,
    ) -> None:
        count_fields = (
            "n_rows long, n_lines long, n_no_text long, n_no_time long, n_late long"
        )
        self._table = RefreshedTable(
            spark, path, f"hour_start timestamp, {count_fields}"
        )
        self._late_after = late_after
        self._horizon = horizon

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        hour_start = utc_hour("received_at").alias("hour_start")
        flagged = lines.withColumn("written_at", parse_time("ingested_at")).select(
            "line_id",
            "received_at",
            hour_start,
            F.lit(True).alias("is_line"),
            (F.isnull("value") | (clean_text("value") == "")).alias("lacks_text"),
            F.isnull("written_at").alias("lacks_time"),
            _gap_exceeds("written_at", "received_at", self._late_after).alias(
                "is_late"
            ),
        )
        # Emit an extra hour-only row per line, so that row's delivery count is the total for the hour.
        events = _with_optional_watermark(flagged, self._horizon).unionByName(
            lines.select(hour_start), allowMissingColumns=True
        )
        return run.start(
            _track_deliveries(events), self._take_in, "update", large_state=True
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _take_in(self, events: DataFrame, batch: Batch) -> None:
        updates = events.selectExpr(
            "hour_start",
            "if(is_line, 0, n_deliveries) AS n_rows",
            *(
                f"if(is_new AND {flag_col}, 1L, 0L) AS {count_col}"
                for count_col, flag_col in self._LINE_COUNTS.items()
            ),
        )
        existing = self._table.read_for_rewrite()
        totals = [
            F.max("n_rows").alias("n_rows"),
            *(F.sum(name).alias(name) for name in self._LINE_COUNTS),
        ]
        self._table.replace(
            updates.unionByName(existing).groupBy("hour_start").agg(*totals),
            batch=batch,
        )


class NegativeAlerts:
    """Alerts for one-hour windows, sliding by 15 minutes, with at least ``min_lines`` lines and a negative majority.

    Counts for the other windows are stored in a separate partition, so a late line can raise, update or
    retract an alert.
    """

    _HOUR = ("window_start", "n_lines", "n_negativo")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_lines: int = 10,
        horizon: timedelta | None = None,
    ) -> None:
        schema = "window_start timestamp, n_lines long, n_negativo long, status string"
        self._table = RefreshedTable(spark, path, schema, partition_by="status")
        self._min_lines = min_lines
        self._horizon = horizon

    def start(
        self, lines: DataFrame, run: StreamRun, model: SentimentModel
    ) -> StreamingQuery:
        # Score before deduplicating, so only an id, two timestamps and a flag are shuffled per line.
        timestamped = lines.filter("value IS NOT NULL").withColumn(
            "ingested_at", line_event_time(lines)
        )
        predictions = model.score(timestamped, "value").selectExpr(
            "line_id",
            "received_at",
            "ingested_at",
            "prediction = 'negativo' AS is_negative",
        )
        deliveries = _track_deliveries(
            _with_optional_watermark(predictions, self._horizon)
        )
        return run.start(
            deliveries.filter("is_new"), self._take_in, "update", large_state=True
        )

    def read(self) -> DataFrame:
        return self._table.read(["alert"]).select(*self._HOUR)

    def _take_in(self, predictions: DataFrame, batch: Batch) -> None:
        increments = predictions.withColumn(
            "hour", F.window("ingested_at", "1 hour", "15 minutes")
        ).selectExpr(
            "hour.start AS window_start",
            "1L AS n_lines",
            "CAST(is_negative AS long) AS n_negativo",
        )
        existing = self._table.read_for_rewrite()
        is_alert = F.expr(f"n_lines >= {self._min_lines} AND 2 * n_negativo > n_lines")
        window_counts = (
            increments.union(existing.select(*self._HOUR))
            .groupBy("window_start")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("n_negativo").alias("n_negativo"),
            )
            .withColumn("status", F.when(is_alert, "alert").otherwise("quiet"))
        )
        self._table.replace(window_counts, batch=batch)


class ViralBursts:
    """Detects bursts: sessions of lines with the same cleaned text, each at most ``gap`` after the previous one.

    Lines may be out of order by at most one gap; ``await_and_count_late_rows`` reports those dropped as late.
    Spark's session windows would not emit a burst until it closes, so open bursts are stored in one table
    partition. Closed bursts move to a second partition, or are dropped if they have fewer than ``min_lines`` lines.
    """

    _BURST = ("text_clean", "first_at", "last_at", "n_lines")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = TEN_MINUTES,
        min_lines: int = 5,
    ) -> None:
        schema = "text_clean string, first_at timestamp, last_at timestamp, n_lines long, status string"
        self._table = RefreshedTable(spark, path, schema, partition_by="status")
        self._gap = gap
        self._is_viral = F.col("n_lines") >= min_lines

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        cleaned = lines.select(
            "line_id", "received_at", clean_text("value").alias("text_clean")
        )
        deliveries = _track_deliveries(
            _with_optional_watermark(cleaned, self._gap), "text_clean"
        )
        return run.start(
            deliveries.filter("is_new"), self._take_in, "update", large_state=True
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(self._is_viral).select(*self._BURST)

    def _take_in(self, lines: DataFrame, batch: Batch) -> None:
        # A text's lines in one gap-length tumbling window always share a burst, so pre-aggregate them to one row.
        partial_bursts = (
            lines.filter("text_clean NOT IN ('', ' ')")
            .groupBy("text_clean", F.window("received_at", _interval(self._gap)))
            .agg(F.min("received_at"), F.max("received_at"), F.count("*"))
            .drop("window")
            .toDF(*self._BURST)
        )
        bursts = self._merge(
            partial_bursts.union(
                self._table.read_for_rewrite(["open"]).select(*self._BURST)
            )
        )
        with materialized(bursts) as merged:
            # Wait two gaps: the next line may be one gap late and extend a burst that ended one gap before it.
            is_closed = _gap_exceeds(
                "last_at", merged.agg(F.max("last_at")).scalar(), 2 * self._gap
            )
            with_status = merged.withColumn(
                "status", F.when(is_closed, "over").otherwise("open")
            )
            open_or_viral = with_status.filter(
                (F.col("status") == "open") | self._is_viral
            )
            self._table.replace(open_or_viral, partitions=["open"], batch=batch)

    def _merge(self, partial_bursts: DataFrame) -> DataFrame:
        """Merge partial bursts of the same text that overlap or are at most one gap apart."""
        window = Window.partitionBy("text_clean").orderBy("first_at", "last_at")
        prev_max_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        burst_id = F.count_if("starts_burst").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            partial_bursts.withColumn(
                "starts_burst", _gap_exceeds(prev_max_end, "first_at", self._gap)
            )
            .withColumn("burst", burst_id)
            .groupBy("text_clean", "burst")
            .agg(F.min("first_at"), F.max("last_at"), F.sum("n_lines"))
            .drop("burst")
            .toDF(*self._BURST)
        )
