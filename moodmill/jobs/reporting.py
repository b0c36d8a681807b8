"""Jobs that write tables for dashboards and other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.jobs.maintenance import BATCH_KEY, filter_new_batch_rows
from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.operators.records import to_listing_items, parse_documents
from moodmill.operators.routing import MIN_PRECISION, confidence_thresholds, with_routes
from moodmill.operators.stats import daily_class_counts, dashboard_panels
from moodmill.schemas import RECORD_FIELDS
from moodmill.sources.bronze import read_bronze
from moodmill.sources.connectors import Connector
from moodmill.sources.scratch import materialize
from moodmill.sources.store import read_predictions
from moodmill.sources.table import Table


def export_json(spark: SparkSession, store_path: str, export_path: str) -> Table:
    """Export all documents as JSON Lines in the listing schema, overwriting any previous export."""
    items = to_listing_items(ensure_min_partitions(read_predictions(spark, store_path)))
    export = Table.like(items, export_path, file_format="json")
    export.replace(items)
    return export


def publish(
    spark: SparkSession,
    store_path: str,
    target: Connector,
    days: DayRange = ALL_DAYS,
    id_column: str = "storage_id",
) -> None:
    """Append the documents in a date range, as stored, to an external system.

    Republishing a day creates duplicates unless the target uses ``id_column`` as its key.
    """
    documents = read_predictions(spark, store_path, days)
    target.append(
        documents.select(F.col("storage_id").alias(id_column), *RECORD_FIELDS)
    )


def refresh_dashboard(
    spark: SparkSession, store_path: str, dashboard_path: str
) -> Table:
    """Atomically overwrite the dashboard's three datasets, one partition each, from a single snapshot of the store."""
    panels = dashboard_panels(read_predictions(spark, store_path))
    dashboard = Table.like(panels, dashboard_path, partition_by="panel")
    dashboard.replace(panels)
    return dashboard


def queue_for_review(
    spark: SparkSession,
    store_path: str,
    bronze_path: str,
    output_path: str,
    required_share: float = MIN_PRECISION,
) -> DataFrame:
    """Overwrite ``thresholds`` and the ``queue`` of below-threshold documents; return all documents with their route."""
    documents = read_predictions(spark, store_path)
    thresholds = confidence_thresholds(
        documents, read_bronze(spark, bronze_path), required_share
    )
    thresholds_table = Table.like(thresholds, f"{output_path}/thresholds")
    thresholds_table.replace(thresholds)
    routed = with_routes(documents, thresholds_table.read())
    queue = routed.filter("route = 'review'").drop("route")
    Table.like(queue, f"{output_path}/queue").replace(queue)
    return routed


class DailyCounts:
    """Document counts per day and class, updated incrementally from micro-batches without rescanning the store.

    Merged documents are tracked in a bitmap in a second partition of the same table, so the bitmap and the counts
    are committed atomically and no document is counted twice.
    """

    _COLUMNS = ("day", "prediction", "n_docs", "n_added")

    def __init__(self, spark: SparkSession, path: str) -> None:
        counts_schema = "day string, prediction string, n_docs long, n_added long"
        schema = (
            f"{counts_schema}, batch_id long, block long, bits long, content string"
        )
        self._table = Table(spark, path, schema, partition_by="content")

    def read(self) -> DataFrame:
        """Return the counts. ``n_added`` is the portion of ``n_docs`` merged since the last recount."""
        return self._table.read(["counts"]).select(*self._COLUMNS)

    def recount(self, documents: DataFrame) -> None:
        """Rebuild the counts from the full set of stored documents."""
        counts = daily_class_counts(documents).selectExpr(
            "*", "0L AS n_added", "'counts' AS content"
        )
        if set(BATCH_KEY) <= set(documents.columns):
            counts = self._with_keys(counts, documents.dropna(subset=BATCH_KEY))
        self._table.replace(counts)

    def merge(self, batches: DataFrame) -> None:
        """Add micro-batch documents that have not been counted yet, no matter how late they arrive."""
        counts = self._table.read_for_rewrite(["counts"])
        parsed = parse_documents(filter_new_batch_rows(batches, self._merged_keys()))
        new_docs = materialize(
            parsed.select(*BATCH_KEY, "prediction", "ingested_at", "malformed")
        ).filter("NOT malformed")
        new_counts = daily_class_counts(new_docs).withColumn("n_added", F.col("n_docs"))
        merged = (
            new_counts.unionByName(counts.select(*self._COLUMNS))
            .groupBy("day", "prediction")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_added").alias("n_added"))
        )
        self._table.replace(
            self._with_keys(merged.withColumn("content", F.lit("counts")), new_docs),
            partitions=["counts"],
        )

    def _merged_keys(self) -> DataFrame:
        bits = self._table.read(["keys"]).selectExpr(
            "*", "explode(sequence(0, 63)) AS bit"
        )
        return bits.filter("getbit(bits, bit) = 1").selectExpr(
            "batch_id", "shiftleft(block, 6) + bit AS row_no"
        )

    @staticmethod
    def _with_keys(counts: DataFrame, documents: DataFrame) -> DataFrame:
        blocks = documents.groupBy("batch_id", F.expr("shiftright(row_no, 6) AS block"))
        bitmaps = blocks.agg(
            F.expr("bit_or(shiftleft(1L, CAST(row_no & 63 AS int))) AS bits")
        )
        return counts.unionByName(
            bitmaps.withColumn("content", F.lit("keys")), allowMissingColumns=True
        )
