"""The bronze table: raw comments, each with an id and an ingestion timestamp."""

from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.functions.times import parse_time, utc_day
from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.sources.daily import DailyTable

BRONZE_COLUMNS = ("id", "texto", "sentimiento", "ingested_at")


class BronzeTable(DailyTable):
    """Writable bronze table that also records each comment's source CSV file and position within it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, schemas.BRONZE_COMMENTS, "file_name string, seq long"
        )

    def _arrange(self, df: DataFrame, is_micro_batch: bool) -> DataFrame:
        partitioned = self._by_day(
            df, utc_day(parse_time("ingested_at")), is_micro_batch
        )
        return partitioned.sortWithinPartitions("day", "id")


def read_bronze(
    spark: SparkSession, path: str, around: DayRange = ALL_DAYS
) -> DataFrame:
    """Read comments from a bronze table, or from any Parquet files with the bronze columns.

    ``around`` prunes partitions and row groups by date range. Some rows outside the range may still be returned.
    """
    return around.select_near(BronzeTable(spark, path).read_days(around)).select(
        *BRONZE_COLUMNS
    )
