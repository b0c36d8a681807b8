"""Tables partitioned by UTC day."""

from pyspark.sql import Column, DataFrame, SparkSession

from moodmill.operators.filters import ALL_DAYS, DayRange
from moodmill.sources.table import Table


class DailyTable(Table):
    """A table partitioned by ``day``, with core columns plus ``extra`` columns that external files may lack."""

    def __init__(
        self, spark: SparkSession, path: str, core_schema: str, extra: str
    ) -> None:
        super().__init__(
            spark, path, f"{core_schema}, {extra}, day date", partition_by="day"
        )
        self._core = core_schema

    def read_days(self, day_range: DayRange = ALL_DAYS) -> DataFrame:
        """Read the partitions in ``day_range``, or the core columns of all files if the data is unpartitioned.

        Unlike ``read``, this raises if the path does not exist.
        """
        if not self.exists() or self.is_flat():
            return self.spark.read.schema(self._core).parquet(self.path)
        return self.read(
            None
            if day_range == ALL_DAYS
            else filter(day_range.includes, self.partitions())
        )

    @staticmethod
    def _by_day(df: DataFrame, day: Column, is_micro_batch: bool) -> DataFrame:
        # A micro-batch spans few days, so it is written without a shuffle. A bulk load would produce one file per
        # task and day; rebalancing writes small partitions as one file and splits large ones across tasks.
        with_day = df.withColumn("day", day)
        return with_day if is_micro_batch else with_day.hint("rebalance", "day")
