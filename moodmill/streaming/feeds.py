"""Streaming sources."""

from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill import schemas
from moodmill.operators.partitioning import ensure_min_partitions
from moodmill.sources.files import ALL_FILES_OPTIONS, Folder
from moodmill.streaming.runner import StreamRun

REPLAY_BATCH_COLUMN = "instalment"


def read_feed(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    schema: str = schemas.COMMENT_STREAM,
    **options: str,
) -> DataFrame:
    """Stream the files that arrive under a directory, or the lines from ``socket://host:port``.

    Text files and sockets produce one ``value`` per line. Sockets are not replayable, so only file sources can
    restart without data loss. Options such as ``maxBytesPerTrigger`` are passed to the Spark source.
    """
    url = urlsplit(source)
    if url.scheme == "socket":
        return spark.readStream.load(
            format="socket", host=url.hostname, port=url.port, **options
        )
    read_schema = "value string" if file_format == "text" else schema
    return spark.readStream.load(
        source, file_format, read_schema, **{**ALL_FILES_OPTIONS, **options}
    )


class Replay:
    """Replays stored data to a streaming job in batches, for example to rebuild the job's state.

    The data is written once to ``staging``, partitioned by ``REPLAY_BATCH_COLUMN``. Iterating moves
    one batch at a time into ``inbox``, and the job catches up from its checkpoint after each.
    """

    def __init__(self, base_dir: Folder, n_instalments: int = 2) -> None:
        self._folder = base_dir
        self._n_instalments = n_instalments
        self.staging = base_dir / "staging"
        self.inbox = base_dir / "inbox"
        self.run = StreamRun.catch_up(base_dir / "checkpoint")
        base_dir.create("inbox")

    def __iter__(self) -> Iterator[int]:
        return filter(self.deliver, range(self._n_instalments))

    def deliver(self, batch_number: int) -> bool:
        """Move one replay batch into ``inbox``. Return False if the batch is empty."""
        batch_dir = f"staging/{REPLAY_BATCH_COLUMN}={batch_number}"
        if not self._folder.exists(batch_dir):
            return False
        self._folder.move(batch_dir, f"{self.inbox}/{batch_number}")
        return True

    def instalment_of(self, key: Column | str) -> Column:
        """Hash a key to a replay batch number, distributing keys evenly without preserving order."""
        return F.pmod(F.xxhash64(key), self._n_instalments)

    def stage(
        self,
        df: DataFrame,
        batch_col: Column | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Stage rows in batches assigned by ``batch_col`` (arbitrary by default) and return a stream over ``inbox``."""
        if batch_col is None:
            batch_col = self.instalment_of(F.monotonically_increasing_id())
        return self._write(ensure_min_partitions(df), batch_col, file_format)

    def stage_in_order(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Like ``stage``, but range-partition the rows so that batches are delivered in ``order_by`` order."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(df.rdd.getNumPartitions(), parallelism, self._n_instalments)
        # The row id is a tiebreaker that lets rows with equal keys span partitions, however skewed the keys are.
        indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
        partitioned_df = indexed_df.repartitionByRange(
            n_partitions, *order_by, "_row"
        ).drop("_row")
        return self._write(
            partitioned_df,
            F.expr(f"spark_partition_id() * {self._n_instalments} DIV {n_partitions}"),
        )

    def _write(
        self, df: DataFrame, batch_col: Column, file_format: str = "parquet"
    ) -> DataFrame:
        df.withColumn(REPLAY_BATCH_COLUMN, batch_col).write.save(
            self.staging, file_format, partitionBy=REPLAY_BATCH_COLUMN
        )
        return read_feed(df.sparkSession, self.inbox, file_format, df.schema.toDDL())
