"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodmill-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty directory under the session's checkpoint directory, deleted when the application exits."""
    root = Folder(spark, _scratch_root(spark))
    name = f"{prefix}-{uuid.uuid4().hex}"
    root.create(name)
    root.discard_at_exit(name)
    return Folder(spark, root / name)


def _write_and_scan(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates lineage and freezes values that depend on partitioning. Unlike a cache, the result survives
    executor loss, and downstream steps benefit from column pruning.
    """
    return _write_and_scan(rows, scratch_folder(rows.sparkSession, "stage") / "rows")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on block exit so they do not accumulate in long-running streams."""
    root = Folder(rows.sparkSession, _scratch_root(rows.sparkSession))
    name = f"stage-{uuid.uuid4().hex}"
    try:
        yield _write_and_scan(rows, root / name)
    finally:
        root.discard(name)
