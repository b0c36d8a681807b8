"""Readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.inputs import input_path

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(input_path(data_dir, table_name))


def repartition_scan_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across all cores if too few row groups would leave most idle; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) > parallelism
        or 2 * df.select(F.spark_partition_id()).distinct().count() > parallelism
    ):
        return df
    return df.repartition(parallelism)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan_if_needed(read_table(spark, data_dir, "documents"))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training; false for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )
