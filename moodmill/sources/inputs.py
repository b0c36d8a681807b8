"""Readers for Parquet input tables with explicit schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas

MAX_STOP_WORDS = 20_000


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables listed in ``schemas.INPUT_TABLES`` from the data directory."""
    return spark.read.schema(schemas.INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_stop_words(spark: SparkSession, path: str | None = None) -> tuple[str, ...]:
    """Return lowercased stop words from a table, or Spark's English and Spanish defaults if no path is given.

    The list is embedded in query plans and saved models, so its size is limited.
    """
    if path is None:
        languages = ("english", "spanish")
        words = [
            word
            for language in languages
            for word in StopWordsRemover.loadDefaultStopWords(language)
        ]
    else:
        stop_words_df = (
            spark.read.schema(schemas.STOP_WORDS)
            .parquet(path)
            .filter("word IS NOT NULL")
        )
        words = [
            row.word for row in stop_words_df.select("word").take(MAX_STOP_WORDS + 1)
        ]
        if len(words) > MAX_STOP_WORDS:
            raise ValueError(f"{path} lists more than {MAX_STOP_WORDS} stop words")
    return tuple(sorted({word.lower() for word in words}))


def create_small_dataframe(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or a short report, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(pa.table(dict(columns)), schema)
