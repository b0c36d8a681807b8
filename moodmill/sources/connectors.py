"""Connectors for external systems and file formats, built on Spark's data source API."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Unless overridden by a connector's options, text formats use UTC timestamps and CSV follows RFC 4180.
_TEXT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "mode": "FAILFAST",
}
_DEFAULT_OPTIONS = {
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
    "json": _TEXT_OPTIONS,
}


@dataclass(frozen=True)
class Connector:
    """A source or sink: files at a path, or a database set by options (its connector must be on Spark's classpath)."""

    path: str | None = None
    data_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (self.path or self.options):
            raise ValueError(
                "a path, or options that say where the data is, must be given"
            )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source with an explicit schema."""
        return spark.read.options(**self._all_options()).load(
            self.path, self.data_format, schema
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the sink, writing directly from the executors."""
        df.write.options(**self._all_options()).save(
            self.path, self.data_format, "append"
        )

    def _all_options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS.get(self.data_format, {}), **self.options}
