"""Output tables stored as plain directories of Parquet or JSON files that any reader can load by path.

Spark writes and commits new files to a staging directory next to the table. The rows are counted and the files are then
renamed into place, so a table can be rewritten from its own data and a failed write leaves it unchanged. Files from
earlier runs are never deleted: a rewrite moves superseded files to ``<table>_work/replaced`` to allow rollback.
"""

import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.sources.files import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Manifest of the latest rewrite: its write id, followed by the files and directories it supersedes.
_LAST_REWRITE = "last_rewrite.json"


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch by its streaming query id (persisted in the checkpoint) and batch number."""

    stream_id: str
    number: int

    def __str__(self) -> str:
        return f"batch-{self.stream_id}-{self.number}"


class Table:
    """A table with an explicit schema and at most one partition column.

    Concurrent appends are supported, but only one job at a time may replace or rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._root = Folder(spark, path)
        self._work = Folder(spark, f"{self._root.path}_work")
        self._partition_by = partition_by
        self._format = file_format
        self._own_receipt: str | None = None

    @classmethod
    def like(cls, df: DataFrame, path: str, **options) -> "Table":
        """Return a table at ``path`` with the same schema as ``df``."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        return cls(df.sparkSession, path, schema, **options)

    @property
    def path(self) -> str:
        return self._root.path

    def exists(self) -> bool:
        return self._root.exists()

    def partitions(self) -> list[str | None]:
        """Return the values of the existing partition directories as strings, with None for the null partition."""
        values = [
            name.partition("=")[2]
            for name in self._root.names()
            if self._is_partition(name)
        ]
        return [None if value == _NULL_PARTITION else value for value in values]

    def is_flat(self) -> bool:
        """Return whether the path has files but no partition directories, e.g. an export from another system."""
        names = self._root.names()
        return bool(names) and not any(map(self._is_partition, names))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read all rows, or list and read only the given partitions. The result is empty before the first write."""
        if partitions is None:
            return self._scan([""] if self.exists() else [])
        return self._scan(self._entries(partitions))

    def read_for_rewrite(self, partitions: Iterable | None = None) -> DataFrame:
        """Like ``read``, but complete any pending rewrite first."""
        self.complete_rewrite()
        return self.read(partitions)

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read specific data files of the table, given their paths in ``_metadata.file_path`` format."""
        return self._scan(list(map(self._relative, paths)))

    def generation(self) -> str | None:
        """Return an id that changes on every write except appends, or None while a rewrite is being committed."""
        write_id, *_ = self._last_rewrite()
        return None if self._work.exists(f"staged/{write_id}") else write_id

    def refuse_foreign_files(self) -> None:
        """Raise FileExistsError if the path contains anything that does not match this table's file layout."""
        for name in self._root.names():
            is_part_file = name.startswith("part-") and name.endswith(
                f".{self._format}"
            )
            if not (self._is_partition(name) if self._partition_by else is_part_file):
                raise FileExistsError(
                    f"{self.path} holds {name}; a table needs a folder of its own"
                )

    def append(self, df: DataFrame, *, batch: Batch | None = None) -> int:
        """Append rows and return the number written. Retrying an already written micro-batch adds no rows."""
        self.refuse_foreign_files()
        # A batch's emptied staging directory is kept as a commit marker for as long as the batch could be retried.
        if batch and self._work.exists(f"staged/{batch}"):
            self._move_in(f"staged/{batch}")
            return _consume_batch(df)
        write_id, n_rows = self._stage(df, batch)
        self._root.create()
        if n_rows:
            self._move_in(f"staged/{write_id}")
        stale_id, self._own_receipt = (
            (self._own_receipt, write_id) if batch else (write_id, self._own_receipt)
        )
        if stale_id:
            self._work.discard(f"staged/{stale_id}")
        return n_rows

    def replace(
        self,
        df: DataFrame,
        *,
        partitions: Iterable | None = None,
        batch: Batch | None = None,
    ) -> int:
        """Overwrite the whole table, or the given partitions, and return the number of rows written.

        Rows that belong to other partitions are appended. With ``batch``, the write is idempotent per micro-batch,
        and other streams are rejected because they would add the same input again.
        """
        self.complete_rewrite()
        self.refuse_foreign_files()
        if batch:
            last_write_id = self.generation()
            if last_write_id == str(batch):
                return _consume_batch(df)
            if (
                last_write_id.startswith("batch-")
                and batch.stream_id not in last_write_id
            ):
                raise RuntimeError(
                    f"{self.path} is kept by a stream with another checkpoint"
                )
        write_id, n_rows = self._stage(df, batch)
        self._take_over(write_id, self._entries(partitions))
        return n_rows

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.replace(self._scan([]))

    def rewrite(
        self, old_df: DataFrame, new_df: DataFrame, *, expected_rows: int | None = None
    ) -> int:
        """Replace the input files of ``old_df`` with ``new_df`` and return its row count. Files added since are kept.

        If ``expected_rows`` is given, the staged files are read back and committed only if the row count matches.
        """
        superseded = list(map(self._relative, old_df.inputFiles()))
        write_id, n_rows = self._stage(new_df, None, expected_rows)
        self._take_over(write_id, superseded)
        return n_rows

    def complete_rewrite(self) -> None:
        """Finish committing a staged and counted rewrite by renaming its remaining files, e.g. after a crash."""
        write_id, *superseded = self._last_rewrite()
        if self._work.exists(f"staged/{write_id}"):
            for entry in superseded:
                if not self._work.exists(f"staged/{write_id}/old/{entry}"):
                    self._root.move(
                        entry, self._work / f"staged/{write_id}/old/{entry}"
                    )
            self._move_in(f"staged/{write_id}", by_folder=True)
            self._work.move(f"staged/{write_id}", self._work / f"replaced/{write_id}")

    def _arrange(self, df: DataFrame, is_micro_batch: bool) -> DataFrame:
        """Hook for subclasses to repartition and sort rows before writing."""
        return df

    def _is_partition(self, name: str) -> bool:
        return name.startswith(f"{self._partition_by}=")

    def _entries(self, partitions: Iterable | None) -> list[str]:
        if partitions is None:
            return self._root.names()
        dir_names = {
            f"{self._partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return sorted(dir_names.intersection(self._root.names()))

    def _relative(self, file_path: str) -> str:
        *_, parent_dir, name = unquote(file_path).split("/")
        return f"{parent_dir}/{name}" if self._is_partition(parent_dir) else name

    def _scan(self, entries: list[str]) -> DataFrame:
        if not entries:
            # limit(0) tells the optimizer that the relation is empty, so no tasks are run.
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [self._root / name for name in entries]
        return self.spark.read.load(
            paths, self._format, self.schema, basePath=self.path
        )

    def _stage(
        self, df: DataFrame, batch: Batch | None, expected_rows: int | None = None
    ) -> tuple[str, int]:
        """Write ``df`` to ``staged/<write_id>/new``, cast to the table schema with missing columns set to null."""
        df_columns = set(df.columns)
        cast_exprs = [
            f"CAST({field.name if field.name in df_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        metrics = Observation()
        output_df = self._arrange(df.selectExpr(*cast_exprs), bool(batch)).observe(
            metrics, F.expr("count(*) AS n_rows")
        )
        write_id = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        )
        staging_path = self._work / f"staged/{write_id}/new"
        try:
            output_df.write.save(
                staging_path,
                self._format,
                partitionBy=self._partition_by,
                ignoreNullFields=False,
            )
            if expected_rows is not None:
                actual_rows = self.spark.read.load(
                    staging_path, self._format, self.schema
                ).count()
                if actual_rows != expected_rows:
                    raise RuntimeError(
                        f"{self.path} is unchanged: wrote {actual_rows} rows, not {expected_rows}"
                    )
        except Exception:
            self._work.discard(f"staged/{write_id}")
            raise
        if batch:
            self._work.move(f"staged/{write_id}", self._work / f"staged/{batch}")
        return str(batch or write_id), metrics.get["n_rows"]

    def _move_in(self, staging_dir: str, by_folder: bool = False) -> None:
        """Move staged files into the table. Rewrites run exclusively, so they can rename whole directories."""
        new_dir = f"{staging_dir}/new"
        if by_folder and not self.exists():
            self._work.move(new_dir, self.path)
        existing_entries = set(self._root.names())
        for entry in self._work.names(new_dir):
            move_whole = not self._partition_by or (
                by_folder and entry not in existing_entries
            )
            for name in (
                [entry]
                if move_whole
                else [
                    f"{entry}/{file}" for file in self._work.names(f"{new_dir}/{entry}")
                ]
            ):
                self._work.move(f"{new_dir}/{name}", self._root / name)

    def _last_rewrite(self) -> list[str]:
        if manifest := self._work.read_line(_LAST_REWRITE):
            return json.loads(manifest)
        # A partially written manifest means the rewrite was interrupted before it renamed any files.
        return ["interrupted" if self._work.exists(_LAST_REWRITE) else "first"]

    def _take_over(self, write_id: str, superseded: list[str]) -> None:
        self._work.write_line(_LAST_REWRITE, json.dumps([write_id, *superseded]))
        self.complete_rewrite()


class RefreshedTable(Table):
    """A table that a stream overwrites every few seconds. Superseded files written by this instance are deleted."""

    def __init__(self, *args, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self._own_files: set[str] = set()

    def _files_under(self, path: str) -> set[str]:
        leaf_dirs = (
            [f"{path}/{name}" for name in self._work.names(path)]
            if self._partition_by
            else [path]
        )
        return {name for leaf_dir in leaf_dirs for name in self._work.names(leaf_dir)}

    def _stage(
        self, df: DataFrame, batch: Batch | None, expected_rows: int | None = None
    ) -> tuple[str, int]:
        write_id, n_rows = super()._stage(df, batch, expected_rows)
        self._own_files |= self._files_under(f"staged/{write_id}/new")
        return write_id, n_rows

    def _take_over(self, write_id: str, superseded: list[str]) -> None:
        super()._take_over(write_id, superseded)
        replaced_files = self._files_under(f"replaced/{write_id}/old")
        if replaced_files <= self._own_files:
            self._work.discard(f"replaced/{write_id}")
        self._own_files -= replaced_files


def _consume_batch(df: DataFrame) -> int:
    """Write a retried micro-batch to the noop sink, since a stateful query saves state only when it is evaluated."""
    df.write.format("noop").mode("append").save()
    return 0
