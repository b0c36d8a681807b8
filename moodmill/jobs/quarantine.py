"""Quarantine tables that store rejected rows in their original form."""

from pyspark.sql import DataFrame

from moodmill.sources.table import Table


class _Quarantine(Table):
    def _arrange(self, rows: DataFrame, is_micro_batch: bool) -> DataFrame:
        # Rejected rows are sparse across partitions, so rebalance to avoid writing a tiny file per task.
        return rows.hint("rebalance")


def get_quarantine_table(rejected: DataFrame, table_path: str, source: str) -> Table:
    """Return the quarantine table for a source's rejected rows, stored in a directory next to the target table."""
    return _Quarantine.like(rejected, f"{table_path.rstrip('/')}_quarantine/{source}")


def quarantine_new_rows(rejected: DataFrame, table_path: str, source: str) -> int:
    """Append the distinct rejected rows that are not already quarantined, so reruns are idempotent."""
    quarantine = get_quarantine_table(rejected, table_path, source)
    return quarantine.append(rejected.subtract(quarantine.read()))
