"""CSV writers. Each logical file is a directory of part files with their own headers, to allow parallel writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.sources.csv_files import has_closed_quotes

# Header of an archived comment file: the comment text, followed by its manual label.
HEADER = "texto,etiqueta"

MIN_PART_RECORDS = 5_000
MAX_PART_RECORDS = 1_000_000


def write_parts(
    records: DataFrame, path: str, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> None:
    """Write one file per ``file_name`` and ``part``: the ``header``, then each ``value`` sorted by ``order_by``."""
    partition_columns = [*group_by, "file_name", "part"]
    is_first_row = (
        F.row_number().over(Window.partitionBy(*partition_columns).orderBy(*order_by))
        == 1
    )
    (
        records.withColumn(
            "value", F.concat_ws("\n", F.when(is_first_row, F.col("header")), "value")
        )
        .sortWithinPartitions(*partition_columns, *order_by)
        .select(*partition_columns, "value")
        .write.partitionBy(*partition_columns)
        .text(path)
    )


def restore_comment_files(
    records: DataFrame,
    path: str,
    *,
    group_by: Sequence[str] = (),
    records_per_part: int | None = None,
) -> None:
    """Restore archived records (``file_name``, ``record_no``, ``record_text``) to CSV files.

    A record with an unclosed quote is written to its own part file, because the record boundary stored in the archive
    would otherwise be lost in CSV. ``group_by`` lists additional columns to partition the output by.
    """
    if records_per_part is None:
        records_per_core = (
            records.count() // records.sparkSession.sparkContext.defaultParallelism
        )
        records_per_part = min(
            max(records_per_core // 2, MIN_PART_RECORDS), MAX_PART_RECORDS
        )
    part_start = F.expr(
        f"lpad(record_no - pmod(record_no, {records_per_part}), 19, '0')"
    )
    part = F.when(has_closed_quotes("record_text"), part_start).otherwise(
        F.expr("'broken-' || record_no")
    )
    columns = {
        "part": part,
        "header": F.lit(HEADER),
        "value": F.expr("if(record_no = 0, NULL, record_text)"),
    }
    write_parts(records.withColumns(columns), path, ["record_no"], group_by)
