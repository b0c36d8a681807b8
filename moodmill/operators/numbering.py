"""Consecutive row numbering without moving all rows into a single task or window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.partitioning import salted_join
from moodmill.sources.scratch import materialize

# Maximum number of runs for which offsets are computed in a single task and broadcast.
MAX_BROADCAST_RUNS = 100_000


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_range`` and ``_place``, an id consecutive within it.

    Partition bounds are sampled, so the result is materialized to keep them stable for downstream steps.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )


def _lookup_by_range(values: dict[int, int]) -> Column:
    """Look up a value by ``_range`` in a literal array with at most one entry per shuffle partition."""
    literals = ", ".join(
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({literals})[_range]")


def with_position(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add each row's 0-based ``position`` in the given order; also return the row count."""
    partitioned = _range_partition_and_sort(df, order)
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = list(accumulate((size for _, size, _ in partition_stats), initial=0))
    id_shifts = {
        index: offset - min_id
        for (index, _, min_id), offset in zip(partition_stats, offsets)
    }
    numbered = partitioned.withColumn(
        "position", F.col("_place") + _lookup_by_range(id_shifts)
    )
    return numbered.drop("_range", "_place"), offsets[-1]


def _preceding_size_sum(order: Sequence[str], *partition_cols: str) -> Column:
    return F.sum("_size").over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    ) - F.col("_size")


def _with_offsets_by_range(runs: DataFrame, order: Sequence[str]) -> DataFrame:
    partitioned = _range_partition_and_sort(runs, order)
    totals = sorted(partitioned.groupBy("_range").sum("_size").collect())
    offsets = accumulate((size for _, size in totals), initial=0)
    partition_offset = _lookup_by_range(
        {index: offset for (index, _), offset in zip(totals, offsets)}
    )
    return partitioned.withColumn(
        "_start", partition_offset + _preceding_size_sum(order, "_range")
    )


def number_rows_in_runs(
    df: DataFrame, keys: Sequence[str], place: str, series: Column
) -> DataFrame:
    """Number rows that are already in ordered runs, such as file splits, without sorting them.

    The ``keys`` columns identify a run, and ``place`` is consecutive within each run. ``series`` is an expression
    over ``keys`` that groups related runs. Runs are ordered by series, then by ``keys``.
    Adds ``series``, the global ``position`` and ``position_in_series``. Both positions are 0-based.
    """
    runs = df.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.min(place).alias("_first")
    )
    is_small = runs.count() <= MAX_BROADCAST_RUNS
    order = ["series", *keys]
    runs = runs.withColumn("series", series)
    runs = (
        runs.withColumn("_start", _preceding_size_sum(order))
        if is_small
        else _with_offsets_by_range(runs, order)
    )
    offsets = runs.select(
        *order,
        "_first",
        "_start",
        _preceding_size_sum(keys, "series").alias("_start_in_series"),
    )
    joined = (
        df.join(F.broadcast(offsets), list(keys))
        if is_small
        else salted_join(df, offsets, keys, place)
    )
    return joined.selectExpr(
        *df.columns,
        "series",
        f"_start + {place} - _first AS position",
        f"_start_in_series + {place} - _first AS position_in_series",
    )
