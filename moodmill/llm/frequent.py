"""Frequency cutoff for selecting as many of a count table's most frequent rows as can safely be broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def head_threshold(counts: DataFrame, budget: int, cost: Column | int = 1) -> int:
    """Return a ``count`` threshold such that rows above it cost at most ``budget`` in total (1 per row by default).

    Only a histogram of at most 500 logarithmic buckets is collected to the driver.
    """
    bucket = F.floor(F.log2("count") * 8)
    histogram = (
        counts.groupBy(bucket)
        .agg(F.max("count").alias("top"), F.sum(F.lit(cost)).alias("cost"))
        .collect()
    )
    for row in sorted(histogram, key=lambda row: -row.top):
        budget -= row.cost
        if budget < 0:
            return row.top
    return 0
