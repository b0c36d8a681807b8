"""Approximate aggregations using mergeable sketches with bounded memory.

The large sketches (frequent words and distinct counts) use two-stage aggregation, merging first within shards
of partitions, so that no single task has to merge a sketch from every input split of a large table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.labels import has_known_class
from moodmill.functions.times import utc_day
from moodmill.operators.partitioning import MAX_HOT_KEYS
from moodmill.operators.words import content_words

_N_SHARDS = 256

# With this many counters, a frequent-items sketch has an error below 0.0005 of the total count.
_MAX_TRACKED_WORDS = 6000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _shard_id() -> Column:
    return F.pmod(F.spark_partition_id(), _N_SHARDS)


def frequent_words(
    documents: DataFrame, stop_words: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Return content words whose estimated relative frequency within their class is at least ``min_share``."""
    top_k = int(1 / min_share) + 1
    shard_sketches = (
        content_words(documents.withColumn("lane", _shard_id()), stop_words, "lane")
        .groupBy("prediction", "lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {_MAX_TRACKED_WORDS}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    class_sketches = shard_sketches.groupBy("prediction").agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_WORDS}) AS sketch"),
        F.sum("n").alias("n_uses"),
    )
    estimates = class_sketches.selectExpr(
        "prediction",
        "n_uses",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, est_uses)",
    )
    return estimates.filter(F.col("est_uses") >= min_share * F.col("n_uses")).drop(
        "n_uses"
    )


def frequent_keys(df: DataFrame, key: str, min_rows: int = 100) -> list:
    """Return the most frequent non-null values of ``key`` with an estimated count of at least ``min_rows``.

    Returns at most ``MAX_HOT_KEYS`` values. A qualifying value can be missed only if it accounts for less than
    0.0005 of all rows.
    """
    sketch = F.expr(f"approx_top_k_accumulate({key}, {MAX_HOT_KEYS}) AS sketch")
    shard_sketches = df.dropna(subset=key).groupBy(_shard_id()).agg(sketch)
    # Combining zero sketches raises an error. Group by a constant so that empty input produces no groups.
    merged = shard_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_HOT_KEYS}) AS sketch")
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_HOT_KEYS})) AS (value, est_rows)"
    )
    return [
        row.value for row in estimates.filter(F.col("est_rows") >= min_rows).collect()
    ]


def distinct_per_day(documents: DataFrame) -> DataFrame:
    """Count documents and estimate distinct texts and words per UTC day, with an 'all' row for the total."""
    dated = documents.filter("ingested_at IS NOT NULL").select(
        utc_day("ingested_at").alias("day"),
        _shard_id().alias("lane"),
        # Hash the text so that empty strings are counted; the sketch would otherwise skip them.
        F.expr("if(text_clean IS NULL, NULL, xxhash64(text_clean)) AS text_hash"),
        "text_clean",
    )
    exploded = dated.selectExpr(
        "*", "posexplode_outer(split(text_clean, ' ')) AS (place, word)"
    )
    shard_sketches = exploded.groupBy("day", "lane").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS n_docs"),
        F.expr(f"hll_sketch_agg(if(place = 0, text_hash, NULL), {_HLL_BITS}) AS texts"),
        F.expr(
            f"hll_sketch_agg(if(word != '', xxhash64(word), NULL), {_HLL_BITS}) AS words"
        ),
    )
    period_sketches = shard_sketches.withColumn(
        "day", F.expr("explode(array(CAST(day AS string), 'all'))")
    )
    return period_sketches.groupBy("day").agg(
        F.expr("sum(n_docs) AS n_docs"),
        F.expr("hll_sketch_estimate(hll_union_agg(texts)) AS est_texts"),
        F.expr("hll_sketch_estimate(hll_union_agg(words)) AS est_words"),
    )


def confidence_quantiles(documents: DataFrame) -> DataFrame:
    """Estimate five confidence quantiles per model version and class, with a rank error of at most 0.1%."""
    valid_docs = documents.filter(has_known_class()).filter(
        "confidence BETWEEN 0 AND 1"
    )
    quantiles = F.percentile_approx(
        "confidence", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    grouped = valid_docs.fillna("", "model_version").groupBy(
        "model_version", "prediction"
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]
    summaries = grouped.agg(F.count("*").alias("n_docs"), quantiles.alias("quantiles"))
    return summaries.selectExpr(
        "model_version", "prediction", "n_docs", *quantile_exprs
    )
