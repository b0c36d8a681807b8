"""Tests for partitioning and skew-handling operators, forcing the code paths used at scale."""

import pytest
from pyspark.sql import functions as F

from moodmill.operators import numbering, partitioning
from moodmill.operators.evaluation import roc_auc
from moodmill.operators.numbering import number_rows_in_runs, with_position
from moodmill.operators.partitioning import (
    lookup_join,
    ensure_min_partitions,
    top_n_per_group,
)
from moodmill.sources.store import PredictionStore
from tests.support import assert_same_rows, collect_column, collect_tuples


@pytest.fixture
def shuffling_spark(spark):
    """Return a session without auto-broadcast or AQE partition coalescing to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_key_for_large_lookup(shuffling_spark, monkeypatch, how):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    df = shuffling_spark.range(3000).selectExpr(
        "id", "if(id < 1000, 0, nullif(id % 300, 7)) AS key"
    )
    lookup_df = shuffling_spark.range(400).selectExpr(
        "id DIV 2 AS key", "array(struct(string(id) AS text)) AS value"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "id", how)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(df.join(lookup_df, "key", how))
    )
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    assert len(set(collect_column(hot_key_df, "task"))) > 4


def test_lookup_join_broadcasts_small_lookup(shuffling_spark, capsys):
    df = shuffling_spark.range(10)
    lookup_join(df.withColumn("other", F.col("id")), df, ["id"], "other").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_write_parallelism_scales_with_day_partition_size(spark, path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 20_000)
    ts_expr = "timestamp_seconds(if(id % 1000 = 0, 86400, 0)) AS ingested_at"
    store = PredictionStore(session, path("store"))
    store.append(session.range(0, 80_000, 1, 8).selectExpr("id AS comment_id", ts_expr))
    assert [
        len(store.read([day]).inputFiles()) for day in ("1970-01-01", "1970-01-02")
    ] == [8, 1]


def test_ensure_min_partitions_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group(spark, n):
    df = spark.range(4000).selectExpr("id < 10 AS is_small", "id")
    expected = [(False, 3999 - rank, rank + 1) for rank in range(n)]
    expected += [(True, 9 - rank, rank + 1) for rank in range(min(n, 10))]
    assert_same_rows(
        collect_tuples(top_n_per_group(df, ["is_small"], [F.desc("id")], n, "rank")),
        expected,
    )


@pytest.mark.parametrize("n_rows", [0, 1, 1000])
def test_positions_are_contiguous_across_range_partitions(shuffling_spark, n_rows):
    numbered_df, count = with_position(shuffling_spark.range(n_rows), [F.desc("id")])
    assert count == n_rows
    assert sorted(collect_tuples(numbered_df)) == [
        (n, n_rows - 1 - n) for n in range(n_rows)
    ]


@pytest.mark.parametrize("max_runs", [5, 1000])
def test_runs_are_numbered_in_order_above_and_below_broadcast_limit(
    shuffling_spark, monkeypatch, max_runs
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_RUNS", max_runs)
    df = shuffling_spark.range(500).selectExpr(
        "id", "id DIV 7 AS run", "id - 1000 * (id DIV 7) AS place"
    )
    numbered_df = number_rows_in_runs(df, ["run"], "place", F.expr("run DIV 10"))
    assert sorted(
        collect_tuples(numbered_df, "id", "position", "position_in_series")
    ) == [(n, n, n % 70) for n in range(500)]


def test_roc_auc_across_range_partitions_matches_pairwise_calculation(shuffling_spark):
    score_expr = "if(id % 3 = 0, 0.5D, pmod(hash(id), 97) / 97) AS score"
    df = shuffling_spark.range(600).selectExpr(
        score_expr, "pmod(hash(id, 1), 10) < 10 * score AS is_member"
    )
    positives, negatives = (
        collect_column(df.filter(predicate), "score")
        for predicate in ("is_member", "NOT is_member")
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    expected = (
        len(positives),
        len(negatives),
        u_statistic / (len(positives) * len(negatives)),
    )
    assert_same_rows(collect_tuples(roc_auc(df, [])), [expected])
    assert sorted(collect_tuples(roc_auc(df, ["is_member"]), "is_member", "auc")) == [
        (False, None),
        (True, None),
    ]
