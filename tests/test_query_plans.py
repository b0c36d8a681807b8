"""Test physical plan properties that affect scalability."""

import re
from datetime import date

import pytest

from moodmill.operators.filters import DayRange
from moodmill.operators.listing import PageRequest
from moodmill.operators.records import (
    bronze_as_comments,
    parse_documents,
    score_comments,
    score_request_bodies,
)
from moodmill.operators.stats import range_stats
from moodmill.operators.vocabulary import build_vocabulary
from moodmill.plans import common
from moodmill.schemas import BRONZE_COMMENTS, PREDICTIONS
from moodmill.sources.bronze import BronzeTable, read_bronze
from moodmill.sources.inputs import read_input
from moodmill.sources.store import PredictionStore, read_predictions
from tests.support import (
    parse_timestamp,
    collect_column,
    document,
    create_dataframe,
    write_parquet,
)

MARCH_RANGE = DayRange(date(2026, 3, 1), date(2026, 3, 31))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_avoids_shuffles_python_udfs_and_repeated_cleaning(
    spark, data_dir, model, plan_of
):
    plan = plan_of(
        score_comments(bronze_as_comments(common.bronze(spark, data_dir)), model)
    )
    assert "Exchange" not in plan and "Python" not in plan and plan.count("lower(") == 1


def test_build_vocabulary_cleans_each_text_once(spark, data_dir, model, plan_of):
    assert (
        plan_of(
            build_vocabulary(common.bronze(spark, data_dir), model.featurizer)
        ).count("lower(")
        == 1
    )


def test_json_is_parsed_once(spark, data_dir, model, plan_of):
    documents_df = parse_documents(read_input(spark, data_dir, "prediction_batches"))
    responses_df = score_request_bodies(
        read_input(spark, data_dir, "predict_requests"), model
    )
    assert [
        plan_of(df).count("from_json(ArrayType") for df in (documents_df, responses_df)
    ] == [1, 1]


def test_page_query_uses_top_k_and_pushes_down_all_filters(spark, data_dir, plan_of):
    plan = plan_of(
        PageRequest("negativo", MARCH_RANGE, cursor="f" * 24).page(
            common.read_documents(spark, data_dir)
        )
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    scans = re.findall("PushedFilters: .*", plan)
    for predicate in (
        "EqualTo(prediction",
        "LessThan(storage_id",
        "OrEqual(ingested_at",
    ):
        assert [predicate in pushed_filters for pushed_filters in scans] == [True, True]


def test_page_query_pushes_id_lower_bound_into_text_scan(spark, data_dir, plan_of):
    plan = plan_of(PageRequest().page(common.read_documents(spark, data_dir)))
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)\nReadSchema: .*text_original", plan
    )
    assert "GreaterThanOrEqual(storage_id" in pushed_filters


def test_range_stats_prunes_columns_and_partitions(spark, path, plan_of):
    store = PredictionStore(spark, path("store"))
    store.append(
        create_dataframe(
            spark, PREDICTIONS, [document(1, ingested_at=parse_timestamp("2026-03-01"))]
        )
    )
    plan = plan_of(range_stats(store.read(), MARCH_RANGE))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2026-03-01", plan)
    assert "ReadSchema: struct<prediction:string,ingested_at:timestamp>" in plan


def test_single_day_query_lists_only_matching_partition(spark, path):
    documents = [
        document(day, ingested_at=parse_timestamp(f"2026-03-0{day}"))
        for day in (1, 2, 3)
    ]
    PredictionStore(spark, path("store")).append(
        create_dataframe(spark, PREDICTIONS, documents)
    )
    [input_file] = read_predictions(
        spark, path("store"), DayRange(date(2026, 3, 2), date(2026, 3, 2))
    ).inputFiles()
    assert "day=2026-03-02" in input_file


def test_bronze_date_pruning_keeps_timestamps_with_utc_offsets(spark, path, plan_of):
    timestamps = [
        "2026-02-28T23:00:00-02:00",
        "2026-04-01T01:00:00+02:00",
        "2026-04-01T01:00:00",
        "2026-01-01T00:00:00",
    ]
    comments = [(n, "text", None, timestamp) for n, timestamp in enumerate(timestamps)]
    BronzeTable(spark, path("bronze")).append(
        create_dataframe(spark, BRONZE_COMMENTS, comments)
    )
    assert len(read_bronze(spark, path("bronze"), MARCH_RANGE).inputFiles()) == 2
    for bronze_path in (
        path("bronze"),
        write_parquet(path("plain"), BRONZE_COMMENTS, comments),
    ):
        in_range_df = MARCH_RANGE.select(
            bronze_as_comments(read_bronze(spark, bronze_path, MARCH_RANGE))
        )
        assert "GreaterThanOrEqual(ingested_at,2026-02-28)" in plan_of(in_range_df)
        assert sorted(collect_column(in_range_df, "comment_id")) == [0, 1]
