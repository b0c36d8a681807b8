import random
from datetime import date, timedelta

import pytest

from moodmill.jobs.answers import get_top_words_for_class, list_page, get_statistics
from moodmill.operators import partitioning
from moodmill.operators.filters import DayRange
from moodmill.operators.listing import PageRequest, build_page_index, sample_per_class
from moodmill.operators.requests import process_listing_requests, process_stats_requests
from moodmill.schemas import PREDICTIONS, QUERY_REQUESTS
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    document,
    create_dataframe,
    collect_tuples,
    write_parquet,
)

MARCH_RANGE = DayRange(date(2026, 3, 1), date(2026, 3, 31))
STORED_DOCUMENTS = [
    document(
        10,
        prediction="negativo",
        text_clean="b a",
        ingested_at=parse_timestamp("2026-03-31T23:59:59.999999"),
    ),
    document(
        11,
        prediction="negativo",
        text_clean="c c",
        ingested_at=parse_timestamp("2026-04-01"),
    ),
    document(12, prediction="negativo", ingested_at=parse_timestamp("2026-03-01")),
    document(13, prediction="Negativo", ingested_at=parse_timestamp("2026-03-01")),
    document(14, prediction="negativo"),
    document(15, prediction="negativo", ingested_at=parse_timestamp("2026-03-15")),
]


@pytest.fixture
def store_path(spark, path):
    return write_parquet(path("store"), PREDICTIONS, STORED_DOCUMENTS)


def test_cursor_pagination_ends_with_partial_page_then_empty_page(spark, store_path):
    pages, cursor = [], ""
    while cursor is not None:
        page = list_page(
            spark, store_path, PageRequest("negativo", MARCH_RANGE, 2, cursor.upper())
        )
        pages.append([int(item["id"], 16) for item in page["items"]])
        cursor = page["next_cursor"]
    assert pages == [[15, 12], [10], []]


def test_multi_page_fetch_matches_cursor_pagination(spark):
    documents_df = create_dataframe(spark, PREDICTIONS, STORED_DOCUMENTS)
    first_page = collect_tuples(PageRequest(limit=4).page(documents_df))
    second_page = collect_tuples(
        PageRequest(limit=4, cursor=first_page[0][-1]).page(documents_df)
    )
    expected = [(1, *row) for row in first_page] + [(2, *row) for row in second_page]
    assert_same_rows(
        collect_tuples(PageRequest(limit=4).pages(documents_df, 3)), expected
    )


def test_page_size_is_capped_at_1000(spark):
    documents_df = create_dataframe(spark, PREDICTIONS, map(document, range(1001)))
    assert PageRequest(limit=5000).page(documents_df).count() == 1000


@pytest.mark.parametrize(
    "arguments",
    [{"limit": 0}, {"limit": -1}, {"cursor": "undefined"}, {"cursor": "f" * 25}],
)
def test_invalid_page_requests_are_rejected(arguments):
    with pytest.raises(ValueError):
        PageRequest(**arguments)


@pytest.mark.parametrize("day", ["2026-02-30", "20260301", "2026-3-1", "03/04/2026"])
def test_invalid_dates_are_rejected(day):
    with pytest.raises(ValueError, match=day):
        DayRange.parse(None, day)


def test_statistics_use_inclusive_range_and_sort_by_date(spark, store_path):
    daily_counts = {"2026-03-01": 2, "2026-03-15": 1, "2026-03-31": 1}
    assert get_statistics(spark, store_path, MARCH_RANGE) == {
        "distribution": {"Negativo": 1, "negativo": 3},
        "trend": [{"date": day, "count": n} for day, n in daily_counts.items()],
    }
    assert get_statistics(spark, store_path)["trend"][0] == {"date": None, "count": 1}
    assert get_statistics(
        spark, store_path, DayRange(MARCH_RANGE.last, MARCH_RANGE.first)
    ) == {"distribution": {}, "trend": []}


def test_top_words_break_ties_alphabetically(spark, store_path):
    assert get_top_words_for_class(spark, store_path, "negativo", 2) == [
        {"word": "c", "count": 2},
        {"word": "a", "count": 1},
    ]
    assert get_top_words_for_class(spark, store_path, "negativo", 1, MARCH_RANGE) == [
        {"word": "a", "count": 1}
    ]


@pytest.mark.parametrize("page_size", [1, 3, 4])
def test_page_index_covers_each_document_once(spark, page_size):
    ids = [row["storage_id"] for row in reversed(STORED_DOCUMENTS)]
    pages = [ids[start : start + page_size] for start in range(0, len(ids), page_size)]
    cursors = [None, *(page[-1] for page in pages)]
    expected = [
        (n + 1, cursors[n], len(page), page[0], page[-1])
        for n, page in enumerate(pages)
    ]
    assert (
        sorted(
            collect_tuples(
                build_page_index(
                    create_dataframe(spark, PREDICTIONS, STORED_DOCUMENTS), page_size
                )
            )
        )
        == expected
    )


def test_review_sample_is_independent_of_row_order(spark):
    documents = [
        document(n, prediction="neutral", text_original="x") for n in range(300)
    ]
    samples = [
        sorted(
            collect_tuples(
                sample_per_class(create_dataframe(spark, PREDICTIONS, rows), 10)
            )
        )
        for rows in (documents, documents[::-1])
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 10


def compute_expected_listing(request, documents):
    request_id, _, sentiment, start, end, limit, cursor = request
    matching_ids = [
        row["storage_id"]
        for row in reversed(documents)
        if sentiment in (None, row["prediction"])
        and row["storage_id"] < (cursor or "~")
        and (
            not (start or end)
            or row["ingested_at"]
            and (start or "") <= f"{row['ingested_at']:%F}" <= (end or "~")
        )
    ][: int(limit)]
    rows = [
        (request_id, pos, "ok", storage_id, matching_ids[-1])
        for pos, storage_id in enumerate(matching_ids, 1)
    ]
    return rows or [(request_id, 0, "empty", None, None)]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**26])
def test_deep_tree_index_returns_same_pages_as_full_scan(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 10)
    rng = random.Random(2)
    timestamps = [
        None,
        *(parse_timestamp("2026-03-01") + timedelta(n) for n in range(12)),
    ]
    classes = ["negativo"] * 8 + ["neutral", None]
    documents = [
        document(
            2 * n, prediction=rng.choice(classes), ingested_at=rng.choice(timestamps)
        )
        for n in range(500)
    ]
    days = [timestamp and f"{timestamp:%F}" for timestamp in [None] * 3 + timestamps]
    requests = [
        (n, "sentiments", rng.choice(classes[-3:]), rng.choice(days), rng.choice(days))
        + (
            rng.choice(["1", "4", "50"]),
            rng.choice([None, f"{rng.randrange(1010):024x}"]),
        )
        for n in range(400)
    ]
    responses_df = process_listing_requests(
        create_dataframe(spark, QUERY_REQUESTS, requests),
        create_dataframe(spark, PREDICTIONS, documents),
        4,
        7,
    )
    assert_same_rows(
        collect_tuples(responses_df),
        [
            row
            for request in requests
            for row in compute_expected_listing(request, documents)
        ],
    )


def test_requests_to_empty_store_return_empty_responses(spark):
    requests = [
        {"request_id": 1, "endpoint": "sentiments"},
        {"request_id": 2, "endpoint": "stats"},
    ]
    requests_df = create_dataframe(spark, QUERY_REQUESTS, requests)
    empty_df = create_dataframe(spark, PREDICTIONS, [])
    assert collect_tuples(process_listing_requests(requests_df, empty_df)) == [
        (1, 0, "empty", None, None)
    ]
    assert collect_tuples(process_stats_requests(requests_df, empty_df)) == []
