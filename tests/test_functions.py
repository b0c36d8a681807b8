import re
import sys
import unicodedata
from datetime import date, timedelta

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from moodmill.functions.draws import random_fraction, random_time
from moodmill.functions.labels import hand_label
from moodmill.functions.loose_json import (
    as_number,
    as_number_map,
    as_whole_number,
    parse_json_object,
)
from moodmill.functions.storage_ids import generate_storage_id
from moodmill.functions.text import (
    clean_ad_hoc_text,
    clean_text,
    fold_accents,
    mentions,
    split_tokens,
    remove_stop_words,
)
from moodmill.functions.times import (
    format_iso_timestamp,
    parse_day,
    parse_time,
    utc_day,
    utc_week,
)
from tests import brute_force
from tests.odd_rows import TEXTS
from tests.support import (
    parse_timestamp,
    collect_column,
    create_dataframe,
    collect_tuples,
)


@pytest.fixture
def check(spark):
    """Assert that a string column function maps each key of a dict to its expected value."""

    def assert_maps(column_fn, expected):
        input_df = create_dataframe(
            spark, "text string", [(text,) for text in expected]
        )
        assert (
            dict(
                collect_tuples(
                    input_df, "text", column_fn(F.col("text")).alias("result")
                )
            )
            == expected
        )

    return assert_maps


def test_clean_text_removes_special_characters_without_trimming(check):
    expected = {
        "Pésimo AÑO!": "psimo ao",
        "Don't": "dont",
        "x - y_z": "x y_z",
        " hi ! ": " hi ",
        "! !": " ",
    }
    check(clean_text, {**expected, "!!!": "", "a\tb\x0bc d": "a b cd", None: None})


def test_clean_text_is_idempotent(check):
    check(
        lambda text: clean_text(clean_text(text)),
        {text: brute_force.clean(text) for text in TEXTS if text},
    )


def test_clean_ad_hoc_text_trims_without_collapsing_whitespace(check):
    check(
        clean_ad_hoc_text,
        {"  So  GOOD!\t ": "so  good", "! a\tb !": " a\tb ", "K": "", None: None},
    )


def test_fold_accents_matches_nfd_for_all_decomposable_characters(check):
    characters = filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    expected = {
        char: brute_force.clean(unicodedata.normalize("NFD", char))
        for char in characters
    }
    check(lambda text: clean_text(fold_accents(text)), expected)


def test_split_tokens_matches_mllib_tokenizer(spark):
    texts_df = create_dataframe(
        spark,
        "text string",
        [(text,) for text in ("", " ", "  ", " a b ", "a  b  ", "a")],
    )
    tokens_df = Tokenizer(inputCol="text", outputCol="theirs").transform(texts_df)
    assert collect_column(
        tokens_df.withColumn("ours", split_tokens(F.col("text"))), "ours"
    ) == collect_column(tokens_df, "theirs")


def test_remove_stop_words_handles_special_characters_and_keeps_duplicate_tokens(spark):
    stop_words = ["it's", "a\\b", "${x}", "😡", ""]
    df = create_dataframe(
        spark, "tokens array<string>", [(["good", *stop_words, "good", "its"],)]
    )
    assert collect_tuples(df, remove_stop_words("tokens", stop_words)) == [
        (["good", "good", "its"],)
    ]
    assert collect_tuples(df, remove_stop_words("tokens", [])) == collect_tuples(df)


def test_mentions_are_lowercased_and_keep_their_prefix(check):
    check(
        mentions,
        {
            "@Ab_1, #ab_1 @AB_1 x@é ##y": ["@ab_1", "#ab_1", "#y"],
            "none": [],
            None: None,
        },
    )


def test_hand_label_is_case_insensitive_but_rejects_padding(check):
    check(
        hand_label,
        {
            "Positivo": "positivo",
            "NEUTRAL": "neutral",
            " neutral": None,
            "": None,
            None: None,
        },
    )


def test_parse_time_defaults_to_utc_without_offset(check):
    valid = {
        "2026-03-08T02:30:00": parse_timestamp("2026-03-08T02:30"),
        "2026-03-08 02:30": parse_timestamp("2026-03-08T02:30"),
        "2026-03-08": parse_timestamp("2026-03-08"),
        "2026-05-01T00:00:00.25Z": parse_timestamp("2026-05-01T00:00:00.25"),
        "2026-05-01T21:00:00-05:00": parse_timestamp("2026-05-02T02:00"),
    }
    invalid = [
        "",
        "now",
        "epoch",
        "2026",
        "31/03/2026 10:15",
        "2026-02-30T10:00:00",
        "2026-04-11T25:61:00",
        None,
    ]
    check(parse_time, valid | dict.fromkeys(invalid))


def test_parse_day_accepts_only_valid_iso_dates(check):
    invalid = [
        "2026-02-29",
        "2026-3-1",
        " 2026-03-01",
        "2026-03-01\n",
        "2026-03-01T00:00:00",
        "0000-01-01",
        None,
    ]
    check(parse_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_days_and_weeks_start_at_utc_midnight(check):
    sunday = "2026-03-01T23:59:59.999999"
    monday = "2026-03-02T00:00:00"
    pre_epoch = "1969-12-31T23:59:59.5"
    expected_days = {
        sunday: date(2026, 3, 1),
        monday: date(2026, 3, 2),
        pre_epoch: date(1969, 12, 31),
    }
    check(lambda text: utc_day(parse_time(text)), expected_days)
    check(
        lambda text: utc_week(parse_time(text)),
        {sunday: date(2026, 2, 23), monday: date(2026, 3, 2)},
    )


def test_timestamps_round_trip_through_iso_format(check):
    timestamps = [
        "2026-03-08T02:30:00",
        "2026-05-01T00:00:00.000010",
        "1969-12-31T23:59:59.500000",
        None,
    ]
    check(
        lambda text: format_iso_timestamp(parse_time(text)),
        {ts: ts for ts in timestamps},
    )


def test_parse_json_object_requires_a_single_complete_object(check):
    # The malformed documents are synthetic test data.
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        "{\"a\": 'b'}",
    ]
    malformed += [
        "7",
        '""',
        '"a"',
        "true",
        "[]",
        "{},{}]}",
        '{},{"_end_of_document":1}',
        '{},{"_end_of_document":1}]',
    ]
    valid = ["{}", ' {"a": {"b": [1, "}"]}}\n', '{"a": 1, "a": 2}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    check(lambda text: parse_json_object(text, ["a"]).isNotNull(), expected)


def test_numeric_parsing_is_strict(check):
    check(
        as_number,
        {"0.5": 0.5, "5e-05": 5e-05, "-1": -1.0, "1d": None, "NaN": None, "": None},
    )
    check(
        as_whole_number,
        {
            "12": 12,
            "12.0": 12,
            "1e3": 1000,
            str(2**63 - 1): 2**63 - 1,
            "2.5": None,
            "1e30": None,
        },
    )
    check(
        as_number_map,
        {
            '{"a": 1, "b": "0.5", "c": null, "d": [1]}': {"a": 1.0, "b": 0.5},
            "[1]": None,
            "{}": {},
        },
    )


def test_random_fraction_depends_only_on_key_seed_and_purpose(spark):
    def collect_fractions(n_partitions, purpose, seed):
        df = spark.range(0, 2000, 1, n_partitions)
        return dict(
            collect_tuples(df, "id", random_fraction("id", purpose, seed).alias("draw"))
        )

    baseline = collect_fractions(1, "split", 42)
    assert baseline == collect_fractions(7, "split", 42)
    assert baseline != collect_fractions(
        1, "split", 43
    ) and baseline != collect_fractions(1, "time", 42)
    assert sum(fraction < 0.8 for fraction in baseline.values()) == pytest.approx(
        1600, abs=72
    )


def test_random_time_covers_range_at_second_precision(spark):
    end_time = parse_timestamp("2026-05-08T12:00")
    timestamps = collect_column(
        spark.range(500).select(random_time("id", end_time, 90, 42).alias("time")),
        "time",
    )
    assert end_time - timedelta(90) <= min(timestamps) and max(timestamps) <= end_time
    assert max(timestamps) - min(timestamps) >= timedelta(80) and not any(
        ts.microsecond for ts in timestamps
    )


def test_storage_ids_are_unique_across_concurrent_writes_and_time_ordered(spark):
    first, second, later = (
        collect_column(spark.range(100), generate_storage_id(1.8e9 + delay))
        for delay in (0, 0, 0.01)
    )
    assert len({*first, *second}) == 200 and max(first + second) < min(later)
    assert all(re.fullmatch("[0-9a-f]{24}", storage_id) for storage_id in first)
