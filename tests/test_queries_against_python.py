"""Test queries that have no SQL equivalent against brute-force Python references and error bounds."""

import logging
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from moodmill.functions.labels import LABELS
from moodmill.plans import comments, quality, streams, training
from tests import brute_force
from tests.support import assert_same_rows, parse_timestamp, collect_tuples


@pytest.fixture(scope="module")
def stop_words(tables):
    return {row["word"].lower() for row in tables["stop_words"]}


@pytest.fixture(scope="module")
def labelled(tables):
    return brute_force.filter_labelled_rows(tables["bronze_comments"])


@pytest.fixture(scope="module")
def classified(tables):
    return [row for row in tables["predictions"] if row["prediction"] in LABELS]


@pytest.fixture(scope="module")
def accepted_records(tables):
    """Return the file name, text and label of each valid CSV record, in file order."""
    sorted_rows = sorted(
        tables["csv_records"], key=lambda row: (row["file_name"], row["record_no"])
    )
    data_rows = [row for row in sorted_rows if row["record_no"] and row["record_text"]]
    return [
        (row["file_name"], *fields)
        for row in data_rows
        if (fields := brute_force.read_record(row["record_text"]))
    ]


@pytest.fixture(scope="module")
def split(spark, data_dir, labelled):
    """Return the labelled comments split into training and test sets."""
    split_by_id = dict(
        collect_tuples(comments.train_test_split(spark, data_dir), "id", "split")
    )
    assert split_by_id.keys() == {row["id"] for row in labelled}
    return [
        [row for row in labelled if split_by_id[row["id"]] == split_name]
        for split_name in ("train", "test")
    ]


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_ingest_assigns_ids_to_valid_records_in_file_order(
    spark, data_dir, accepted_records
):
    bronze_rows = sorted(collect_tuples(comments.ingest_csv_to_bronze(spark, data_dir)))
    assert [row[:3] for row in bronze_rows] == [
        (n, *record[1:]) for n, record in enumerate(accepted_records)
    ]
    assert all(
        parse_timestamp("2026-02-07T12:00")
        <= row[3]
        <= parse_timestamp("2026-05-08T12:00")
        for row in bronze_rows
    )


def test_streaming_ingest_assigns_new_contiguous_ids(
    spark, data_dir, tables, accepted_records
):
    ingested_rows = sorted(collect_tuples(streams.stream_ingest_csv(spark, data_dir)))
    assert [
        (name, text, label) for name, _, _, text, label in ingested_rows
    ] == accepted_records
    first_id = max(row["id"] for row in tables["bronze_comments"]) + 1
    assert sorted(row[2] for row in ingested_rows) == list(
        range(first_id, first_id + len(ingested_rows))
    )
    for rows in group_rows_by(ingested_rows, lambda row: row[0]).values():
        assert [row[1] for row in rows] == list(range(1, len(rows) + 1))
        assert [row[2] for row in rows] == sorted(row[2] for row in rows)


def test_split_assigns_80_percent_of_each_class_to_training(split, labelled):
    train_counts = Counter(row["label"] for row in split[0])
    for label, n in Counter(row["label"] for row in labelled).items():
        assert abs(train_counts[label] - 0.8 * n) <= 1.6 * math.sqrt(n) + 1


def test_training_reports_holdout_metrics(spark, data_dir, split, stop_words):
    train, test = split
    metrics = brute_force.Classifier(train, stop_words).evaluate(test)
    expected = ("v1.0.0", len(train) + len(test), len(train), len(test), *metrics)
    assert_same_rows(collect_tuples(training.train_model(spark, data_dir)), [expected])


def test_holdout_predictions_use_model_fitted_on_training_rows_only(
    spark, data_dir, split, stop_words
):
    train, test = split
    classifier = brute_force.Classifier(train, stop_words)
    expected = [(row["id"], row["label"], "train", None, None) for row in train]
    expected += [
        (row["id"], row["label"], "test", *classifier.predict(row["texto"]))
        for row in test
    ]
    assert_same_rows(
        collect_tuples(training.holdout_predictions(spark, data_dir)), expected
    )


def test_cross_validation_matches_per_fold_fits(spark, data_dir, labelled, stop_words):
    results, total_f1 = [], Counter()
    for smoothing in (0.1, 0.5, 1.0, 2.0, 5.0):
        for fold, test in sorted(
            group_rows_by(labelled, lambda row: row["id"] % 5).items()
        ):
            train = [row for row in labelled if row["id"] % 5 != fold]
            accuracy, f1_score = brute_force.Classifier(
                train, stop_words, smoothing
            ).evaluate(test)
            results.append((smoothing, fold, len(test), accuracy, f1_score))
            total_f1[smoothing] += f1_score
    expected = [(*row, row[0] == max(total_f1, key=total_f1.get)) for row in results]
    assert_same_rows(
        collect_tuples(training.cross_validate_smoothing(spark, data_dir)), expected
    )


def get_week_start(iso_timestamp):
    try:
        timestamp = datetime.fromisoformat(iso_timestamp or "")
    except ValueError:
        return None
    day = (timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp).date()
    return day - timedelta(day.weekday())


def test_backtest_matches_weekly_fits(spark, data_dir, labelled, stop_words):
    rows_by_week = group_rows_by(
        labelled, lambda row: get_week_start(row["ingested_at"])
    )
    expected, train = [], []
    for week_start in sorted(filter(None, rows_by_week)):
        if train:
            metrics = brute_force.Classifier(train, stop_words).evaluate(
                rows_by_week[week_start]
            )
            expected.append(
                (week_start, len(train), len(rows_by_week[week_start]), *metrics)
            )
        train = train + rows_by_week[week_start]
    assert_same_rows(
        collect_tuples(training.weekly_backtest(spark, data_dir)), expected
    )


def test_logistic_regression_meets_naive_bayes_baseline_within_tolerance(
    spark, data_dir, labelled, stop_words, caplog
):
    caplog.set_level(logging.INFO, "moodmill")
    splits = group_rows_by(labelled, lambda row: row["id"] % 5 == 0)
    train, test = splits[False], splits[True]
    [row] = collect_tuples(training.compare_logistic_regression(spark, data_dir))
    metrics = brute_force.Classifier(train, stop_words).evaluate(test)
    assert row[:4] == pytest.approx((len(train), len(test), *metrics))
    assert all(
        actual >= baseline - 0.03 - 1 / math.sqrt(len(test))
        for actual, baseline in zip(row[4:], metrics)
    )
    assert any(
        message.startswith("Logistic regression converged")
        for message in caplog.messages
    )


def test_stream_scores_all_text_lines_with_unique_keys(
    spark, data_dir, tables, labelled, stop_words
):
    scored_rows = collect_tuples(streams.stream_score_text_lines(spark, data_dir))
    input_text = "".join(
        row["value"] + "\n"
        for row in tables["comment_stream"]
        if row["value"] is not None
    )
    classifier = brute_force.Classifier(labelled, stop_words)
    expected = [
        (line, *classifier.predict(line))
        for line in re.split(r"\r\n|\r|\n", input_text)[:-1]
    ]
    assert_same_rows([row[2:] for row in scored_rows], expected)
    assert len({row[:2] for row in scored_rows if None not in row[:2]}) == len(
        scored_rows
    )


def test_closed_daily_windows_count_all_on_time_documents(spark, data_dir, classified):
    max_event_time, on_time_counts, total_counts = (
        datetime.min + timedelta(1),
        Counter(),
        Counter(),
    )
    for row in sorted(
        (row for row in classified if row["ingested_at"]),
        key=lambda row: row["storage_id"],
    ):
        key = row["ingested_at"].date(), row["prediction"]
        total_counts[key] += 1
        on_time_counts[key] += row["ingested_at"] > max_event_time - timedelta(
            minutes=10
        )
        max_event_time = max(max_event_time, row["ingested_at"])
    rows = collect_tuples(streams.stream_closed_days(spark, data_dir))
    emitted_counts = {(day, label): n for day, label, n in rows}
    closed_keys = {
        key
        for key in total_counts
        if key[0] < (max_event_time - timedelta(minutes=10)).date()
    }
    assert len(emitted_counts) == len(rows) and emitted_counts.keys() <= closed_keys
    assert all(
        on_time_counts[key] <= emitted_counts.get(key, 0) <= total_counts[key]
        for key in closed_keys
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, classified):
    valid_rows = [
        row
        for row in classified
        if row["confidence"] is not None and 0 <= row["confidence"] <= 1
    ]
    groups = group_rows_by(
        valid_rows, lambda row: (row["model_version"] or "", row["prediction"])
    )
    summaries = collect_tuples(quality.approx_confidence_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in summaries) == sorted(groups)
    for version, label, n_docs, *quantiles in summaries:
        values = sorted(row["confidence"] for row in groups[version, label])
        assert (
            n_docs == len(values)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(values)
        )
        for prob, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            tolerance = 0.01 * n_docs + 1
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= prob * n_docs
                <= bisect_right(values, value) + tolerance
            )


def test_review_sample_is_uniform_within_each_class(spark, data_dir, classified):
    samples = group_rows_by(
        sorted(collect_tuples(quality.sample_for_review(spark, data_dir))),
        lambda row: row[0],
    )
    candidates = [row for row in classified if row["text_original"] is not None]
    for label, rows in group_rows_by(candidates, lambda row: row["prediction"]).items():
        text_by_id, sample_size = {
            row["storage_id"]: row["text_original"] for row in rows
        }, min(100, len(rows))
        ids = sorted({row[2] for row in samples[label]})
        assert len(ids) == sample_size
        expected = [
            (label, n, key, text_by_id[key], len(rows), len(rows) / sample_size)
            for n, key in enumerate(ids, 1)
        ]
        assert samples[label] == expected
        assert (
            0.3 * sample_size
            <= bisect_left(ids, sorted(text_by_id)[len(text_by_id) // 2])
            <= 0.7 * sample_size
        )


def log_loss(samples, temperature):
    scaled = [
        ({name: max(p[name], 1e-6) ** (1 / temperature) for name in LABELS}, label)
        for p, label in samples
    ]
    return sum(
        -math.log(scores[label] / sum(scores.values())) for scores, label in scaled
    ) / len(samples)


def test_fitted_temperature_minimises_log_loss(spark, data_dir, tables, labelled):
    labels = {(row["id"], row["texto"]): row["label"] for row in labelled}
    samples_by_version = defaultdict(list)
    for row in tables["predictions"]:
        label, probs = (
            labels.get((row["comment_id"], row["text_original"])),
            row["probabilities"] or {},
        )
        has_valid_probs = all(
            probs.get(name) is not None and 0 <= probs[name] <= 1 for name in LABELS
        )
        if label and has_valid_probs and row["model_version"] is not None:
            samples_by_version[row["model_version"]].append((probs, label))
    fits = collect_tuples(quality.fit_confidence_temperature(spark, data_dir))
    assert sorted(row[0] for row in fits) == sorted(samples_by_version)
    for version, n_samples, temperature, loss_before, loss_after in fits:
        rows = samples_by_version[version]
        assert (n_samples, loss_before, loss_after) == pytest.approx(
            (len(rows), log_loss(rows, 1), log_loss(rows, temperature))
        )
        nearby_temperatures = [
            min(max(temperature * factor, 0.5), 20) for factor in (0.9999, 1.0001)
        ]
        assert 0.5 <= temperature <= 20 and all(
            log_loss(rows, t) >= loss_after - 1e-13 for t in nearby_temperatures
        )
