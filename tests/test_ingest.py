import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moodmill.jobs.ingest import (
    import_bronze,
    ingest_csv,
    upsert_bronze,
    validate_bronze,
)
from moodmill.schemas import BRONZE_COMMENTS, CSV_RECORDS, DATED_COMMENTS
from moodmill.sources.bronze import BronzeTable, read_bronze
from moodmill.sources.csv_layout import restore_comment_files
from moodmill.sources.table import Table
from tests import brute_force
from tests.support import (
    TRAINING_COMMENTS,
    parse_timestamp,
    collect_column,
    list_parquet_files,
    create_dataframe,
    collect_tuples,
    write_csv,
    write_parquet,
)

NOW = parse_timestamp("2026-05-08T12:00")


def read_quarantined_records(spark, bronze_path, *extra_columns):
    quarantine_df = spark.read.parquet(f"{bronze_path}_quarantine/csv")
    return sorted(
        collect_tuples(quarantine_df, "file_name", "record_text", *extra_columns)
    )


def create_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def generate_random_record(rng):
    """Generate a CSV record of one to three fields with special characters and occasional invalid quoting."""
    fields = [
        "".join(rng.choices('ab ,"\n\r\\#\té\0', k=rng.randrange(6)))
        for _ in range(rng.randint(1, 3))
    ]
    if rng.random() < 0.2:
        return "".join(rng.choices('a ,"', k=rng.randrange(8)))
    quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    needs_quotes = [
        rng.random() < 0.5 or any(char in field for char in ',"\n\r')
        for field in fields
    ]
    return ",".join(
        pair[use_quoted] for pair, use_quoted in zip(zip(fields, quoted), needs_quotes)
    )


def test_records_round_trip_through_multipart_restore_and_ingest(spark, path):
    rng = random.Random(1)
    files = {
        name: [generate_random_record(rng) for _ in range(700)]
        for name in ("B.csv", "a.csv", "a.csv.1")
    }
    archive = [
        (name, n, text)
        for name in files
        for n, text in enumerate(["texto,etiqueta", *files[name]])
    ]
    rng.shuffle(archive)
    restore_comment_files(
        create_dataframe(spark, CSV_RECORDS, archive), path("raw"), records_per_part=64
    )
    ingest_csv(spark, path("raw"), path("bronze"))

    parsed = [
        (name, brute_force.read_record(text))
        for name in files
        for text in files[name]
        if text
    ]
    bronze_df = BronzeTable(spark, path("bronze")).read().orderBy("id")
    assert collect_tuples(bronze_df, "file_name", "texto", "sentimiento") == [
        (name, *fields) for name, fields in parsed if fields
    ]
    assert len(read_quarantined_records(spark, path("bronze"))) == sum(
        fields is None for _, fields in parsed
    )


@pytest.mark.parametrize(
    ("line_end", "split_bytes"),
    [("\n", 61), ("\r\n", 200), ("\n", 1500), ("\n", 10**8)],
)
def test_csv_parsing_is_independent_of_split_size(spark, path, line_end, split_bytes):
    rng = random.Random(4)
    # The malformed records are synthetic test data.
    lines = [generate_random_record(rng) for _ in range(300)] + [
        'five" screen,neutral',
        "a,b,c",
        "",
    ] * 5
    lines += ['"a" "b" c,"x\ninner,positivo\nend"', "sound,neutral"] * 25 + [
        '"' + "longer than a split\n" * 30 + '",x'
    ]
    rng.shuffle(lines)
    write_csv(path("raw"), "large.csv", [*lines, '"cut off'], line_end)
    ingest_csv(
        create_session_with_split_size(spark, split_bytes), path("raw"), path("bronze")
    )

    _, *records = filter(
        None,
        brute_force.split_records(Path(path("raw/large.csv")).read_bytes().decode()),
    )
    valid = [
        tuple(fields) for fields in map(brute_force.read_record, records) if fields
    ]
    assert (
        collect_tuples(
            read_bronze(spark, path("bronze")).orderBy("id"), "texto", "sentimiento"
        )
        == valid
    )
    malformed = sorted(
        ("large.csv", text) for text in records if not brute_force.read_record(text)
    )
    assert (
        read_quarantined_records(spark, path("bronze")) == malformed
        and len(valid) > 100
        and len(malformed) > 50
    )


def test_record_with_unclosed_quote_reports_its_line_count(spark, path, caplog):
    write_csv(
        path("raw"),
        "a.csv",
        ["sound,neutral", '"never closed,neutral', *["swallowed,neutral"] * 100],
    )
    assert ingest_csv(spark, path("raw"), path("bronze")) == 1
    assert [
        n_lines
        for *_, n_lines in read_quarantined_records(spark, path("bronze"), "n_lines")
    ] == [101]
    assert "Quarantined 1 malformed records of 101 lines in all" in caplog.messages


def test_each_file_is_parsed_using_its_own_header(spark, path):
    write_csv(path("raw"), "a.csv", ["positivo,swapped"], header="\ufeffetiqueta,texto")
    write_csv(
        path("raw"),
        "b.csv",
        ["extra,neutral,2026-05-01", "short", "1,2,3,4"],
        header='"Texto",etiqueta,fecha',
    )
    write_csv(
        path("raw"),
        "c.csv",
        ["7,negativo,renamed", ",,"],
        header="id,sentimiento,texto",
    )
    ingest_csv(spark, path("raw"), path("bronze"))
    assert sorted(
        collect_tuples(read_bronze(spark, path("bronze")), "id", "texto", "sentimiento")
    ) == [
        (0, "swapped", "positivo"),
        (1, "extra", "neutral"),
        (2, "short", None),
        (3, "renamed", "negativo"),
        (4, None, None),
    ]


def test_bronze_is_plain_parquet_and_unchanged_after_missing_label_column_error(
    spark, path
):
    write_csv(path("raw"), "a.csv", [f"comment {n},neutral" for n in range(10)])
    for _ in range(2):
        ingest_csv(spark, path("raw"), path("bronze"))
    write_csv(path("raw"), "b.csv", ["a comment,2026-05-01"], header="texto,fecha")
    with pytest.raises(ValueError, match="header of b.csv"):
        ingest_csv(spark, path("raw"), path("bronze"))
    for bronze in (pq.read_table(path("bronze")), spark.read.parquet(path("bronze"))):
        assert sorted(collect_column(bronze, "id")) == list(range(10))


def test_malformed_records_are_quarantined_with_source_file_name(spark, path):
    # The malformed records are synthetic test data.
    malformed = [
        '"a"b,neutral',
        "one,two,three",
        "1,2,3,4",
        'five" screen,neutral',
        'fine,"cut off',
    ]
    write_csv(path("raw"), "bad 100%+.csv", ["sound,neutral", *malformed])
    write_csv(path("raw"), "header_only.csv", [])
    assert ingest_csv(spark, path("raw"), path("bronze")) == 1
    assert read_quarantined_records(spark, path("bronze")) == [
        ("bad 100%+.csv", text) for text in sorted(malformed)
    ]


def test_ingest_handles_crlf_line_endings(spark, path):
    write_csv(
        path("raw"),
        "a.csv",
        ["plain,neutral", "", '"quoted","positivo"'],
        line_end="\r\n",
    )
    ingest_csv(spark, path("raw"), path("bronze"))
    bronze_rows = sorted(
        collect_tuples(read_bronze(spark, path("bronze")), "id", "texto", "sentimiento")
    )
    assert bronze_rows == [(0, "plain", "neutral"), (1, "quoted", "positivo")]


def test_ids_and_timestamps_are_independent_of_split_size(spark, path):
    for index, name in enumerate(["a.csv", "b.csv"]):
        write_csv(
            path("raw"),
            name,
            [f"comment {300 * index + n},neutral" for n in range(300)],
        )
    ingest_csv(
        create_session_with_split_size(spark, 1000),
        path("raw"),
        path("bronze"),
        now=NOW,
    )
    small_split_rows = sorted(collect_tuples(read_bronze(spark, path("bronze"))))
    assert [row[:2] for row in small_split_rows] == [
        (n, f"comment {n}") for n in range(600)
    ]

    ingest_csv(spark, path("raw"), path("bronze"), now=NOW)
    assert (
        sorted(collect_tuples(read_bronze(spark, path("bronze")))) == small_split_rows
    )


def test_upsert_is_idempotent(spark, path):
    import_bronze(
        create_dataframe(spark, BRONZE_COMMENTS, TRAINING_COMMENTS[:2]), path("bronze")
    )
    updates = [
        (1, "meh", None, "2026-05-01"),
        (9, "new", "neutral", "2026-05-02"),
        (None, "lost", None, "2026-05-02"),
    ]
    updates_df = create_dataframe(spark, DATED_COMMENTS, updates)
    first_outcomes = sorted(
        collect_tuples(upsert_bronze(updates_df, path("bronze")), "id", "outcome")
    )
    merged = sorted(collect_tuples(read_bronze(spark, path("bronze"))))
    assert first_outcomes == [(0, "unchanged"), (1, "updated"), (9, "inserted")]
    assert merged[1:] == [
        (1, "meh", None, TRAINING_COMMENTS[1][3]),
        (9, "new", "neutral", "2026-05-02T00:00:00"),
    ]

    assert set(
        collect_column(upsert_bronze(updates_df, path("bronze")), "outcome")
    ) == {"unchanged"}
    assert sorted(collect_tuples(read_bronze(spark, path("bronze")))) == merged
    quarantine = Table(
        spark, path("bronze_quarantine/dated"), "texto string, problem string"
    )
    assert collect_tuples(quarantine.read()) == [("lost", "missing_id")]


def test_single_row_upsert_rewrites_one_file(spark, path):
    import_bronze(
        create_dataframe(spark, BRONZE_COMMENTS, TRAINING_COMMENTS), path("bronze")
    )
    files_before = list_parquet_files(path("bronze"))
    upsert_bronze(
        create_dataframe(
            spark, DATED_COMMENTS, [(3, "corrected", "neutral", "2026-05-01")]
        ),
        path("bronze"),
    )
    changed_files = files_before ^ list_parquet_files(path("bronze"))
    assert len(changed_files) == 2 and all(
        "day=2026-04-02" in file for file in changed_files
    )
    assert sorted(collect_column(read_bronze(spark, path("bronze")), "id")) == list(
        range(8)
    )


def test_rejected_comments_are_written_to_separate_partition_with_reasons(spark, path):
    comments = [
        (0, " ! ", "Neutral", None),
        (1, "!!!", "neutral", None),
        (2, None, "mixto", None),
    ]
    bronze_path = write_parquet(path("bronze"), BRONZE_COMMENTS, comments)
    validated_df = validate_bronze(spark, bronze_path, path("checked"))
    assert sorted(collect_tuples(validated_df, "id", "reasons")) == [
        (0, []),
        (1, ["no_text"]),
        (2, ["unknown_label", "no_text"]),
    ]
    assert sorted(
        collect_column(spark.read.parquet(path("checked/accepted=false")), "id")
    ) == [1, 2]
    with pytest.raises(ValueError, match="comment 2 has the unknown label 'mixto'"):
        validate_bronze(spark, bronze_path, path("checked"), strict=True)
