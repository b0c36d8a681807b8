import json
from pathlib import Path

import pytest

from moodmill.cli import main
from moodmill.plans.catalog import all_queries
from moodmill.schemas import (
    BRONZE_COMMENTS,
    COMMENT_STREAM,
    DATED_COMMENTS,
    PREDICTION_BATCHES,
    PREDICTIONS,
)
from moodmill.sources.bronze import read_bronze
from moodmill.sources.models import load_model
from moodmill.streaming.dashboards import LiveWordCloud
from moodmill.streaming.monitors import IntakeHealth, NegativeAlerts, ViralBursts
from tests.support import (
    TRAINING_COMMENTS,
    parse_timestamp,
    document,
    collect_tuples,
    write_csv,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its output, expanding ``@name`` to a path under ``tmp_path``."""

    def run_command(command_line, exit_code=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
            == exit_code
        )
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out or "null")

    return run_command


def test_end_to_end_from_csv_ingest_to_queries(run, path):
    write_csv(
        path("raw"),
        "a.csv",
        ["Great service,positivo", "Awful service,negativo", "A parcel,neutral"] * 20,
    )
    Path(path("feed")).mkdir()
    Path(path("feed/lines.txt")).write_text("so awful\n")

    assert run("ingest --raw @raw --bronze @bronze --now 2020-01-02 --days-back 0") == {
        "comments": 60
    }
    assert (
        run("train --bronze @bronze --models @models --metrics @metrics")["f1_score"]
        == 1
    )
    assert run("backfill --bronze @bronze --models @models --store @store") == {
        "scored": 60
    }
    run(
        "stream --source @feed --format text --models @models --store @store --checkpoint @progress --catch-up"
    )

    [item] = run("list --store @store --sentiment negativo --limit 1")["items"]
    assert item["text_original"] == "so awful"
    assert run("stats --store @store --to 2020-01-02")["trend"] == [
        {"date": "2020-01-02", "count": 60}
    ]
    assert run("top-words negativo --store @store --words 1") == [
        {"word": "awful", "count": 21}
    ]
    assert [
        result["prediction"] for result in run("predict --models @models GREAT parcel")
    ] == ["positivo", "neutral"]


def test_train_accepts_custom_labels_and_bucket_count(spark, run, path):
    comments = [
        (n, *(("late parcel", "Delivery"), ("wrong invoice", "billing"))[n % 2], None)
        for n in range(40)
    ]
    write_parquet(path("bronze"), BRONZE_COMMENTS, comments)
    metrics = run(
        "train --bronze @bronze --models @models --metrics @metrics --labels delivery Billing --buckets 999"
    )
    assert (
        metrics["f1_score"] == 1
        and load_model(spark, path("models"), "v1.0.0").featurizer.n_buckets == 999
    )
    assert run("predict --models @models invoice")[0]["prediction"] == "billing"


def test_bronze_maintenance_commands(run, path):
    write_parquet(path("plain"), BRONZE_COMMENTS, TRAINING_COMMENTS)
    write_parquet(
        path("dated"), DATED_COMMENTS, [(7, "slow", "negativo", "2026-05-01")]
    )
    write_csv(path("raw"), "a.csv", ["A parcel,neutral"])
    assert run("import-bronze --input @plain --bronze @bronze") == {"comments": 8}
    run(
        "watch --raw @raw --bronze @bronze --checkpoint @progress --catch-up --max-bytes 1000"
    )
    assert run("merge --input @dated --bronze @bronze") == {
        "unchanged": 8,
        "updated": 1,
    }
    assert run("validate --bronze @bronze --output @checked --strict") == {
        "accepted": 8,
        "rejected": 1,
    }
    assert run("features --bronze @bronze --output @silver --fold-accents") == {
        "comments": 8
    }


def test_store_maintenance_commands(run, path):
    write_parquet(path("bronze"), BRONZE_COMMENTS, TRAINING_COMMENTS)
    write_parquet(
        path("plain"),
        PREDICTIONS,
        [document(n, text_original="x", model_version="v0") for n in (1, 2)],
    )
    write_parquet(path("batches"), PREDICTION_BATCHES, [(0, 0, "{}")])
    scoring_args = "--store @store --models @models"
    run(
        "learn --source @bronze --models @models --checkpoint @progress --catch-up --max-bytes 1000000"
    )
    assert run("import-predictions --input @plain --store @store") == {"documents": 2}
    assert run("deduplicate --store @store") == {"documents": 1}
    assert run(f"rescore --withdrawn v0 {scoring_args}") == {"scored": 1}
    assert run(
        f"backfill-days --bronze @bronze --from 2026-04-01 --to 2026-04-01 {scoring_args}"
    ) == {"scored": 2}
    assert run(f"backfill-missing --bronze @bronze {scoring_args}") == {"scored": 5}
    run("recount --store @store --output @counts")
    run("merge-counts --input @batches --output @counts")
    assert run("append --input @batches --store @store") == {"added": 1}
    assert run("compact --store @store") == {"moved": 4}
    run("export --store @store --output @export")
    run("dashboard --store @store --output @dashboard")
    assert len(list(Path(path("dashboard")).glob("panel=*"))) == 3 and any(
        Path(path("export")).glob("*.json")
    )
    assert run(
        "review --store @store --bronze @bronze --output @review --share 0.5"
    ) == {"review": 9}
    stats_before = run("stats --store @store")
    assert run("archive --store @store --archive @archive --before 2026-04-02") == {
        "archived": 2
    }
    assert run("stats --store @store --with-archive @archive") == stats_before
    assert run("withdraw --store @store --withdrawn v1.0.0") == {"removed": 6}


def test_documents_round_trip_through_orc_and_json(run, path):
    timestamps = [
        parse_timestamp("2026-04-01T23:59:59.999999"),
        parse_timestamp("2026-04-02"),
    ]
    documents = [
        document(n, ingested_at=ts, probabilities={"neutral": 1.0})
        for n, ts in enumerate(timestamps)
    ]
    write_parquet(path("plain"), PREDICTIONS, documents)
    for data_format in ("orc", "json"):
        format_args = f"--using {data_format} --id-column _id --option compression=none"
        run(
            f"publish --store @plain --to 2026-04-01 --target @{data_format} {format_args}"
        )
        assert run(
            f"import-predictions --input @{data_format} --store @store {format_args}"
        ) == {"documents": 1}
        assert run("list --store @store") == run("list --store @plain --to 2026-04-01")


def test_merge_accepts_csv_input(spark, run, path):
    Path(path("dated.csv")).write_text(
        'id,texto,sentimiento,fecha\n4,"muy ""bien"",\ngracias",positivo,2026-05-01\n'
    )
    assert run("merge --input @dated.csv --using csv --bronze @bronze") == {
        "inserted": 1
    }
    [comment] = collect_tuples(read_bronze(spark, path("bronze")))
    assert comment == (4, 'muy "bien",\ngracias', "positivo", "2026-05-01T00:00:00")


def test_stream_monitoring_commands(spark, run, path):
    write_csv(path("raw"), "a.csv", ["great,positivo", "awful,negativo"])
    write_parquet(
        path("feed"),
        COMMENT_STREAM,
        [(n, "awful", None, parse_timestamp("2026-05-01")) for n in range(10)],
    )
    counts = run("end-to-end --raw @raw --source @feed --output @work")
    assert counts == [{"day": "2026-05-01", "prediction": "negativo", "n_docs": 10}]
    run("viral --source @feed --output @viral --checkpoint @first --catch-up")
    run(
        "alerts --source @feed --models @work/models --output @alerts --checkpoint @second --catch-up"
    )
    run(
        "follow words --store @work/predictions --output @words --checkpoint @third --catch-up --max-bytes 1000"
    )
    run(
        "health --source @feed --output @health --horizon 24 --checkpoint @fourth --catch-up"
    )
    readers = {
        "viral": ViralBursts,
        "alerts": NegativeAlerts,
        "words": LiveWordCloud,
        "health": IntakeHealth,
    }
    assert [
        reader(spark, path(name)).read().count() for name, reader in readers.items()
    ] == [1, 4, 1, 1]


@pytest.mark.parametrize(
    ("command_line", "complaint"),
    [
        ("train --bronze @none --models @models --metrics @metrics", "PATH_NOT_FOUND"),
        (
            "backfill --bronze @none --models @models --store @store",
            "version v1.0.0 does not exist",
        ),
        ("import-bronze --bronze @bronze", "a path, or options"),
        (
            "export-model --models @none --pipeline @pipeline",
            "version v1.0.0 does not exist",
        ),
        ("features --bronze @none --output @silver --buckets 0", "buckets, got 0"),
        ("release --models @none --candidate v2", "version v2 does not exist"),
        (
            "retrain --bronze @none --models @none --metrics @metrics --candidate v2",
            "version v1.0.0 does not exist",
        ),
        ("compact --store @none", "no predictions table"),
        ("list --store @none --limit 0", "at least 1"),
        ("stats --store @none --from yesterday", "YYYY-MM-DD"),
    ],
)
def test_failures_exit_non_zero_with_error_message(run, command_line, complaint):
    assert complaint in run(command_line, exit_code=1)


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert all_queries().keys() <= set(capsys.readouterr().out.splitlines())


def test_catalog_query_writes_parquet(spark, run, path, data_dir):
    run(f"query label_index --data {data_dir} --output @result")
    assert spark.read.parquet(path("result")).count() == 3
