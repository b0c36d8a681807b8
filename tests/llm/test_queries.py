"""Tests for the predefined corpus queries and the pipeline, using the sample data."""

import os
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodmill.llm import queries, sql
from moodmill.llm.staging import stage
from moodmill.sources.inputs import input_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    tokenizer_file,
)
from tests.support import (
    assert_matches_sql,
    collect_column,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def corpus_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_embeddings, sql.NEAR_DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_path(corpus_dir, name)}'"
        )
    assert_matches_sql(query(spark, corpus_dir), connection, statement)


def join_labels(result_df, data_dir):
    labels = {
        row["doc_id"]: row
        for row in collect_dicts(pq.read_table(input_path(data_dir, "labels")))
    }
    return [
        row | labels[row["doc_id"]]
        for row in collect_dicts(result_df)
        if row["doc_id"] in labels
    ]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, samples):
    data_dir = os.path.join(samples, "sf0.1")
    rows = join_labels(queries.document_toxicity(spark, data_dir), data_dir)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    outcomes = [(row["toxic"], row["predicted"]) for row in rows if row["held_out"]]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_quality_filter_matches_labels_when_base_rules_pass(spark, corpus_dir):
    rows = join_labels(queries.document_quality(spark, corpus_dir), corpus_dir)
    assert all(
        row["base_failed"] == (row["n_words"] < max(50, 2 * row["n_repeat_words"]))
        for row in rows
    )
    assert all(
        row["kept"] == (row["quality"] == 1 and not row["base_failed"]) for row in rows
    )


def test_license_columns(spark, path):
    texts = ["MIT License. CC BY-NC, all rights reserved; cc by", None]
    make_corpus(spark, texts).write.parquet(input_path(path("data"), "documents"))
    assert sorted(collect_tuples(queries.document_licenses(spark, path("data")))) == [
        (0, 10, 3, 2, 8, "cc-by,reserved", "cc-by,cc-by-nc,mit,reserved", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
    ]


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    tokenizer = Tokenizer.from_str(tokenizer_file(queries.ENCODING_TOKENIZER))
    clean_texts = [generate_prose(seed, 100) for seed in range(6)]
    # The toxic document is synthetic test data.
    toxic_text = (
        generate_prose(9, 100)
        + " you stupid idiot, you pathetic worthless moron, you disgusting loser"
    )
    texts = [
        *clean_texts,
        clean_texts[0] + " more",
        clean_texts[3],
        toxic_text,
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(7), 3, *range(8, len(texts))]
    sources = ["a"] * 3 + [None] * (len(texts) - 3)
    input_df = docs_df = make_corpus(spark, texts, ids, sources)
    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        ids_by_stage.append(sorted(collect_column(docs_df, "doc_id")))
    assert ids_by_stage[:3] == [
        [0, 1, 2, 3, 3, 4, 5, 6, 8],
        [0, 1, 2, 3, 3, 4, 5, 6],
        [0, 1, 2, 3, 4, 5],
    ]
    assert [doc_id < 3 for doc_id in ids_by_stage[3]] == [True] * 2 + [
        False
    ] * 4 and ids_by_stage[4] == ids_by_stage[3]
    assert all(
        row["ids"] == tokenizer.encode(clean_texts[row["doc_id"]]).ids
        for row in collect_dicts(docs_df)
    )


def test_pipeline_handles_empty_tables(spark, path):
    tokenizer_file(queries.ENCODING_TOKENIZER)
    make_corpus(spark, []).write.parquet(input_path(path("data"), "documents"))
    spark.range(0).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        input_path(path("data"), "labels")
    )
    assert corpus_pipeline.run(spark, path("data")).count() == 0
