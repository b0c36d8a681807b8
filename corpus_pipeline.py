"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
rows of ``docs`` with the schema unchanged, including any columns besides ``doc_id``, ``text`` and ``source``. Every
stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import bpe, jaccard, mixing, quality, toxicity
from moodmill.llm.pretokens import read_tokenizer
from moodmill.llm.queries import ENCODING_TOKENIZER, SOURCE_WEIGHTS, toxicity_model
from moodmill.llm.staging import stage
from moodmill.llm.tables import read_table, repartition_scan_if_needed


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return quality.filter_by_quality(repartition_scan_if_needed(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return toxicity.drop_toxic(
        repartition_scan_if_needed(docs), toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return jaccard.drop_near_duplicates(repartition_scan_if_needed(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3. Texts without words are dropped."""
    return mixing.apply_mix(
        mixing.plan_mix(repartition_scan_if_needed(docs), SOURCE_WEIGHTS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, as (doc_id, ids, n_tokens). Null text yields no tokens."""
    encoded = bpe.encode_texts(
        repartition_scan_if_needed(docs), read_tokenizer(ENCODING_TOKENIZER)
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
