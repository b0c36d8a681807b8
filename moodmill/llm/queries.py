"""Predefined queries, each applying one corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import (
    bpe,
    chat,
    embeddings,
    jaccard,
    licenses,
    mixing,
    quality,
    token_counts,
    toxicity,
)
from moodmill.llm.language_model import fit_language_model
from moodmill.llm.license_templates import BASE_TEMPLATES
from moodmill.llm.perplexity import score_texts
from moodmill.llm.pretokens import read_tokenizer
from moodmill.llm.tables import held_out, read_documents, read_table

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a Jaccard threshold of 0.75."""
    return jaccard.jaccard_components(read_documents(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the held-out fold."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~held_out(TOXICITY_FOLDS)
    )
    return toxicity.fit_toxicity(
        toxicity.labelled_texts(read_documents(spark, data_dir), train_labels_df)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the 20% held out from training."""
    scored_df = toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents over the 512-token context limit."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir), read_tokenizer(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a language model fit on 90% of the corpus."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs_df.filter(~is_held_out))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.setting.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's word-level BPE token ids and of the decoded text."""
    encoded_df = bpe.encode_texts(
        read_documents(spark, data_dir),
        read_tokenizer(ENCODING_TOKENIZER),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at a cosine threshold of 0.95, its component, and if deduplication keeps it."""
    return embeddings.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it fails a base rule, and whether it passes all rules."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the match positions of the three base templates."""
    base_matches = F.filter(
        "matches",
        lambda match: match["label"].isin(
            [template.label for template in BASE_TEMPLATES]
        ),
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(licenses.match_labels(base_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def _compute_digests(windows_df: DataFrame) -> DataFrame:
    def concat_windows(field: str) -> Column:
        return F.array_join(F.col("windows")[field], "")

    turns = F.filter(
        chat.parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = chat.extract_loss_text(F.col("text"), F.col("loss_spans"))
    parsed_window = F.struct(
        "window", F.array_join(lines, "").alias("lines"), loss_text.alias("loss")
    )
    aggregated_df = (
        windows_df.withColumn("turns", turns)
        .select(
            "conv_id",
            parsed_window.alias("window"),
            F.size("turns").alias("n"),
            F.length("text").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("window")).alias("windows"),
            F.sum("n").alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
        )
    )
    return aggregated_df.select(
        "conv_id",
        "n_turns",
        F.sha2(concat_windows("lines"), 256).alias("turns_sha256"),
        F.length(concat_windows("loss")).cast("long").alias("loss_chars"),
        F.sha2(concat_windows("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").cast("long").alias("n_windows"),
    )


def chat_digests(conversations_df: DataFrame) -> DataFrame:
    """Format conversations, then parse the turns and loss text back out of the windows and hash them.

    SHA-256 has no partial aggregation, so unlike formatting, this audit collects each conversation into a single row.
    """
    regular_df, oversized_df = chat.format_chats_split_by_size(conversations_df)
    return _compute_digests(regular_df).unionByName(_compute_digests(oversized_df))
