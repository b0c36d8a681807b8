"""Training vocabulary diagnostics: feature hash collisions and out-of-vocabulary tokens in the live feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.concurrency import concurrently
from moodmill.functions.times import utc_day
from moodmill.operators.features import Featurizer, with_bucket
from moodmill.operators.partitioning import lookup_join
from moodmill.sources.scratch import materialize

HASH_WIDTHS = (12, 14, 16, 18, 20)


def build_vocabulary(labelled: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return each distinct ``token`` in the training comments with its occurrence count, ``n_uses``."""
    # A plain explode makes Spark add a filter for empty arrays, which would tokenize every text again.
    tokens = (
        featurizer.tokenize(labelled, "texto")
        .selectExpr("explode_outer(tokens) AS token")
        .dropna()
    )
    return tokens.groupBy("token").agg(F.count("*").alias("n_uses"))


def count_collisions(
    vocabulary: DataFrame, hash_widths: Sequence[int] = HASH_WIDTHS
) -> DataFrame:
    """Count hash collisions in the output of ``build_vocabulary`` for each hash width, in bits."""
    # Hash each token once at the maximum width, then mask the low bits to get the bucket for smaller widths.
    buckets = (
        with_bucket(vocabulary, 2 ** max(hash_widths))
        .withColumn("n_bits", F.explode(F.lit(list(hash_widths))))
        .groupBy("n_bits", F.expr("bucket & (shiftleft(1, n_bits) - 1) AS bucket"))
        .agg(F.count("*").alias("n_words"), F.sum("n_uses").alias("n_uses"))
    )
    return buckets.groupBy("n_bits").agg(
        F.expr("sum(n_words) AS n_words"),
        F.expr("count(*) AS n_buckets_used"),
        F.expr("sum(if(n_words > 1, n_words, 0)) AS n_colliding"),
        F.expr("sum(if(n_words > 1, n_uses, 0)) / sum(n_uses) AS colliding_share"),
    )


def unseen_tokens_per_day(
    lines: DataFrame, vocabulary: DataFrame, featurizer: Featurizer
) -> DataFrame:
    """Count out-of-vocabulary (OOV) tokens per UTC arrival day, given the output of ``build_vocabulary``.

    ``n_blind_lines`` counts lines with no in-vocabulary token, which give the model no signal to classify on.
    """
    dated = lines.filter("value IS NOT NULL").withColumn("day", utc_day("received_at"))
    tokenized, known_tokens = concurrently(
        lines.sparkSession,
        lambda: materialize(
            featurizer.tokenize(dated, "value").select("line_id", "day", "tokens")
        ),
        lambda: materialize(vocabulary.selectExpr("token", "true AS is_known")),
    )
    tokens = tokenized.selectExpr("line_id", "day", "explode_outer(tokens) AS token")
    counts_per_line = (
        lookup_join(tokens, known_tokens, ["token"], "line_id", "left")
        .groupBy("day", "line_id")
        .agg(
            F.expr("count(token) AS n_tokens"),
            F.expr("count(token) - count(is_known) AS n_unseen"),
        )
    )
    daily_totals = counts_per_line.groupBy("day").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("sum(n_tokens) AS n_tokens"),
        F.expr("sum(n_unseen) AS n_unseen"),
        F.expr("count_if(n_tokens = n_unseen) AS n_blind_lines"),
    )
    oov_tokens = (
        tokens.select("day", "token")
        .dropna()
        .distinct()
        .join(known_tokens, "token", "left_anti")
    )
    distinct_oov_counts = oov_tokens.groupBy("day").agg(
        F.count("*").alias("n_new_words")
    )
    return daily_totals.join(distinct_oov_counts, "day", "left").selectExpr(
        "day",
        "n_lines",
        "n_tokens",
        "n_unseen",
        "coalesce(n_new_words, 0) AS n_new_words",
        "n_blind_lines",
        "try_divide(n_unseen, n_tokens) AS unseen_rate",
    )
