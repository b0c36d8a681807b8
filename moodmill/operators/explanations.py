"""Token-level explanations for sentiment predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.classifier import SentimentModel
from moodmill.operators.features import with_bucket
from moodmill.operators.partitioning import top_n_per_group
from moodmill.sources.inputs import create_small_dataframe

EVIDENCE_TOLERANCE = 1e-9


def _tokens_with_top_classes(
    df: DataFrame, model: SentimentModel, key: str, text_col: str
) -> DataFrame:
    """Explode each text into ``token`` rows with the text's ``best`` and ``second`` class indexes.

    A text with no tokens yields one row with a null token.
    """
    scored = model.with_log_scores(
        model.featurizer.transform(df.dropna(subset=text_col), text_col)
    )
    costs = [
        F.expr(f"struct(-log_scores[{index}] AS cost, {index} AS class)")
        for index in range(len(model.labels))
    ]
    ranked = scored.select(
        key, "tokens", F.sort_array(F.array(*costs))["class"].alias("ranking")
    )
    return ranked.selectExpr(
        key,
        "ranking[0] AS best",
        "get(ranking, 1) AS second",
        "explode_outer(tokens) AS token",
    )


def _with_margin(tokens: DataFrame, model: SentimentModel) -> DataFrame:
    """Add ``margin``, one token occurrence's contribution to the log odds of the best class over the second."""
    # One row per bucket, so the broadcast size is bounded by the model's feature dimension.
    token_weights = (model.log_likelihood * model.counts.idf).T
    columns = {"bucket": range(len(token_weights)), "weights": list(token_weights)}
    weights = create_small_dataframe(
        tokens.sparkSession, columns, "bucket int, weights array<double>"
    )
    # Every bucket matches, but an inner join would add a null check that hashes each token a second time.
    weighted = with_bucket(tokens, model.featurizer.n_buckets).join(
        F.broadcast(weights), "bucket", "left"
    )
    return weighted.selectExpr(
        *tokens.columns,
        "if(token IS NULL, NULL, weights[best] - weights[second]) AS margin",
    )


def explain_texts(
    df: DataFrame, model: SentimentModel, key: str, text_col: str
) -> DataFrame:
    """Return the top two classes and the most discriminative token for each non-null text.

    ``key`` must be unique. A token's ``evidence`` is the total contribution of its occurrences to the log odds of
    ``prediction`` over ``runner_up``. Ties for ``top_token`` within ``EVIDENCE_TOLERANCE`` are broken alphabetically.
    """
    # Repartition by key once so the aggregation and windows below share a single shuffle.
    occurrences = _with_margin(
        _tokens_with_top_classes(df, model, key, text_col), model
    ).repartition(key)
    evidence = occurrences.groupBy(key, "best", "second", "token").agg(
        F.expr("count(*) * max(margin) AS evidence")
    )
    gap_to_max = F.max("evidence").over(Window.partitionBy(key)) - F.col("evidence")
    candidates = evidence.withColumn("shortfall", gap_to_max).filter(
        F.zeroifnull("shortfall") <= EVIDENCE_TOLERANCE
    )
    top_tokens = top_n_per_group(candidates, [key], ["token"], 1, "place")
    labels = F.lit(list(model.labels))
    return top_tokens.select(
        key,
        F.get(labels, "best").alias("prediction"),
        F.get(labels, "second").alias("runner_up"),
        F.when(F.isnotnull("evidence"), F.col("token")).alias("top_token"),
        "evidence",
    )
