"""Mix sources to target weights by Pareto order sampling, using only built-in functions.

A source whose target is ``r`` times its word count contributes ``floor(r)`` guaranteed copies of every document. To
fill the remainder, each document gets an inclusion probability and a deterministic uniform draw, and is ranked by the
odds of the draw divided by the odds of inclusion (Rosén, 1997). The sample is the prefix of that ranking whose size
is closest to the remaining word count, so the sample size is fixed rather than random.

Only the cutoff rank of each source has to be computed. Texts are never sorted, and each source is aggregated in rank
bands, so no task processes more than roughly the square root of a source's document count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.draws import DEFAULT_SEED, random_fraction
from moodmill.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    with_column_computed_once,
)
from moodmill.operators.numbering import with_position
from moodmill.operators.partitioning import lookup_join
from moodmill.sources.scratch import materialize

# Word count at which a document's default preference is 0.5.
REFERENCE_DOC_WORDS = 500


def _source_key(source: Column) -> Column:
    """Build a non-null key that sorts sources by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _with_size_and_preference(
    docs: DataFrame, preference: Column | None, seed: int
) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        _source_key(F.col("source")).alias("source_key"),
        text_or_empty().alias("text"),
        random_fraction(F.xxhash64("doc_id", "text"), "mix", seed).alias("draw"),
        (F.lit(None) if preference is None else preference)
        .cast("double")
        .alias("given"),
    )
    size = F.col("size")
    raw_preference = F.coalesce("given", size / (size + REFERENCE_DOC_WORDS))
    sized_docs = with_column_computed_once(
        keyed_docs, "size", count_matches(F.col("text"), WORD_PATTERN)
    )
    return sized_docs.withColumn(
        "preference", F.greatest(F.least(raw_preference, F.lit(1.0)), F.lit(0.0))
    ).drop("text", "given")


def _compute_source_weights(
    doc_stats: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources = doc_stats.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("bands"),
        # Decimal sums are order-independent, so reruns give identical results.
        F.sum((F.col("preference") * F.col("size")).cast("decimal(24, 6)"))
        .cast("double")
        .alias("preferred_size"),
    )
    if isinstance(weights, Mapping):
        keys = F.array(
            *(_source_key(F.lit(source).cast("string")) for source in weights)
        )
        weight = F.map_from_arrays(
            keys, F.lit([float(value) for value in weights.values()])
        )[F.col("source_key")]
    else:
        sources, _ = with_position(sources, ["source_key"])
        weight = F.lit([float(value) for value in weights])[
            (F.col("position") % len(weights)).cast("int")
        ]
    return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0))).drop("position")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources (water-filling)."""
    size = F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > size * max_copies
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight.cast("decimal(28, 12)"))),
        ).first()
        next_scale = (
            (share * total_size - max_copies * (capped_size or 0))
            / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, (size * max_copies).cast("double"))
            )
        scale = next_scale


def _with_allocation(sources: DataFrame) -> DataFrame:
    size = F.greatest("source_size", F.lit(1))
    full_copies = F.floor(F.col("target") / size)
    remaining_words = F.col("target") - full_copies * size
    return sources.withColumns(
        {
            "certain": full_copies,
            "missing": remaining_words,
            "fraction": remaining_words / size,
            "mean_preference": F.col("preferred_size") / size,
        }
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _pareto_rank() -> Column:
    """Return the Pareto sampling rank, or null if there is no remainder to sample.

    Preference shifts the inclusion probability, but the expected sample size still equals the remaining word count.
    """
    fraction = F.col("fraction")
    inclusion_prob = fraction + fraction * (1 - fraction) * (
        F.col("preference") - F.col("mean_preference")
    )
    return F.try_divide(_odds(F.col("draw")), _odds(inclusion_prob))


def _preceding_word_count(order_col: str) -> Column:
    return F.sum("words").over(
        Window.partitionBy("source_key").orderBy(order_col)
    ) - F.col("words")


def _find_cutoff_ranks(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the rank of the last sampled document for each source that has a sample."""
    ranked = lookup_join(
        doc_stats.filter("size > 0"), sources, ["source_key"], "draw"
    ).withColumn("rank", _pareto_rank())
    # Ranks are nearly uniform once converted back to probabilities, so the bands are roughly equal in size.
    scaled_rank = F.col("rank") * _odds(F.col("fraction"))
    ranked = ranked.filter("rank >= 0").withColumn(
        "band", F.floor(scaled_rank / (1 + scaled_rank) * F.col("bands"))
    )

    bands = ranked.groupBy("source_key", "band", "missing").agg(
        F.sum("size").alias("words"), F.max("rank").alias("top")
    )
    previous_max_rank = F.lag("top").over(
        Window.partitionBy("source_key").orderBy("band")
    )
    cutoff_bands = materialize(
        bands.withColumns(
            {"before": _preceding_word_count("band"), "previous_top": previous_max_rank}
        )
        .filter("before < missing AND missing <= before + words")
        .select("source_key", "band", "before", "previous_top")
    )
    candidates = (
        lookup_join(ranked, cutoff_bands, ["source_key", "band"], "draw")
        .groupBy("source_key", "rank", "missing", "before", "previous_top")
        .agg(F.sum("size").alias("words"))
    )
    is_closer_to_target = F.col("before") + _preceding_word_count("rank") + F.col(
        "words"
    ) / 2 <= F.col("missing")
    cutoffs = candidates.withColumn(
        "end",
        F.when(is_closer_to_target, F.col("rank")).otherwise(F.col("previous_top")),
    )
    return cutoffs.groupBy("source_key").agg(F.max("end").alias("last_rank"))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row as a ``document`` struct, with its ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts. ``share`` of the total word count is allocated across sources by ``weights``: either a
    mapping by name (unlisted sources get weight 0) or a sequence cycled over the sources in code point order, null
    last. Each source is capped at ``max_copies`` times its size, and the excess is redistributed to the others. Each
    source ends up within half a document of its target. A higher ``preference`` (0 to 1) makes a document more likely
    to be sampled; where it is null, longer texts are preferred.

    A null source is treated as its own source. Null and empty texts have size 0 and are never selected. Rows with the
    same id and text tie, and are selected or skipped together as one document. The result does not depend on
    partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies < 1:
        raise ValueError(
            "a mix needs weights and a share that are not negative, and must allow one copy"
        )
    docs_with_stats = _with_size_and_preference(docs, preference, seed)
    doc_stats = materialize(docs_with_stats.drop("document"))
    sources = _with_allocation(
        _with_targets(
            materialize(_compute_source_weights(doc_stats, weights)), share, max_copies
        )
    )
    source_plan = materialize(
        sources.join(_find_cutoff_ranks(doc_stats, sources), "source_key", "left")
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("long")
    ).otherwise(0)
    planned_docs = lookup_join(docs_with_stats, source_plan, ["source_key"], "draw")
    return planned_docs.select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result into the mixed corpus by repeating each original row ``copies`` times."""
    return plan.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )
