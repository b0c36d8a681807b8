"""Quality rules: thresholds on text statistics, compiled into a single projection of built-in Spark functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    extract_matches,
    text_or_empty,
    unique_column_name,
    with_column_computed_once,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*\u2022\u2023\u25E6]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|\u2026)\s*+$"
REPEAT_WINDOW = 3
STOP_WORD_LANGUAGES = ("english", "french", "german", "spanish")


@dataclass(frozen=True)
class QualityRule:
    """A range check on the statistic named by ``count``, optionally divided by the one named by ``per``.

    Bounds are inclusive. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float = 0.0
    most: float = float("inf")

    def fails(self, stats: Column) -> Column:
        value = (
            F.try_divide(stats[self.count], stats[self.per])
            if self.per
            else stats[self.count]
        )
        return F.coalesce(~value.between(self.least, self.most), F.lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.25),
    QualityRule("few_letters", "n_other_chars", per="word_chars", most=0.4),
    QualityRule("shouting", "n_capitals", per="word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.6),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", most=0.5),
)


def _count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, condition)).cast("long")


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, index - 1)),
                key(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Candidates are found by hash, then verified by exact match."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = F.transform(
        _find_duplicates_by_key(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        unpack_ngram,
    )
    starts = _find_duplicates_by_key(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    positions = F.flatten(
        F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(REPEAT_WINDOW))),
        )
    )
    return (
        F.when(F.size(words) > REPEAT_WINDOW, F.size(F.array_distinct(positions)))
        .otherwise(0)
        .cast("long")
    )


def text_statistics(text: Column, stop_words: Sequence[str] | None = None) -> Column:
    """Return a struct of the counts that quality rules can reference.

    Lines are split on line feeds, and lines without words are ignored. Stop words default to Spark's lists for
    ``STOP_WORD_LANGUAGES`` and match either as given or capitalised.
    """
    if stop_words is None:
        stop_words = [
            word
            for language in STOP_WORD_LANGUAGES
            for word in StopWordsRemover.loadDefaultStopWords(language)
        ]
    # Build the predicate in SQL, since ``Column.isin`` would make several JVM calls per word.
    variants = sorted({"", *stop_words, *map(str.capitalize, stop_words)})
    is_stop_word = F.expr(
        "word -> word IN ("
        + ", ".join(f"string(x'{w.encode().hex()}')" for w in variants)
        + ")"
    )

    def build_stats(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
            count_matches(text, r"\p{Lu}").alias("n_capitals"),
            count_matches(text, r"[^\p{L}\p{M}\s]").alias("n_other_chars"),
            F.size(F.call_function("filter", words, is_stop_word))
            .cast("long")
            .alias("n_stop_words"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            _count_where(lines, lambda line: line.rlike(BULLET_LINE_PATTERN)).alias(
                "n_bullet_lines"
            ),
            _count_where(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)).alias(
                "n_cut_off_lines"
            ),
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _failed_rules(stats: Column, rules: Sequence[QualityRule]) -> Column:
    failures = F.array(*(F.when(rule.fails(stats), rule.name) for rule in rules))
    return F.array_compact(failures.cast("array<string>"))


def assess_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics``, ``failed_rules`` in rule order, and ``kept`` (no rule failed).

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows and null ids are
    preserved. Null text is treated as empty: its counts are zero and it fails the length rule. Other columns are ignored.
    """
    stats_df = with_column_computed_once(
        docs_df.select("doc_id", "text"),
        "counts",
        text_statistics(text_or_empty(), stop_words),
    )
    assessed_df = stats_df.select(
        "doc_id",
        "counts.*",
        _failed_rules(F.col("counts"), rules).alias("failed_rules"),
    )
    return assessed_df.withColumn("kept", F.size("failed_rules") == 0)


def filter_by_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, preserving all input columns."""
    stats_col = unique_column_name(docs_df, "counts")
    stats_df = with_column_computed_once(
        docs_df, stats_col, text_statistics(text_or_empty(), stop_words)
    )
    return stats_df.filter(F.size(_failed_rules(F.col(stats_col), rules)) == 0).drop(
        stats_col
    )
