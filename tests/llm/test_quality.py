import random
import re
from collections import Counter

from moodmill.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_prose, split_words
from tests.support import assert_same_rows, collect_column, collect_tuples


def base_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab  \n#é", k=rng.randrange(60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        generate_prose(0, 100_000),
        "again " * 50_000,
        "again " * 50_000,
    ]
    ids = [*range(len(texts) - 2), None, None]
    quality_df = assess_quality(make_corpus(spark, texts, ids))
    counts = collect_tuples(
        quality_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_same_rows(
        counts, [(doc_id, *base_counts(text)) for doc_id, text in zip(ids, texts)]
    )


def test_rules_reject_low_quality_text_and_keep_prose(spark):
    words = split_words(generate_prose(2, 200))
    # Each text is deliberately corrupted to fail the named rule.
    bad_text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "word_length": " ".join(word * 5 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(words),
        "few_letters": " ".join(f"{word} {10**8 + n}" for n, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 4),
        "repeated_lines": " ".join(words) + "\nmenu" * 9,
        "bullet_lines": "".join(f"• {word}\n" for word in words),
        "cut_off_lines": "...\n".join(words),
    }
    docs_df = make_corpus(
        spark,
        [*bad_text_by_rule.values(), " ".join(words[:50]), generate_prose(3, 5000)],
    )
    *failures, short_prose_failures, long_prose_failures = collect_column(
        assess_quality(docs_df).orderBy("doc_id"), "failed_rules"
    )
    assert (
        all(rule in failed for rule, failed in zip(bad_text_by_rule, failures))
        and short_prose_failures == long_prose_failures == []
    )
    assert_same_rows(
        collect_tuples(filter_by_quality(docs_df)),
        collect_tuples(docs_df.filter("doc_id >= 10")),
    )


def test_bounds_are_inclusive_and_zero_denominator_passes(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", most=0.5)]
    quality_df = assess_quality(
        make_corpus(spark, ["a #", "# #", None]), rules, stop_words=[]
    ).orderBy("doc_id")
    assert collect_column(quality_df, "kept") == [True, False, True]


def test_filter_runs_in_single_pass_without_shuffle_or_udfs(spark, path, capsys):
    make_corpus(spark, []).write.parquet(path("empty"))
    filtered_df = filter_by_quality(spark.read.parquet(path("empty")))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("xxhash64") == 1
        and filtered_df.count() == 0
    )
