import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm import language_model, parcels, perplexity
from moodmill.llm.batches import hash_strings
from moodmill.llm.language_model import fit_language_model
from moodmill.llm.perplexity import score_texts
from moodmill.llm.seating import KeyedRandomGenerator, PitmanYor
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ascii_lower,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, collect_column, collect_tuples


def tokens(text):
    return [*split_words(ascii_lower(text)), ""]


def chained(seed, n_words=60):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < n_words:
        word_ids.append((7 * word_ids[-1] + rng.choice([1, 2, 3])) % 50)
    return " ".join(f"w{word_id}" for word_id in word_ids)


TRAINING = [
    *map(chained, range(150)),
    *EDGE_CASE_TEXTS,
    generate_prose(0, 3000),
    "over and " * 2000,
]


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit a model with a small broadcast vocabulary and a fan-out that forces a two-stage shuffle."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "COMMON_WORDS", 20)
        patch.setattr(parcels, "FAN_OUT", 3)
        return fit_language_model(make_corpus(spark, TRAINING), burn_in=1, samples=2)


def seating_arrangements(model):
    """Yield each Gibbs sample's table counts per (context, word) and parent table counts per word."""
    words = sorted({word for text in TRAINING for word in tokens(text)})
    hashes = (hash_strings(pa.array(words)) | np.uint64(2**63)).view(np.int64)
    word_by_code = dict(zip(model.setting.codes().encode(hashes), words))
    word_stats = parcels.unpack_all(model.words.toArrow(), model.word_fields).T
    singleton_bigrams = parcels.unpack_all(model.single.toArrow(), 2).T
    repeated_bigrams = parcels.unpack_all(model.repeated.toArrow(), model.dish_fields).T
    for sample_index in range(model.n_seatings):
        tables = Counter(
            {
                (word_by_code[context], word_by_code[word]): 1
                for context, word in singleton_bigrams
            }
        )
        tables.update(
            {
                (word_by_code[row[0]], word_by_code[row[1]]): row[3 + sample_index]
                for row in repeated_bigrams
            }
        )
        yield tables, Counter(
            {word_by_code[row[0]]: row[4 + 3 * sample_index] for row in word_stats}
        )


def make_reference_predictor(model, tables, parent_tables):
    """Build the reference Pitman-Yor predictive probability function from the training texts and one sample."""
    bigram_counts = Counter(
        bigram for text in TRAINING for bigram in pairwise(["", *tokens(text)])
    )
    context_counts = Counter()
    tables_by_context = Counter()
    tables_by_word = Counter()
    for (context, word), count in bigram_counts.items():
        assert 1 <= tables[context, word] <= count
        context_counts[context] += count
        tables_by_context[context] += tables[context, word]
        tables_by_word[word] += tables[context, word]
    assert all(
        1 <= parent_tables[word] <= count for word, count in tables_by_word.items()
    )
    (d, a), (d0, a0) = (
        (level.discount, level.strength)
        for level in (model.setting.contexts, model.setting.parent)
    )
    base_mass = (a0 + d0 * parent_tables.total()) / (len(tables_by_word) + 1)
    total_tables = tables_by_word.total()

    def probability(context, word):
        parent_prob = (tables_by_word[word] - d0 * parent_tables[word] + base_mass) / (
            a0 + total_tables
        )
        discounted_count = bigram_counts[context, word] - d * tables[context, word]
        return (
            discounted_count + (a + d * tables_by_context[context]) * parent_prob
        ) / (a + context_counts[context])

    assert sum(
        probability("w1", word) for word in [*tables_by_word, "unknown"]
    ) == pytest.approx(1)
    return probability


def test_scores_match_reference_implementation(spark, fitted, monkeypatch):
    monkeypatch.setattr(perplexity, "HOT_DISHES", 200)
    predictors = [
        make_reference_predictor(fitted, *sample)
        for sample in seating_arrangements(fitted)
    ]
    counts = Counter(word for text in TRAINING for word in tokens(text))
    n_tokens = counts.total()

    def compute_expected(text):
        words = tokens(text)
        unigram_score = sum(
            math.log10((counts[word] + 0.1) / (n_tokens + 0.1 * (len(counts) + 1)))
            for word in words
        )
        score = sum(
            math.log10(np.mean([p(*bigram) for p in predictors]))
            for bigram in pairwise(["", *words])
        )
        return (
            len(words),
            sum(word in counts for word in words),
            unigram_score,
            score,
            10 ** (-score / len(words)),
        )

    texts = [
        *TRAINING,
        generate_prose(1, 20_000),
        "never seen",
        "twice W1",
        "twice W1",
        "no id",
    ]
    ids = [*range(len(texts) - 3), -1, -1, None]
    assert fitted.setting.n_tokens == n_tokens and len(predictors) == 2
    scored_df = score_texts(make_corpus(spark, texts, ids), fitted)
    assert_same_rows(
        collect_tuples(scored_df),
        [(doc_id, *compute_expected(text)) for doc_id, text in zip(ids, texts)],
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, fitted):
    words = chained(1000, 500).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    original, shuffled = collect_column(
        score_texts(make_corpus(spark, texts), fitted).orderBy("doc_id"), "perplexity"
    )
    assert original < 6 and shuffled > 50


def test_scoring_shuffles_tokens_once(spark, fitted, capsys):
    totals_df = perplexity._totals_by_row(
        make_corpus(spark, ["w1 w8"]).selectExpr("doc_id AS row", "text"), fitted
    )
    totals_df.collect()
    totals_df.explain()
    assert "ReusedExchange [shard" in capsys.readouterr().out


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_corpus(spark, []), burn_in=0, samples=1)
    assert collect_tuples(score_texts(make_corpus(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(make_corpus(spark, []), model).count() == 0


def log_stirling(customers, discount):
    row = [0.0]
    for count in range(1, customers):
        existing_table_terms = [
            value + math.log(count - discount * tables)
            for tables, value in enumerate(row, 1)
        ]
        row = np.logaddexp([*existing_table_terms, -math.inf], [-math.inf, *row])
    return np.array(row)


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.3), (40, 5), (256, 80), (900, 0.5), (900, 12), (900, 300)],
)
def test_sampled_table_counts_follow_conditional_distribution(customers, rate):
    tables = np.arange(1, customers + 1)
    logits = log_stirling(customers, 0.8) + tables * math.log(rate)
    weights = np.exp(logits - logits.max())
    mean = np.average(tables, weights=weights)
    draws = PitmanYor(0.8, 1).draw_tables(
        np.full(20_000, customers),
        np.full(20_000, rate),
        KeyedRandomGenerator(np.arange(20_000)),
    )
    assert draws.mean() == pytest.approx(mean, rel=0.02)
    assert draws.var() == pytest.approx(
        np.average((tables - mean) ** 2, weights=weights), rel=0.1
    )


def test_gibbs_sampler_converges_to_exact_posterior():
    process = PitmanYor(0.6, 1.5)
    customers = (4, 3)
    parent_probs = (0.7, 0.2)
    chains = np.arange(40_000)

    def compute_weight(table_counts):
        new_table_factor = math.prod(
            process.strength + process.discount * n for n in range(sum(table_counts))
        )
        word_stats = zip(customers, table_counts, parent_probs)
        return new_table_factor * math.prod(
            math.exp(log_stirling(c, process.discount)[t - 1]) * p**t
            for c, t, p in word_stats
        )

    exact = {
        table_counts: compute_weight(table_counts)
        for table_counts in product(range(1, 5), range(1, 4))
    }
    tables = np.ones((2, len(chains)), int)
    for sweep in range(12):
        new_table_rates = process.draw_opening_rates(
            tables.sum(axis=0), KeyedRandomGenerator(chains, sweep)
        )
        for word_id, (count, prob) in enumerate(zip(customers, parent_probs)):
            tables[word_id] = process.draw_tables(
                np.full(len(chains), count),
                new_table_rates * prob,
                KeyedRandomGenerator(chains, sweep, word_id),
            )
    observed = Counter(map(tuple, tables.T.tolist()))
    assert all(
        abs(observed[key] / len(chains) - weight / sum(exact.values())) < 0.01
        for key, weight in exact.items()
    )


def test_pack_unpack_round_trips_int64_values():
    values = [
        0,
        1,
        2**24 - 3,
        2**24 - 2,
        2**24 - 2,
        2**24 - 1,
        2**24,
        -1,
        -1,
        5,
        -1,
        2**63 - 1,
        -(2**63),
    ]
    for array in (np.array([values, values[::-1]]), np.empty((3, 0), np.int64)):
        assert np.array_equal(parcels.unpack(parcels.pack(array)), array)
