"""Detect licences with a positional index of rare words, using only built-in functions and no shuffle.

The index stores the positions of each template's words with the highest inverse document frequency (IDF) across
templates. Each indexed word in a document votes for the start offsets it implies for its templates. An offset with at
least two votes is a candidate, and becomes a match if the key phrases and enough template words are found around it.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.expressions import (
    typed_literal,
    let,
    lower_ascii,
    extract_matches,
    text_or_empty,
)
from moodmill.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 8
# Maximum number of words an edited notice may extend past either end of its template.
SLACK = 8

_POSTINGS_TYPE = "map<string, array<struct<template: int, position: int>>>"
_PROFILES_TYPE = (
    "array<struct<label: string, length: int, slack: int, phrases: array<string>, "
    "words: array<struct<word: string, share: double>>>>"
)


def _words(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


class TemplateIndex:
    """Inverted index of each template's rarest words, plus the template profiles used to verify candidates."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        template_words = [_words(template.wording) for template in templates]
        if min(map(len, template_words), default=0) < 2:
            raise ValueError("there must be templates, each of two words or more")
        doc_freq = Counter(word for words in template_words for word in set(words))
        idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        self.postings = defaultdict(list)
        self.profiles = []
        for template_id, (template, words) in enumerate(zip(templates, template_words)):
            # Break IDF ties in favour of longer words, which are rarer in ordinary prose.
            by_rarity = sorted(
                enumerate(words), key=lambda entry: (-idf[entry[1]], -len(entry[1]))
            )
            for position, word in by_rarity[:INDEXED_WORDS]:
                self.postings[word].append(
                    {"template": template_id, "position": position}
                )
            self.profiles.append(self._profile(template, words, idf))

    @staticmethod
    def _profile(
        template: LicenseTemplate, words: list[str], idf: dict[str, float]
    ) -> dict:
        distinct_words = sorted(set(words))
        total_idf = sum(idf[word] for word in distinct_words)
        return {
            "label": template.label,
            "length": len(words),
            "slack": SLACK if template.key_phrases else 0,
            "phrases": [
                f" {' '.join(_words(phrase))} "
                for phrase in template.key_phrases or [template.wording]
            ],
            "words": [
                {"word": word, "share": idf[word] / total_idf}
                for word in distinct_words
            ],
        }

    def candidates(self, words: Column) -> Column:
        """Return the sorted (start, template) pairs that get votes from at least two indexed words in the document."""
        postings = typed_literal(self.postings, _POSTINGS_TYPE)

        def get_votes(position: Column) -> Column:
            return F.transform(
                postings[words[position]],
                lambda posting: F.struct(
                    (position - posting["position"]).alias("start"),
                    posting["template"].alias("template"),
                ),
            )

        def find_repeated_votes(votes: Column) -> Column:
            def is_second_occurrence(vote: Column, index: Column) -> Column:
                return (vote == F.get(votes, index - 1)) & ~vote.eqNullSafe(
                    F.get(votes, index - 2)
                )

            return F.filter(votes, is_second_occurrence)

        hit_positions = F.array_compact(
            F.transform(
                words,
                lambda word, position: F.when(word.isin(*self.postings), position),
            )
        )
        return let(
            F.sort_array(F.flatten(F.transform(hit_positions, get_votes))),
            find_repeated_votes,
        )

    def verified(self, words: Column, candidate: Column) -> Column:
        """Return the candidate as a match scored by IDF-weighted word overlap, or null if a key phrase is missing."""
        profile = typed_literal(self.profiles, _PROFILES_TYPE)[candidate["template"]]
        start = candidate["start"]
        window_start = F.greatest(start - profile["slack"], F.lit(0))
        window_words = F.slice(
            words,
            window_start + 1,
            start + profile["length"] + profile["slack"] - window_start,
        )

        def match_passage(passage: Column) -> Column:
            def add_word_weight(acc: Column, entry: Column) -> Column:
                return acc + F.when(
                    passage.contains(_pad_with_spaces(entry["word"])), entry["share"]
                ).otherwise(0.0)

            match = F.struct(
                profile["label"].alias("label"),
                F.greatest(start, F.lit(0)).cast("long").alias("start"),
                F.least(start + profile["length"], F.size(words))
                .cast("long")
                .alias("end"),
                F.round(
                    F.aggregate(profile["words"], F.lit(0.0), add_word_weight), 6
                ).alias("score"),
            )
            return F.when(
                F.forall(profile["phrases"], lambda phrase: passage.contains(phrase)),
                match,
            )

        return let(_pad_with_spaces(F.array_join(window_words, " ")), match_passage)


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def match_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``matches``, ``labels`` and the best ``score`` (0 if none) per row.

    Each match is (label, start, end, score), with zero-based word offsets and an exclusive end. Matches are sorted by
    start. A notice with inserted or deleted words may match at several nearby offsets. ASCII case and punctuation are
    ignored. Each row is scanned independently and in full, so duplicate rows and null ids are preserved. Null text is
    treated as empty. Other columns are ignored.
    """
    index = TemplateIndex(templates)

    def scan_words(words: Column) -> Column:
        verified = F.transform(
            index.candidates(words), lambda candidate: index.verified(words, candidate)
        )
        matches = F.filter(verified, lambda match: match["score"] >= min_score)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    scanned = docs.select(
        "doc_id",
        F.inline(
            F.array(
                let(
                    extract_matches(lower_ascii(text_or_empty()), LICENSE_WORD_PATTERN),
                    scan_words,
                )
            )
        ),
    )
    best_score = F.coalesce(F.array_max("matches.score"), F.lit(0.0))
    return scanned.withColumns(
        {"labels": match_labels(F.col("matches")), "score": best_score}
    )
