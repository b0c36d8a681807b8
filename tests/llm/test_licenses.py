import random
import re

import pytest

from moodmill.llm.license_templates import BASE_TEMPLATES, TEMPLATES, LicenseTemplate
from moodmill.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, ascii_lower, generate_prose
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_dicts,
    collect_tuples,
)

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def find_phrase_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    candidates = (
        (label, start, phrase)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
    )
    return len(words), [
        (label, start)
        for label, start, phrase in candidates
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(5)
    fragments = [
        "cc",
        "CC-BY",
        "by",
        "General Public",
        "public",
        "license",
        "all_rights",
        "reserved.",
        "é",
        "cc\xa0by",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
        generate_prose(0, 50_000) + " All\nrights reserved",
        "cc by",
        "cc by",
    ]
    ids = [*range(len(texts) - 2), None, None]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            [(match["label"], match["start"]) for match in row["matches"]],
        )
        for row in collect_dicts(
            scan_licenses(make_corpus(spark, texts, ids), BASE_TEMPLATES)
        )
    ]
    assert_same_rows(
        actual,
        [(doc_id, *find_phrase_matches(text)) for doc_id, text in zip(ids, texts)],
    )


def test_detects_templates_individually_and_combined(spark):
    texts = [
        f"{generate_prose(n, 80)} {template.wording} {generate_prose(-n, 80)}"
        for n, template in enumerate(TEMPLATES)
    ]
    *individual_rows, combined_row = collect_dicts(
        scan_licenses(make_corpus(spark, [*texts, " ".join(texts)])).orderBy("doc_id")
    )
    assert all(
        template.label in row["labels"] and row["score"] == 1
        for template, row in zip(TEMPLATES, individual_rows)
    )
    assert combined_row["labels"] == sorted({template.label for template in TEMPLATES})


def test_fuzzy_match_requires_key_phrases(spark):
    [notice] = [
        template.wording
        for template in TEMPLATES
        if "without restriction" in template.key_phrases
    ]
    edited = notice.replace("free of charge, ", "").replace(
        "any person", "every legal person"
    )
    texts = [
        edited,
        notice.replace("without restriction", "with restriction"),
        generate_prose(1, 3000) + " public license",
    ]
    matched, *unmatched = collect_tuples(
        scan_licenses(make_corpus(spark, texts)).orderBy("doc_id"), "labels", "score"
    )
    assert (
        matched[0] == ["mit"] and 0.5 < matched[1] < 1 and unmatched == [([], 0.0)] * 2
    )


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert collect_column(scan_licenses(make_corpus(spark, [])), "doc_id") == []
    with pytest.raises(ValueError):
        scan_licenses(make_corpus(spark, []), [LicenseTemplate("x", "copyright")])
