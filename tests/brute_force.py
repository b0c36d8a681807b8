"""Row-by-row, pure Python reference implementations of the text processing, classifier and metrics."""

import csv
import math
import re
from collections import Counter, defaultdict
from functools import cache

from moodmill.functions.labels import LABELS

N_BUCKETS = 16384
_MASK = 0xFFFFFFFF


def clean(text):
    filtered = "".join(
        char for char in text.lower() if re.match(r"[a-z0-9_\t-\r ]", char)
    )
    return re.sub(r"[\t-\r ]+", " ", filtered)


def tokens(text, stop_words=()):
    cleaned = clean(text)
    words = cleaned.split(" ")
    while cleaned and words and not words[-1]:
        words.pop()
    return [word for word in words if word not in stop_words]


def _rotate(value, bits):
    return (value << bits | value >> (32 - bits)) & _MASK


@cache
def bucket(token):
    """Return the token's hash bucket: the low bits of its 32-bit MurmurHash3 with seed 42."""
    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            _rotate(int.from_bytes(block, "little") * 0xCC9E2D51 & _MASK, 15)
            * 0x1B873593
            & _MASK
        )
        if len(block) == 4:
            state = (_rotate(state, 13) * 5 + 0xE6546B64) & _MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _MASK
    return state % N_BUCKETS


class Classifier:
    """Naive Bayes on TF-IDF features, fitted on dicts with ``texto`` and ``label`` keys."""

    def __init__(self, comments, stop_words=(), smoothing=1.0):
        self.stop_words = set(stop_words)
        self.smoothing = smoothing
        self.n_rows = len(comments)
        self.sizes = Counter(comment["label"] for comment in comments)
        self.doc_freq = Counter(
            index
            for comment in comments
            for index in self._term_counts(comment["texto"])
        )
        self.mass = defaultdict(Counter)
        for comment in comments:
            self.mass[comment["label"]].update(self._features(comment["texto"]))
        self.totals = {label: sum(self.mass[label].values()) for label in self.sizes}

    def _term_counts(self, text):
        return Counter(map(bucket, tokens(text, self.stop_words)))

    def _features(self, text):
        counts = self._term_counts(text).items()
        return {
            index: tf * math.log((self.n_rows + 1) / (self.doc_freq[index] + 1))
            for index, tf in counts
        }

    def _score(self, label, features):
        total = self.totals[label] + self.smoothing * N_BUCKETS
        log_likelihoods = (
            x * math.log((self.mass[label][i] + self.smoothing) / total)
            for i, x in features.items()
        )
        return math.log(self.sizes[label] + self.smoothing) + sum(log_likelihoods)

    def predict(self, text):
        """Return the most likely label and its probability."""
        features = self._features(text)
        scores = {label: self._score(label, features) for label in self.sizes}
        best_label = min(
            scores, key=lambda label: (-scores[label], -self.sizes[label], label)
        )
        return best_label, 1 / sum(
            math.exp(score - scores[best_label]) for score in scores.values()
        )

    def evaluate(self, comments):
        """Return the accuracy and weighted F1 score."""
        confusion = Counter(
            (comment["label"], self.predict(comment["texto"])[0])
            for comment in comments
        )
        weighted_f1 = 0.0
        for label in LABELS:
            n_true = sum(n for (actual, _), n in confusion.items() if actual == label)
            n_predicted = sum(
                n for (_, predicted), n in confusion.items() if predicted == label
            )
            weighted_f1 += (
                n_true * 2 * confusion[label, label] / (n_true + n_predicted)
                if n_true
                else 0
            )
        return sum(confusion[label, label] for label in LABELS) / len(
            comments
        ), weighted_f1 / len(comments)


def filter_labelled_rows(bronze_rows):
    rows = ({**row, "label": (row["sentimiento"] or "").lower()} for row in bronze_rows)
    return [row for row in rows if row["texto"] is not None and row["label"] in LABELS]


def read_record(record):
    """Parse a CSV record into (text, label), or return None if it has over two fields or malformed quoting."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    if not re.fullmatch(f"{field_pattern}(?:,{field_pattern})?", record):
        return None
    text, label = [*next(csv.reader([record], strict=True)), ""][:2]
    return text or None, label or None


def split_records(content):
    """Split CSV content into records, character by character. Only a field's leading quote starts quoting."""
    records, state = [""], "field start"
    for char in content.removesuffix("\n"):
        if state == "quoted":
            state = "after quote" if char == '"' else state
        elif char == '"' and state in ("field start", "after quote"):
            state = "quoted"
        else:
            state = "field start" if char in ",\n" else "plain"
        if char == "\n" and state != "quoted":
            records.append("")
        else:
            records[-1] += char
    return [record.removesuffix("\r") for record in records]
