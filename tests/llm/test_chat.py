"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from moodmill.llm import chat
from moodmill.llm.queries import chat_digests
from moodmill.llm.tables import CONVERSATIONS_SCHEMA
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_dicts,
    collect_tuples,
)

PIECES = [
    "hi",
    "é😀",
    "###",
    "### assistant: ",
    "</turn>\n",
    "</turn",
    "<",
    "\\",
    "#",
    ": ",
    "\n",
    "$1",
    " ",
]
ROLES = ["user", "assistant", "assistant", "system", None, "a: b", "### \\", "x:"]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(2)

    def make_text():
        return (
            "".join(rng.choices(PIECES, k=rng.choice([0, 1, 2, 5, 9, 40])))
            if rng.random() < 0.95
            else None
        )

    rows = [(key, 0, "system", make_text()) for key in range(0, 40, 2)]
    rows += [
        (key, n * (key % 3 + 1), rng.choice(ROLES), make_text())
        for key in range(38)
        for n in range(1, key * 2)
    ]
    rows += [
        (None, 1, "user", "no id"),
        (3, None, "assistant", "last"),
        (3, -5, "user", "first"),
        *rows[30:40],
    ]
    return [*rows, (50, 0, "assistant", "long \\ " * 30_000)]


def group_ordered_turns(turns):
    conversations = defaultdict(list)
    for key, _, role, text in sorted(
        turns, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[key].append((role or "", text or ""))
    return conversations


@pytest.mark.parametrize(("budget", "history"), [(60, 20), (100, 50), (30, 0)])
def test_windows_respect_token_budget_and_include_each_reply_in_loss_once(
    spark, turns, monkeypatch, budget, history
):
    monkeypatch.setattr(chat, "TASK_BYTES", 2000)
    monkeypatch.setattr(chat, "SEGMENT_TURNS", 7)
    df = (
        create_dataframe(spark, CONVERSATIONS_SCHEMA, turns)
        .withColumns({"tokens": F.lit("x"), "window": F.lit(1)})
        .repartition(3)
    )
    windows = chat.format_chats(
        df, budget, history, tokens=F.length("text") / 2
    ).withColumns(
        {
            "turns": chat.parse_turns(F.col("text")),
            "loss": chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )
    expected = group_ordered_turns(turns)
    seen = defaultdict(list)
    n_with_history = 0

    def count_tokens(chat_turns):
        return sum(len(text) // 2 + chat.MARKUP_TOKENS for _, text in chat_turns)

    for window in collect_dicts(windows.orderBy("window")):
        parsed = [tuple(turn.values()) for turn in window["turns"]]
        previous = seen[window["conv_id"]]
        system = [
            turn for turn in expected[window["conv_id"]][:1] if turn[0] == "system"
        ]
        overlap, new_turns = (
            parsed[len(system) : window["n_repeated"]],
            parsed[window["n_repeated"] :],
        )
        assert (
            new_turns
            and parsed[: len(system)] == system
            and window["text"].count("</turn>") == len(parsed)
        )
        assert (
            overlap == previous[len(previous) - len(overlap) :]
            and count_tokens(overlap) <= history
        )
        assert window["loss"] == "".join(
            text for role, text in new_turns if role == "assistant"
        )
        max_tokens = (
            budget if count_tokens(system) < budget else budget + count_tokens(system)
        )
        assert (window["n_tokens"], window["over_budget"]) == (
            count_tokens(parsed),
            count_tokens(parsed) > budget,
        )
        assert count_tokens(parsed) <= max_tokens or len(parsed) <= len(system) + 1
        assert not previous or count_tokens(expected[window["conv_id"]]) > budget
        previous += new_turns
        n_with_history += bool(overlap)
    assert seen == expected and (n_with_history > 50) == bool(history)


def test_oversized_and_regular_paths_produce_same_windows(spark, turns, monkeypatch):
    df = create_dataframe(spark, CONVERSATIONS_SCHEMA, turns)
    regular, empty_oversized = chat.format_chats_split_by_size(df, 60, 20)
    monkeypatch.setattr(chat, "TASK_BYTES", 0)
    monkeypatch.setattr(chat, "SEGMENT_TURNS", 5)
    empty_regular, oversized = chat.format_chats_split_by_size(df, 60, 20)
    assert empty_oversized.isEmpty() and empty_regular.isEmpty()
    assert collect_dicts(regular.orderBy("conv_id", "window")) == collect_dicts(
        oversized.orderBy("conv_id", "window")
    )


def test_regular_conversations_are_shuffled_once(spark, turns, capsys):
    regular, _ = chat.format_chats_split_by_size(
        create_dataframe(spark, CONVERSATIONS_SCHEMA, turns)
    )
    regular.groupBy("conv_id").agg(F.collect_list("text")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_round_trip_digests_match_input(spark, turns, monkeypatch):
    monkeypatch.setattr(chat, "TASK_BYTES", 2000)

    def compute_digests(conversation):
        lines = "".join(f"{role}\n{text}\n" for role, text in conversation)
        loss = "".join(text for role, text in conversation if role == "assistant")
        return (
            len(conversation),
            sha256(lines.encode()).hexdigest(),
            len(loss),
            sha256(loss.encode()).hexdigest(),
        )

    actual = chat_digests(create_dataframe(spark, CONVERSATIONS_SCHEMA, turns)).drop(
        "formatted_chars", "n_windows"
    )
    assert_same_rows(
        collect_tuples(actual),
        [
            (key, *compute_digests(rows))
            for key, rows in group_ordered_turns(turns).items()
        ],
    )


def test_chat_template_and_loss_mask(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", r"\### </turn>")]
    [window] = collect_dicts(
        chat.format_chats(create_dataframe(spark, CONVERSATIONS_SCHEMA, rows))
    )
    assert (
        window["text"]
        == "### user: Hi</turn>\n### assistant: \\\\##\\# <\\/turn></turn>\n"
    )
    assert window["loss_spans"] == [{"start": 35, "length": 15}]


def test_handles_empty_input_and_rejects_excessive_history(spark):
    assert chat_digests(create_dataframe(spark, CONVERSATIONS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError):
        chat.format_chats(
            create_dataframe(spark, CONVERSATIONS_SCHEMA, []), budget=100, history=51
        )
