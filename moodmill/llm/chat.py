"""Chat formatting: conversations cut into training windows of a token budget, in built-in functions.

A turn is written ``### role: text</turn>`` and a line feed. A backslash is put into every control string inside a
role or text, and before every backslash, so control strings occur only as markup and formatting can be undone.

Prefix sums place each turn on its conversation's token axis, which is divided into equal cells. The turns that start
in a cell are the new turns of one window; a last one that would overrun the budget gets the next window for itself.
What is left of the budget repeats the turns just before, and an opening system turn leads every window. Only new
assistant turns are under the loss mask, so each is learnt once.

A conversation is shuffled once, to the task that sums, cuts and formats it. One that is too large for a task is summed
in segments and then spread by window, with the same result.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.llm.expressions import count_matches, text_or_empty
from moodmill.llm.staging import stage
from moodmill.operators.partitioning import lookup_join

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"
# Without a tokenizer, a word or a punctuation mark counts as one token.
TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"
MARKUP_TOKENS = 4
BUDGET, HISTORY = 1024, 256
# A conversation of more bytes is oversized: it is summed in segments of so many turn numbers, in many tasks.
TASK_BYTES = 2**24
SEGMENT_TURNS = 1024

_ESCAPE_PATTERN = r"\\|(?<=##)#|(?<=<)/(?=turn>)"
_ROLE_ESCAPE_PATTERN = _ESCAPE_PATTERN + r"|(?<=:)\x20"
_TURN_SORT_KEYS = ("unnumbered", "turn", "role", "text")


def _escape(text: Column, pattern: str = _ESCAPE_PATTERN) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _prepare_turns(conversations: DataFrame, tokens: Column | None) -> DataFrame:
    """The turns with their ``tokens``; ``bytes`` is the size of an oversized conversation, and null for any other."""
    counted = (
        count_matches(text_or_empty(), TOKEN_ESTIMATE_PATTERN)
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    turns = conversations.select(
        "conv_id",
        # The key for joins: a struct equals itself even around a null id.
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (counted.cast("long") + MARKUP_TOKENS).alias("tokens"),
    )
    written = (
        F.octet_length("role")
        + F.octet_length("text")
        + len(TURN_START + ROLE_END + TURN_END)
    )
    oversized = (
        turns.groupBy("conversation")
        .agg(F.sum(written).alias("bytes"))
        .filter(F.col("bytes") > TASK_BYTES)
    )
    return lookup_join(turns, stage(oversized), ["conversation"], "turn", "left")


def _preceding_token_count(ordered: WindowSpec) -> Column:
    return F.sum("tokens").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("tokens")


def _with_token_offsets(
    rows: DataFrame, ordered: WindowSpec, system: Column
) -> DataFrame:
    """Add the tokens ``passed`` before each row, the conversation's ``total`` and its opening ``system`` turn."""
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumns(
        {
            "passed": _preceding_token_count(ordered),
            "total": F.sum("tokens").over(whole),
            "system": F.first(system).over(whole),
        }
    )


def _system_turn_or_null() -> Column:
    return F.when(F.col("role") == SYSTEM, F.struct("text", "tokens"))


def _with_offsets_by_conversation(turns: DataFrame) -> DataFrame:
    return _with_token_offsets(
        turns,
        Window.partitionBy("conv_id").orderBy(*_TURN_SORT_KEYS, "tokens"),
        _system_turn_or_null(),
    )


def _with_offsets_by_segment(turns: DataFrame) -> DataFrame:
    key = ["conversation", "segment"]
    turns = turns.withColumn(
        "segment", F.coalesce(F.expr(f"turn div {SEGMENT_TURNS}"), F.lit(2**63 - 1))
    )
    opening = F.struct(*_TURN_SORT_KEYS[:-1], _system_turn_or_null().alias("system"))
    segments = turns.groupBy(*key).agg(
        F.sum("tokens").alias("tokens"), F.min(opening).alias("first")
    )
    segments = _with_token_offsets(
        segments,
        Window.partitionBy("conversation").orderBy("segment"),
        F.col("first.system"),
    )
    return (
        turns.withColumn(
            "within",
            _preceding_token_count(
                Window.partitionBy(*key).orderBy(*_TURN_SORT_KEYS, "tokens")
            ),
        )
        .join(segments.drop("tokens", "first"), key)
        .withColumn("passed", F.col("passed") + F.col("within"))
    )


def _entry(
    start: Column, tokens: Column, role: Column, text: Column, is_new: Column
) -> Column:
    fields = {
        "start": start,
        "tokens": tokens,
        "role": role,
        "text": text,
        "is_new": is_new,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _assign_turns_to_windows(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """Each turn in the window where it is new, and in the later ones that might repeat it.

    The token axis has its zero at the end of the opening system turn, which is new in window 0.
    """
    start, tokens, room, cell_size = map(
        F.col, ("start", "tokens", "room", "cell_size")
    )
    reserved = F.coalesce("system.tokens", F.lit(0))
    on_axis = (
        placed.withColumn("start", F.col("passed") - reserved)
        .withColumn(
            "room", F.when(reserved < budget, budget - reserved).otherwise(budget)
        )
        .withColumn("cell_size", F.greatest(room - history, F.ceil(room / 2)))
    )
    is_cut = (start >= 0) & (F.col("total") - reserved > room)
    cell = F.expr("start div cell_size")
    overruns = start + tokens > cell * cell_size + room
    near_next_cell = start + room - cell_size >= (cell + 1) * cell_size
    home = F.when(is_cut, 2 * cell + overruns.cast("long")).otherwise(0)
    last = F.when(is_cut, 2 * cell + F.when(near_next_cell, 3).otherwise(1)).otherwise(
        0
    )
    entry = _entry(start, tokens, F.col("role"), F.col("text"), F.col("window") == home)
    dealt = on_axis.withColumn("window", F.explode(F.sequence(home, last)))
    return dealt.select(
        "conv_id", "window", "room", "cell_size", "system", entry.alias("entry")
    )


def _build_windows(dealt: DataFrame) -> DataFrame:
    """The turns of each window that has new ones, led by the system turn and less the history that does not fit."""
    is_new = F.col("entry.is_new")
    start = F.col("entry.start")
    gathered = dealt.groupBy("conv_id", "window", "room", "cell_size").agg(
        F.sort_array(F.collect_list("entry")).alias("offered"),
        F.first("system").alias("system"),
        F.min(F.when(is_new, start)).alias("new_start"),
        F.max(F.when(is_new, start + F.col("entry.tokens"))).alias("new_end"),
    )
    earliest = F.expr("greatest(new_start - (room - cell_size), new_end - room)")
    chosen = F.filter(
        "offered", lambda turn: turn["is_new"] | (turn["start"] >= earliest)
    )
    reserved = F.col("system.tokens")
    reminder = _entry(
        -reserved, reserved, F.lit(SYSTEM), F.col("system.text"), F.lit(False)
    )
    turns = F.when(
        F.isnotnull("system") & (F.col("window") > 0), F.array_prepend(chosen, reminder)
    ).otherwise(chosen)
    return gathered.filter("new_start IS NOT NULL").select(
        "conv_id", "window", turns.alias("turns")
    )


def _format_turn(turn: Column) -> Column:
    head = F.concat(
        F.lit(TURN_START), _escape(turn["role"], _ROLE_ESCAPE_PATTERN), F.lit(ROLE_END)
    )
    is_target = turn["is_new"] & (turn["role"] == ASSISTANT)
    return F.struct(
        head.alias("head"),
        _escape(turn["text"]).alias("body"),
        is_target.alias("is_target"),
    )


def _loss_spans(parts: Column) -> Column:
    def advance(state: Column, part: Column) -> Column:
        start = state["written"] + F.length(part["head"])
        length = F.length(part["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(
            part["is_target"], F.array_append(state["spans"], span)
        ).otherwise(state["spans"])
        return F.struct(
            (start + length + len(TURN_END)).alias("written"), spans.alias("spans")
        )

    no_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        parts, F.struct(F.lit(0).alias("written"), no_spans.alias("spans")), advance
    )["spans"]


def _format_windows(placed: DataFrame, budget: int, history: int) -> DataFrame:
    windows = _build_windows(_assign_turns_to_windows(placed, budget, history))
    written = F.transform(
        "parts", lambda part: F.concat(part["head"], part["body"], F.lit(TURN_END))
    )
    formatted = windows.withColumn("parts", F.transform("turns", _format_turn)).select(
        "conv_id",
        "window",
        F.array_join(written, "").alias("text"),
        _loss_spans(F.col("parts")).alias("loss_spans"),
        F.size(F.filter("turns", lambda turn: ~turn["is_new"])).alias("n_repeated"),
        F.aggregate(
            "turns.tokens", F.lit(0).cast("long"), lambda total, count: total + count
        ).alias("n_tokens"),
    )
    return formatted.withColumn("over_budget", F.col("n_tokens") > budget)


def format_chats_split_by_size(
    conversations: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    tokens: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The windows of ``format_chats`` as two tables: those of ordinary and those of oversized conversations.

    The first is still partitioned by ``conv_id``, so grouping it by conversation costs no further shuffle.
    """
    if not 0 <= 2 * history <= budget or budget < 1:
        raise ValueError(
            f"the history must be at most half of a positive budget, got {history} of {budget}"
        )
    turns = _prepare_turns(conversations, tokens)
    ordinary = _with_offsets_by_conversation(turns.filter("bytes IS NULL"))
    oversized = _with_offsets_by_segment(turns.filter("bytes IS NOT NULL"))
    return _format_windows(ordinary, budget, history), _format_windows(
        oversized, budget, history
    )


def format_chats(
    conversations: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    tokens: Column | None = None,
) -> DataFrame:
    """Training windows for rows of (conv_id, turn, role, text); ``tokens`` may give each text's true token count.

    Returns ``conv_id``, ``window`` (rising, with gaps), the formatted ``text``, ``loss_spans`` (start from 0 and
    length, in code points), ``n_repeated`` (how many leading turns are repeats), ``n_tokens`` and ``over_budget``.
    A window repeats at most ``history`` tokens besides the system turn. Turns are never cut, so one that is too long
    has a window over budget to itself. A system turn that fills the budget alone is not counted against it.

    Turns are ordered by number, null last, then by role and text; a repeated row is another turn. Null roles and
    texts are empty, and rows without an id form one conversation. Other columns are ignored.
    """
    ordinary, oversized = format_chats_split_by_size(
        conversations, budget, history, tokens
    )
    return ordinary.unionByName(oversized)


def parse_turns(text: Column) -> Column:
    """The (role, text) of every turn in a formatted window."""

    def parse(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_END)
        role = F.substr(
            turn, F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1
        )
        body = F.substr(turn, role_end + len(ROLE_END))
        return F.struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All that lies under a window's loss mask, unescaped."""
    pieces = F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(pieces, "")
