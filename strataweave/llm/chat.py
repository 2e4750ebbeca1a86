"""Convert a chat event log into training text with a loss mask, using only built-in functions.

The log has the columns `conv_id`, `turn` (the message's position in its conversation), `seq` (the
event order), `kind`, `role` and `text`. The event kinds are:

- 'open' starts a message with a role and optional text;
- 'delta' appends streamed text;
- 'edit' replaces the text and 'regenerate' restarts it; both have the same effect on the output;
- 'delete' removes the message, unless it is later opened, edited or regenerated.

Conversations are split into *parts* with a bounded number of turns, so a long conversation never
has to fit in a single task. The log is shuffled once, by conversation and part.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataweave.llm.columns import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

# Escapes are applied in this order and undone in reverse. Every special token starts with `<|`.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_RESET_EVENTS = ("open", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")


def _escape(text: Column, escapes: tuple) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])), escapes, text
    )


def unescape(text: Column) -> Column:
    """Unescape a role or message text taken from the formatted output."""
    return _escape(
        text, tuple((escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES))
    )


def replay_events(log: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay events into final messages: `conv_id`, `part`, `turn`, last non-null `role`, `text`.

    Redelivered events are deduplicated and unknown kinds are ignored. Ties on `seq` are ordered
    resets first, then by kind, role and text; a null `seq` sorts first. Null texts and roles become
    empty strings. A null `conv_id` or `turn` is treated as a regular key value. Superseded events
    are dropped before aggregation, so a message only needs memory for its final text.
    """
    part = F.floor(F.col("turn").cast("decimal(20, 0)") / turns_per_part).cast("long")
    events = (
        log.filter(F.col("kind").isin("delta", *_RESET_EVENTS))
        .select(
            "conv_id",
            "turn",
            "seq",
            "kind",
            "role",
            null_to_empty("text").alias("text"),
        )
        .withColumn("part", part)
        .repartition(*_PART_KEY)
        .distinct()
    )
    message_window = Window.partitionBy(*_PART_KEY, "turn")
    is_delta = F.col("kind") == "delta"
    ordered_window = message_window.orderBy("seq", is_delta, "kind", "role", "text")
    full_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active_events = (
        events.withColumn("step", F.row_number().over(ordered_window))
        .withColumn(
            "last_reset",
            F.max(F.when(~is_delta, F.struct("step", "kind"))).over(full_frame),
        )
        .withColumn("speaker", F.last("role", ignorenulls=True).over(full_frame))
        .filter(F.col("step") >= F.zeroifnull("last_reset.step"))
        .filter(~F.col("last_reset.kind").eqNullSafe("delete"))
    )
    text_chunks = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    messages = active_events.groupBy(
        *_PART_KEY, "turn", null_to_empty("speaker").alias("role")
    )
    return messages.agg(F.array_join(text_chunks, "").alias("text"))


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render `formatted` text and `loss_spans` per `conv_id` and `part`, in turn order, nulls last.

    Each turn is `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline. Roles
    and texts are escaped to prevent turn injection. Each span holds the zero-based `start` and the
    `length`, in code points, of one `trained_role` message text. Concatenating the parts in order
    gives the full conversation.
    """
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    body = _escape(F.col("text"), _TEXT_ESCAPES)
    part_window = Window.partitionBy(*_PART_KEY).orderBy(F.asc_nulls_last("turn"))
    end = F.sum(F.length("written")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = messages.select(
        *_PART_KEY,
        "turn",
        "role",
        F.concat(header, body, F.lit(TURN_END)).alias("written"),
        F.length(body).alias("length"),
    ).withColumn("start", (end - len(TURN_END) - F.col("length")).cast("int"))
    rendered_turns = F.sort_array(F.collect_list(F.struct("start", "written")))[
        "written"
    ]
    span = F.when(F.col("role") == trained_role, F.struct("start", "length"))
    return turns.groupBy(*_PART_KEY).agg(
        F.array_join(rendered_turns, "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def format_chats(log: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay and render an event log. Conversations with no remaining messages are omitted."""
    return render_messages(replay_events(log, turns_per_part))


def parse_turns(formatted_col: str) -> Column:
    """Parse formatted text into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(rendered: Column) -> Column:
        role_and_text = F.split(
            F.left(rendered, F.length(rendered) - len(TURN_END)), "\n", 2
        )
        role = unescape(role_and_text[0])
        text = unescape(role_and_text[1])
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted_col, re.escape(TURN_START)), ""), parse_turn
    )


def extract_masked_texts(formatted_col: str, spans_col: str) -> Column:
    """Extract the unescaped text of each loss span, in order."""
    return F.transform(
        spans_col,
        lambda span: unescape(
            F.substring(formatted_col, span["start"] + 1, span["length"])
        ),
    )


def audit_chats(parts: DataFrame) -> DataFrame:
    """Parse and checksum each formatted conversation for reconciliation against its source.

    Returns `n_turns`, `turns_sha256` (of role, newline, text, newline per turn), `loss_chars` and
    `loss_sha256` (of all loss span text), and `formatted_chars`. A digest cannot be combined from
    parts, so unlike formatting, this requires each conversation's text to fit in a single row.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_part = F.struct(
        F.isnull("part").alias("is_last"),
        "part",
        F.array_join(lines, "").alias("turns"),
        F.array_join(extract_masked_texts("formatted", "loss_spans"), "").alias("loss"),
    )
    conversations = (
        parts.withColumn("turns", parse_turns("formatted"))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
