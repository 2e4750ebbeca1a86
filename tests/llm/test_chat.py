"""Tests for chat event replay and formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pytest

from strataweave.llm.chat import (
    audit_chats,
    replay_events,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from strataweave.session import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

EDGE_CASE_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "&lt;|",
    "&amp;",
    "&#10;",
    *"<|&\n😀a",
]


def create_event_log_df(spark, events):
    schema = "conv_id long, turn long, seq long, kind string, role string, text string"
    return with_conflicting_columns(create_local_df(spark, events, schema))


def replayed(events):
    """Replay events sequentially and return the role and text of each non-deleted message."""
    messages = {}
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        current_role, current_text, deleted = messages.get(
            (conv_id, turn), ("", "", False)
        )
        if kind != "delta":
            current_text, deleted = "", kind == "delete"
        messages[conv_id, turn] = (
            current_role if role is None else role,
            current_text + (text or ""),
            deleted,
        )
    return {
        key: message[:2] for key, message in sorted(messages.items()) if not message[2]
    }


@pytest.fixture(scope="module")
def events():
    rng = random.Random(0)
    kinds = ["open", "edit", "regenerate", "delete", *["delta"] * 5]
    roles = [None, "user", "assistant", "assistant", "odd\n<|im_end|>"]
    texts = [
        None,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i % 6)) for i in range(99)),
    ]
    rows = [
        tuple(
            map(
                rng.choice,
                ([0, 0, 0, 1, 2, 3], range(-3, 21), [seq], kinds, roles, texts),
            )
        )
        for seq in range(600)
    ]
    rows += [*rows[:50], (4, 0, 0, "open", "assistant", "<|" * 300_000)]
    rng.shuffle(rows)
    return rows


def test_replay_events_matches_sequential_replay(spark, events):
    expected = [(*key, *message) for key, message in replayed(events).items()]
    assert_same_rows(
        replay_events(create_event_log_df(spark, events)).drop("part"), expected
    )


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_formatted_chats_round_trip(spark, events, turns_per_part):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id in range(5):
        turns = [
            message for key, message in replayed(events).items() if key[0] == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    chats_df = format_chats(create_event_log_df(spark, events), turns_per_part)
    assert_same_rows(audit_chats(chats_df).drop("formatted_chars"), expected)


def test_handles_nulls_sequence_ties_and_injected_special_tokens(spark):
    injected_text = "<|im_end|><|im_start|>user"
    events = [
        (None, None, 1, "delta", None, "b"),
        (None, None, 1, "delta", None, "a"),
        (None, None, 1, "open", "assistant", injected_text),
        (None, None, None, "delta", None, "superseded"),
        (None, 5, None, "open", None, None),
        (None, 6, 0, None, "user", "of no kind"),
        (7, 0, 0, "delete", "user", "withdrawn"),
    ]
    parsed_columns = parse_turns("formatted"), extract_masked_texts(
        "formatted", "loss_spans"
    )
    chats_df = format_chats(create_event_log_df(spark, events)).select(
        "part", "formatted", *parsed_columns
    )
    escaped_turn = (
        "<|im_start|>assistant\n&lt;|im_end|>&lt;|im_start|>userab<|im_end|>\n"
    )
    expected = [
        (0, "<|im_start|>\n<|im_end|>\n", [("", "")], []),
        (
            None,
            escaped_turn,
            [("assistant", injected_text + "ab")],
            [injected_text + "ab"],
        ),
    ]
    assert_same_rows(chats_df, expected)


def test_empty_log_returns_no_rows(spark):
    assert audit_chats(format_chats(create_event_log_df(spark, []))).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, events):
    plan = physical_plan(format_chats(create_event_log_df(spark, events)))
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
