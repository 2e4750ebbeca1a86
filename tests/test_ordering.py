import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from strataweave.operators import sequences
from strataweave.operators.nesting import Embedding, embed, paginate_embedding
from strataweave.operators.ranking import (
    latest_per_key,
    top_k_of_copies,
    top_k_per_group,
)
from strataweave.operators.sequences import (
    number_in_order,
    number_within_key,
    with_previous_value,
)
from strataweave.session import create_local_df
from tests.support import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def events():
    """Return randomly ordered (key, seq, value) tuples with sequence gaps and one hot key."""
    rng = random.Random(3)
    seq_numbers = rng.sample(range(-300, 300), 200)
    return [
        (rng.choice("aaabc"), seq, rng.choice([None, None, "x", "y"]))
        for seq in seq_numbers
    ]


@pytest.fixture
def rows(spark, events):
    return create_local_df(spark, events, "key string, seq bigint, value string")


def group_by_key(events):
    return {
        key: list(group)
        for key, group in groupby(sorted(events), lambda event: event[0])
    }


def test_number_in_order_spans_partitions(as_if_large, rows, events):
    numbered_df = number_in_order(rows, ["key", "seq"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [
        (n, *event) for n, event in enumerate(sorted(events), start=1)
    ]


def test_number_in_order_caps_partitions_to_keep_file_names_sortable(
    rows, events, monkeypatch
):
    monkeypatch.setattr(sequences, "NAMEABLE_RANGES", 3)
    numbered_df = number_in_order(rows, ["key", "seq"])
    assert numbered_df.rdd.getNumPartitions() == 3
    assert numbered_df.collect() == [
        (n, *event) for n, event in enumerate(sorted(events), start=1)
    ]


def test_number_within_key_is_consecutive_across_ranges(rows, events):
    expected = [
        (*e, n)
        for group in group_by_key(events).values()
        for n, e in enumerate(group, start=1)
    ]
    assert_same_rows(number_within_key(rows, "key", "seq", range_width=16), expected)


def test_previous_value_forward_fills_across_all_null_ranges(rows, events):
    expected = []
    for group in group_by_key(events).values():
        previous = None
        for event in group:
            expected.append((*event, previous))
            previous = event[2] or previous
    result_df = with_previous_value(
        rows, "key", "seq", "before", F.col("value"), range_width=4
    )
    assert_same_rows(result_df, expected)


def test_latest_per_key_returns_entire_latest_row(rows, events):
    expected = [(*group[-1], len(group)) for group in group_by_key(events).values()]
    assert_same_rows(
        latest_per_key(rows, "key", "seq", versions=F.count("*")), expected
    )


def test_top_k_of_copies_expands_only_returned_rows(spark):
    counts_df = create_local_df(
        spark, [("b", 10**15), ("a", 2), ("c", 1)], "name string, copies bigint"
    )
    top_k_df = top_k_of_copies(counts_df, "copies", ["name"], 3)
    assert top_k_df.collect() == [(1, "a"), (2, "a"), (3, "b")]


def test_top_k_per_group_applies_limit_before_shuffle(rows):
    _, before_shuffle = physical_plan(top_k_per_group(rows, "key", ["seq"], 3)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_embed_preserves_order_nulls_and_parents_without_children(spark, rows, events):
    parents_df = create_local_df(spark, [("a",), ("b",), ("lonely",)], "id string")
    values = Embedding("values", rows, "key", "seq", F.col("value"))
    records = Embedding(
        "records", rows.filter("seq > 200"), "key", "seq", F.struct("seq")
    )
    expected = [
        (
            key,
            [value for _, _, value in group],
            [(seq,) for _, seq, _ in group if seq > 200],
        )
        for key, group in group_by_key(events).items()
        if key != "c"
    ]
    assert_same_rows(
        embed(parents_df, "id", values, records), [*expected, ("lonely", None, None)]
    )


def test_pagination_preserves_all_elements(spark, rows, events):
    parents_df = create_local_df(spark, [("a",), ("lonely",)], "id string")
    values = [event[2] for event in group_by_key(events)["a"]]
    expected = [
        ("a", start // 7 + 1, values[start : start + 7])
        for start in range(0, len(values), 7)
    ]
    embedding = Embedding("values", rows, "key", "seq", F.col("value"))
    assert_same_rows(
        paginate_embedding(parents_df, "id", embedding, page_size=7), expected
    )
