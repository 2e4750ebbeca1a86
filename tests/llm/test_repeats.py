import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataweave.llm.anchors import find_anchor_runs
from strataweave.llm.burrows_wheeler import (
    build_lcp_array,
    find_first_occurrences,
    build_suffix_array,
)
from strataweave.llm.queries import repeated_passages
from strataweave.llm.repeats import RepeatSearchConfig, mark_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    stored,
)
from tests.support import assert_same_rows

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=60
).map(bytes)


def spans_by_brute_force(rows, width):
    """Return the repeated spans of each distinct row, tracking all seen windows in a set."""
    seen, spans_by_row = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (row[1] or "").encode()
        spans = spans_by_row.setdefault(row, [])
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                extends_last_span = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if extends_last_span else start, start + width)
                )
            seen.add(window)
    return spans_by_row


def assert_repeated_spans_match(spark, rows, config):
    expected = spans_by_brute_force(rows, config.min_bytes)
    marked_df = mark_repeats(documents(spark, rows), config).select(
        "doc_id", "repeated_spans"
    )
    assert_same_rows(marked_df, [(row[0], expected[row]) for row in rows])


@given(SMALL_ALPHABET_BYTES, st.integers(1, 3), st.integers(1, 40))
@settings(deadline=None)
def test_lcp_array_matches_brute_force(pattern, repetitions, limit):
    cyclic_text = pattern * repetitions
    suffix_array = build_suffix_array(cyclic_text, limit)
    prefixes = [
        (cyclic_text * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    lcp_array = build_lcp_array(
        np.frombuffer(cyclic_text, np.uint8)[suffix_array - 1], limit
    )
    assert list(lcp_array[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5), st.integers(2, 5))
@settings(deadline=None)
def test_first_occurrences_do_not_cross_fragment_boundaries(chunks, width):
    fragments = [chunk.ljust(width, b"a") for chunk in chunks]
    first_occurrences = {}
    for fragment_index, fragment in enumerate(fragments):
        for start in range(len(fragment) - width + 1):
            first_occurrences.setdefault(
                fragment[start : start + width], (fragment_index, start)
            )
    runs = zip(*find_first_occurrences(fragments, width))
    assert [
        (fragment_index, offset)
        for fragment_index, *run in runs
        for offset in range(*run)
    ] == list(first_occurrences.values())


@given(
    st.lists(SMALL_ALPHABET_BYTES | st.just(b""), min_size=1, max_size=4),
    st.integers(2, 40),
)
@settings(deadline=None)
def test_equal_windows_have_equal_anchors(chunks, width):
    texts = [*chunks, b"".join(chunks) * 2]
    runs = find_anchor_runs(texts, width)
    anchors = {}
    positions = []
    for text_index, anchor, start, n_windows, _ in zip(*runs.values()):
        for offset in range(start, start + n_windows):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + width], anchor)
                == anchor
            )
            positions.append((text_index, offset))
    counts = (len(text) - width + 1 for text in texts)
    assert positions == [
        (text_index, offset)
        for text_index, count in enumerate(counts)
        for offset in range(count)
    ]


@pytest.mark.parametrize(
    "search", [RepeatSearchConfig(), RepeatSearchConfig(100, 3, 2000)]
)
def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, as_if_large, search
):
    passage = generate_text(0, 60)
    original = generate_text(1, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        replace_random_words(original, 1, 30),
        original,
        "ab" * 51,
        "é" * 9000,
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, seed % 9)}"
        for seed in range(2, 100)
    ]
    texts += [passage[:99], "q" * 60, "q" * 60, "z" * 100, "y" * 101]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    assert_repeated_spans_match(
        spark, [*rows, *rows[:30], (None, passage), (None, passage)], search
    )


def test_short_windows_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("abc", k=rng.randint(0, 80))))
        for doc_id in range(40)
    ]
    assert_repeated_spans_match(spark, rows, RepeatSearchConfig(7, 2, 100))


def test_passage_shared_by_texts_with_same_id_is_marked_once(spark):
    rows = [(1, "A" + generate_text(0, 40)), (1, "B" + generate_text(0, 40))]
    spans = [
        row.repeated_spans for row in mark_repeats(documents(spark, rows)).collect()
    ]
    assert sorted(map(len, spans)) == [0, 1]


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    # In UTF-8, é shares its first byte with è and its second byte with ©.
    passage = generate_text(0, 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"left©{passage}èright"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[0], (2, "leftright"), *rows[3:]]
    )


def test_report_matches_brute_force(spark, corpus_dir):
    rows = stored(corpus_dir, "documents", "doc_id", "text")
    expected = []
    spans = spans_by_brute_force(rows, 100)
    for row in rows:
        remaining_bytes = bytearray(data := (row[1] or "").encode())
        for start, end in reversed(spans[row]):
            del remaining_bytes[start:end]
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                row[0],
                len(data),
                len(data) - len(remaining_bytes),
                len(spans[row]),
                digest,
            )
        )
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)
