"""The license notices in these tests are synthetic and do not apply to this code."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strataweave.llm.license_rules import SIGNATURES, Priority, Signature
from strataweave.llm.licenses import scan_licenses
from strataweave.llm.queries import license_report
from tests.llm.corpus import documents, lower_ascii, stored
from tests.support import assert_same_rows, physical_plan

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

NOTICES = {
    "This is under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU General Public License": ["gpl"],
    "Dual: GPLv2 or MPL-2.0": ["gpl-2", "mpl-2"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4"],
    "Creative Commons Attribution-ShareAlike 2.5": ["cc-by-sa-2.5"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "under the new BSD license": ["bsd-3-clause"],
    "Permission is hereby granted, free of\n * charge, to any person obtaining a copy": [
        "mit"
    ],
    "© Tous droits réservés": ["all-rights-reserved"],
    "Sie kam mit dem Zug; a gnu has no driving license, and took some artistic license.": [],
}


def base_matches_by_brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def resolved_matches_by_brute_force(words, signatures):
    hits = [
        (
            start,
            start + len(phrase) - 1,
            signature.priority,
            -signature_index,
            signature.label,
        )
        for signature_index, signature in enumerate(signatures)
        for start in range(len(words))
        if words[start : start + len(phrase := signature.pattern.split())] == phrase
    ]

    def is_contained(hit, other):
        return (
            other > hit
            if hit[:2] == other[:2]
            else other[0] <= hit[0] and hit[1] <= other[1]
        )

    def overlaps_higher_priority(hit, other):
        return other[2] > hit[2] and other[0] <= hit[1] and hit[0] <= other[1]

    outermost = [
        hit for hit in hits if not any(is_contained(hit, other) for other in hits)
    ]
    resolved = [
        hit
        for hit in outermost
        if not any(overlaps_higher_priority(hit, other) for other in outermost)
    ]
    return sorted((*hit[:2], hit[4], False) for hit in resolved)


def test_at_least_300_signatures_with_unique_patterns_and_no_capture_groups():
    assert (
        len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) >= 300
    )
    assert not any(re.compile(signature.pattern).groups for signature in SIGNATURES)


@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 20))
@given(data=st.data())
@settings(deadline=None, max_examples=10, suppress_health_check=list(HealthCheck))
def test_every_signature_match_contains_its_keyword(first, data):
    for signature in SIGNATURES[first : first + 20]:
        pattern = re.compile(signature.pattern, re.ASCII)
        assert signature.keyword in data.draw(
            st.from_regex(pattern, fullmatch=True)
        ).split(" ")


def test_notices_get_their_most_specific_labels(spark):
    scanned = sorted(scan_licenses(documents(spark, enumerate(NOTICES))).collect())
    assert dict(zip(NOTICES, (row.labels for row in scanned))) == NOTICES
    assert [scanned[i].score for i in (2, 0, 8, 6, 10)] == [0.5, 0.8, 0.95, 1.0, 0.0]


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(25)]
    signatures = [
        Signature(f"rule{i}", phrase[-1], " ".join(phrase), rng.choice(list(Priority)))
        for i, phrase in enumerate(phrases)
    ]
    texts = [rng.choices("abcd", k=length) for length in range(40)]
    scanned_df = scan_licenses(
        documents(spark, enumerate(map(", ".join, texts))), signatures
    )
    expected = [
        (doc_id, resolved_matches_by_brute_force(words, signatures))
        for doc_id, words in enumerate(texts)
    ]
    assert_same_rows(scanned_df.select("doc_id", "detections"), expected)


def test_signature_is_skipped_when_keyword_is_missing(spark):
    docs = documents(spark, [(1, "free text"), (2, "GATE: free text")])
    scanned_df = scan_licenses(docs, [Signature("found", "gate", "free text")])
    assert_same_rows(scanned_df.select("doc_id", "labels"), [(1, []), (2, ["found"])])


def test_text_with_many_notices_is_scanned_without_truncation(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, "All rights reserved. " * 20_000)])
    ).collect()
    assert (
        len(row.detections) == 20_000
        and row.detections[-1].last_word == row.n_words - 1
    )


def test_report_base_phrases_match_brute_force(spark, corpus_dir):
    rows = stored(corpus_dir, "documents", "doc_id", "text")
    report = license_report(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", physical_plan(report))
    report = report.collect()
    assert_same_rows(
        [row[:6] for row in report],
        [(doc_id, *base_matches_by_brute_force(text)) for doc_id, text in rows],
    )
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0
