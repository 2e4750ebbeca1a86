from collections import Counter

import pytest

import corpus_pipeline
from strataweave.session import create_local_df
from strataweave.sinks.scratch import Scratch
from tests.llm.conftest import SCHEMAS
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(9, 60)
    texts = {
        1: generate_text(1, 200),
        2: generate_text(1, 200),
        3: replace_random_words(generate_text(1, 200), 0, 2),
        4: f"{generate_text(4, 99)}.{passage}",
        5: f"{generate_text(5, 99)}!{passage}",
        6: "buy now " * 100,
        7: None,
        8: generate_text(8, 1000),
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id == 8], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = input_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["documents"])
    )
    results = []
    with Scratch(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_df.dtypes
            docs = scratch.materialize(stage(spark, docs, "unused"))
            results.append(docs.collect())

    filtered, deduplicated, without_repeats, mixed, pieces = results
    assert sorted(row.doc_id for row in filtered) == [1, 2, 3, 4, 5, 8]
    assert sorted(row.doc_id for row in deduplicated) == [1, 4, 5, 8]
    expected_texts = {
        1: texts[1],
        4: texts[4],
        5: generate_text(5, 99) + "!",
        8: texts[8],
    }
    assert {row.doc_id: row.text for row in without_repeats} == expected_texts
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert copy_counts == {1: 2, 4: 2, 5: 2, 8: 1}
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts


@pytest.mark.parametrize("corpus", ["odd_corpus_dir", "empty_corpus_dir"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, corpus):
    pieces = corpus_pipeline.run(spark, request.getfixturevalue(corpus)).collect()
    assert bool(pieces) == (corpus == "odd_corpus_dir")
    total_tokens = sum(piece.doc_tokens for piece in pieces if piece.start == 0)
    assert sum(piece.length for piece in pieces) == total_tokens
