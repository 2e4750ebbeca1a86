import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strataweave.llm.differencing import balance_partitions, pack
from strataweave.llm.packing import PackingConfig, assemble_sequences, pack_documents
from strataweave.llm.queries import packed_pieces, load_word_vocabulary
from strataweave.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"aB7.,' \n\x1c ̸́=İΣß😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(load_word_vocabulary().definition)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_word_vocabulary())


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_differencing_matches_known_partitions():
    assert [load for load, _ in balance_partitions([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_partitions([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    assert [len(pack([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)] == [2, 3]
    assert len(pack([6] * 50, 10)) == 50


@given(st.lists(st.integers(1, 50), max_size=80))
def test_each_item_is_packed_exactly_once_within_capacity(sizes):
    windows = pack(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_assembled_sequences_decode_to_original_documents(spark):
    vocabulary = Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(30))]
    config = PackingConfig(capacity=32, end_id=50256, pool_pieces=10)
    pieces_df = pack_documents(documents(spark, enumerate(texts)), vocabulary, config)
    sequences = assemble_sequences(pieces_df, config.capacity).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").reshape(32) for row in sequences
    }
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        ids_by_doc[piece.doc_id] += ids_by_sequence[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    decoded = Tokenizer.from_str(vocabulary.definition).decode_batch(
        list(ids_by_doc.values())
    )
    assert decoded == [text or "" for text in texts]


def test_report_packs_each_token_exactly_once(spark, corpus_dir, tokenizer):
    expected = []
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece_tokens), zlib.crc32(piece_tokens), len(ids))
            )
    pieces = packed_pieces(spark, corpus_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= 1.03 * sum(lengths) / 2048 + 2
