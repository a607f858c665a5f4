"""Tests that tokenization and sequence packing round-trip exactly to the reference tokenizer's token ids."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_words
from tests.support import collect_rows
from waypulse.llm.documents import read_corpus_table
from waypulse.llm.packing import (
    Piece,
    pack_harmonic_bins,
    pack_documents,
    piece_lengths,
    unpack_pieces,
)
from waypulse.llm.queries import TOKENIZER_FILE, packed_pieces
from waypulse.llm.tokens import Encoder, read_tokenizer

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            *" \t\n\x0b\x1c\x85\xa0\u2003a'sİΣß1.é\u0301\u0344\u0958\u212b한\u1100\u1161🚗",
            "<|endoftext|>",
        ]
    )
).map("".join)


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_spans(spans, max_length):
    """Assert that ``(start, length)`` spans are contiguous from 0 and fit in ``max_length``; return the end offset."""
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    assert end <= max_length
    return end


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("waypulse.llm.tokens._REMEMBERED_WORDS", 300)
    encoder = Encoder(read_tokenizer(name))
    reference_encode = make_reference_encoder(name)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_size_class_determines_pieces_per_bin():
    lengths = [7, 5, 4, 6, 4, 1, 4, 3, 3, 3, 3, 5]
    bins = pack_harmonic_bins(
        (Piece(0, 0, 0, np.zeros(length)) for length in lengths), capacity=12, classes=4
    )
    assert [[len(piece.ids) for piece in pieces] for pieces in bins] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [1, 3, 3, 3],
        [5, 3],
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 60), max_size=80))
def test_full_bins_are_fixed_count_chunks_of_each_size_class(lengths):
    pieces = (
        Piece(doc_id, 0, 0, np.zeros(length)) for doc_id, length in enumerate(lengths)
    )
    bins = [
        [piece.doc_id for piece in bin_pieces]
        for bin_pieces in pack_harmonic_bins(pieces, capacity=60, classes=6)
    ]
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(
        sum(lengths[doc_id] for doc_id in bin_doc_ids) <= 60 for bin_doc_ids in bins
    )
    for count in range(1, 6):
        class_doc_ids = [
            doc_id
            for doc_id, length in enumerate(lengths)
            if 60 / (count + 1) < length <= 60 / count
        ]
        assert all(
            class_doc_ids[i : i + count] in bins
            for i in range(0, len(class_doc_ids) - count + 1, count)
        )


def test_special_token_string_encodes_to_special_id_unless_escaped(spark):
    def get_packed_tokens(**options):
        [(tokens,)] = collect_rows(
            pack_documents(docs, read_tokenizer(TOKENIZER_FILE), 1, **options), "tokens"
        )
        return np.frombuffer(tokens, "<u4").tolist()

    docs = documents(spark, [(1, "one <|endoftext|> two")])
    assert get_packed_tokens() == [
        637,
        49407,
        1237,
        1,
    ] and 49407 not in get_packed_tokens(escape_special=True)


def test_splits_piece_only_when_padding_exceeds_limit():
    assert list(piece_lengths(4096 + 1500, 2048, 16, 48)) == [2048, 2048, 1024, 476]
    assert list(piece_lengths(4096 + 1500, 2048, 16, 2048)) == [2048, 2048, 1500]
    assert all(sum(piece_lengths(length, 7, 16, 0)) == length for length in range(30))


def test_packs_every_corpus_token_exactly_once_with_low_padding(spark, data_dir):
    encode = make_reference_encoder(TOKENIZER_FILE)
    texts = collect_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        total_tokens,
        sequence_id,
        offset,
    ) in collect_rows(packed_pieces(spark, data_dir)):
        assert (checksum, total_tokens) == (
            zlib.crc32(tokens_by_doc[doc_id][start : start + length]),
            len(tokens_by_doc[doc_id]),
        )
        spans_by_doc[doc_id].append((start, length))
        spans_by_sequence[sequence_id].append((offset, length))
    assert all(
        assert_contiguous_spans(spans_by_doc[doc_id], len(tokens)) == len(tokens)
        for doc_id, tokens in tokens_by_doc.items()
    )
    assert sum(
        assert_contiguous_spans(spans, 2048) for spans in spans_by_sequence.values()
    ) > 0.97 * 2048 * len(spans_by_sequence)


def test_packs_all_edge_case_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(generate_words(3, 30_000))),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    encode = make_reference_encoder(TOKENIZER_FILE)
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    sequences = pack_documents(
        documents(spark, rows).repartition(2), tokenizer, end_id=9, capacity=64
    )
    actual = Counter(
        (doc_id, start + offset, token)
        for doc_id, start, tokens in collect_rows(
            unpack_pieces(sequences), "doc_id", "start", "tokens"
        )
        for offset, token in enumerate(np.frombuffer(tokens, "<u4").tolist())
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*encode(text), 9])
    )
    assert pack_documents(documents(spark, []), tokenizer, 9).count() == 0
