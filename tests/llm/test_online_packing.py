import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixflock.llm import queries
from pixflock.llm.online_packing import FillHistogram, Piece, pack_online, pack_stream
from pixflock.llm.packing import best_fit
from pixflock.llm.tokens import read_tokenizer
from tests.llm.corpora import collect_multiset, edge_case_rows


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(queries.BYTE_TOKENIZER)


def reference_token_ids(tokenizer, rows):
    encodings = Tokenizer.from_str(tokenizer).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 0]) for (doc_id, _), encoding in zip(rows, encodings)
    ]


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes())
        for doc_id, length in enumerate(lengths)
    ]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def simulate_placement(level, length):
        return (fill_counts - Counter([level])) + Counter(
            [level + length] * (level + length < 12)
        )

    histogram, fill_counts = FillHistogram(12), Counter()
    for piece in make_pieces(lengths):
        feasible_levels = sorted(
            (level for level in [0, *fill_counts] if level + piece.length <= 12),
            reverse=True,
        )
        best_level = min(
            feasible_levels,
            key=lambda level: sum(
                count**2 for count in simulate_placement(level, piece.length).values()
            ),
        )
        assert bool(histogram.place(piece)) == (best_level + piece.length == 12)
        fill_counts = simulate_placement(best_level, piece.length)
        assert histogram.counts.tolist() == [fill_counts[level] for level in range(13)]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 70), max_size=60),
    st.sampled_from([1, 16, 23]),
    st.booleans(),
    st.integers(1, 9),
)
def test_each_token_is_packed_exactly_once(lengths, capacity, fill_gaps, open_windows):
    windows = list(pack_stream(make_pieces(lengths), capacity, fill_gaps, open_windows))
    pieces = [piece for window in windows for piece in window]
    window_sizes = [sum(p.length for p in w) for w in windows]
    assert all(
        p.ids == np.arange(p.start, p.start + p.length, dtype="<u4").tobytes() != b""
        for p in pieces
    )
    packed_positions = sorted(
        (p.doc_id, pos) for p in pieces for pos in range(p.start, p.start + p.length)
    )
    assert packed_positions == [
        (doc_id, pos) for doc_id, length in enumerate(lengths) for pos in range(length)
    ]
    assert max(window_sizes, default=0) <= capacity
    if fill_gaps:
        assert all(size == capacity or size.bit_count() == 1 for size in window_sizes)
    else:
        assert len(pieces) == sum(-(-length // capacity) for length in lengths)


def test_sum_of_squares_beats_best_fit_without_gap_filling():
    lengths = random.Random(0).choices([2, 3], k=6000)
    assert (
        len(list(pack_stream(make_pieces(lengths), 9, fill_gaps=False)))
        <= sum(lengths) / 9 + 5
    )
    assert len(best_fit(lengths, 9)) > sum(lengths) / 9 + 50


def test_packing_preserves_token_ids_for_edge_cases(odd_docs, tokenizer):
    packed = pack_online(odd_docs, tokenizer, capacity=64, open_windows=3)
    pieces = packed.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    expected = reference_token_ids(tokenizer, edge_case_rows())
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    assert set(get_sequence_lengths(pieces)) <= {1, 2, 4, 8, 16, 32, 64}
    assert collect_multiset(packed) == Counter(map(tuple, pieces))


def test_empty_input_returns_no_sequences(no_docs, tokenizer):
    assert pack_online(no_docs, tokenizer).count() == 0


def test_plan_has_no_shuffle(spark, data_dir, tokenizer, capsys):
    pack_online(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_query_packs_reference_token_ids_without_padding(
    spark, data_dir, given_rows, tokenizer
):
    pieces = queries.online_packing(spark, data_dir).collect()
    ids_by_doc = dict(reference_token_ids(tokenizer, given_rows))
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert all(
        length.bit_count() == 1 and length <= 1024
        for length in get_sequence_lengths(pieces)
    )
