import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pixflock.llm import queries
from pixflock.llm.alignment import align_tokens, read_piece_model, score_links
from pixflock.llm.csr import CsrMatrix
from pixflock.llm.tokens import read_tokenizer
from tests.llm.corpora import collect_multiset, documents, edge_case_rows

COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CODEPOINT_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}), 256)
)


@pytest.fixture(scope="module")
def models():
    return read_tokenizer(queries.BYTE_TOKENIZER), read_piece_model(queries.PIECE_MODEL)


def tokenizer_edge_case_rows():
    return edge_case_rows() + [
        (30, "a▁b"),
        (31, " <s> </s> <unk> <0x41> 2025 "),
        (32, " "),
        (33, "﻿q�"),
    ]


def reference_tokens(models, texts):
    """Yield, for each text, the token IDs and their end byte offsets from both tokenizers."""
    tokenizer_a = Tokenizer.from_str(models[0])
    tokenizer_b = SentencePieceProcessor(model_proto=models[1])
    tokenizer_a.encode_special_tokens = True
    for text in (text or "" for text in texts):
        ids = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        pieces = map(tokenizer_b.id_to_piece, ids[1])
        token_bytes = (
            [
                tokenizer_a.id_to_token(token)
                .translate(CODEPOINT_TO_BYTE)
                .encode("latin-1")
                for token in ids[0]
            ],
            [
                (
                    bytes.fromhex(p[3:5])
                    if re.fullmatch("<0x..>", p)
                    else p.replace("▁", " ").encode()
                )
                for p in pieces
            ],
        )
        is_lossless = all(b"".join(side) == f" {text}".encode() for side in token_bytes)
        yield [
            (side_ids, list(accumulate(map(len, side)))) if is_lossless else ([], [])
            for side_ids, side in zip(ids, token_bytes)
        ]


def reference_alignment(models, rows):
    aligned = []
    doc_counts = Counter()
    max_counts = defaultdict(int)
    for (doc_id, _), sides in zip(
        rows, reference_tokens(models, (text for _, text in rows))
    ):
        boundaries, links, groups = (
            sorted({0, *set(sides[0][1]) & set(sides[1][1])}),
            Counter(),
            [],
        )
        for start, end in pairwise(boundaries):
            a, b = (
                ids[bisect_right(ends, start) : bisect_right(ends, end)]
                for ids, ends in sides
            )
            links.update(
                {
                    (x, y): m * n
                    for x, m in Counter(a).items()
                    for y, n in Counter(b).items()
                }
            )
            groups.append("|".join(",".join(map(str, side)) for side in (a, b)))
        aligned.append(
            (
                (
                    doc_id,
                    len(sides[0][0]),
                    len(sides[1][0]),
                    len(groups),
                    links.total(),
                ),
                links,
                groups,
            )
        )
        doc_counts.update(links.keys())
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    return Counter(
        (
            *doc_stats,
            sum(
                n
                for pair, n in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in links.items()),
            ";".join(groups),
        )
        for doc_stats, links, groups in aligned
    )


@settings(deadline=None)
@given(st.integers(0, 9999), st.integers(0, 7), st.integers(0, 7), st.integers(0, 7))
def test_sparse_matmul_matches_dense(seed, height, inner_dim, width):
    def to_sparse(dense):
        rows, columns = (indices[::-1] for indices in dense.nonzero())
        return CsrMatrix.of_entries(rows, columns, dense[rows, columns], *dense.shape)

    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-3, 4, (n_rows, inner_dim)).clip(0) for n_rows in (height, width)
    )
    actual = to_sparse(left) @ to_sparse(right).transposed()
    expected = left @ right.T
    assert (actual.height, actual.width) == expected.shape
    assert np.array_equal(
        [actual.rows, actual.columns, actual.values],
        [*expected.nonzero(), expected[expected > 0]],
    )


@pytest.mark.parametrize("slab_pairs", [1 << 20, 3000])
def test_alignment_matches_reference_on_edge_cases(
    spark, models, monkeypatch, slab_pairs
):
    monkeypatch.setattr("pixflock.llm.alignment.SLAB_PAIRS", slab_pairs)
    monkeypatch.setattr("pixflock.llm.alignment.CELL_PAIRS", 2000)
    scored_df = score_links(
        align_tokens(
            documents(spark, tokenizer_edge_case_rows(), clashing=True), *models
        )
    )
    actual = collect_multiset(scored_df, *COLUMNS)
    assert actual == reference_alignment(models, tokenizer_edge_case_rows())
    assert all((doc_id, 0, 0, 0, 0, 0, 0, "") in actual for doc_id in (1, 2, 30))


def test_overlaps_count_bytes_shared_by_token_pairs(spark, models):
    rows = [
        (index, text)
        for index, (_, text) in enumerate(tokenizer_edge_case_rows())
        if len(text or "") < 2000
    ]
    actual = {
        row.doc_id: row
        for row in align_tokens(
            documents(spark, rows), *models, with_overlaps=True
        ).collect()
    }
    for (doc_id, _), ((_, a_ends), (_, b_ends)) in zip(
        rows, reference_tokens(models, (text for _, text in rows))
    ):
        expected = [
            (a, b, min(end, b_ends[b]) - max(start, [0, *b_ends][b]))
            for a, (start, end) in enumerate(pairwise([0, *a_ends]))
            for b in range(bisect_right(b_ends, start), bisect_left(b_ends, end) + 1)
        ]
        assert list(map(tuple, actual[doc_id].overlaps)) == expected and actual[
            doc_id
        ].n_overlaps == len(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, models, rows):
    scored_df = score_links(
        align_tokens(documents(spark, rows, clashing=True), *models)
    )
    assert collect_multiset(scored_df, *COLUMNS) == reference_alignment(models, rows)


def test_token_alignment_query_matches_reference(spark, data_dir, given_rows, models):
    rows = reference_alignment(models, given_rows).elements()
    expected = Counter(
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in rows
    )
    assert (
        collect_multiset(queries.token_alignment(spark, data_dir).drop("n_overlaps"))
        == expected
    )
