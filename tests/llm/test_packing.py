import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pixflock.llm import queries
from pixflock.llm.packing import (
    best_fit,
    split_into_pieces,
    improve_by_swaps,
    assemble_sequences,
    pack_pieces,
)
from pixflock.llm.queries import WORD_TOKENIZER
from tests.helpers import group_rows
from tests.llm.corpora import collect_multiset, edge_case_rows
from tests.llm.test_bpe import read_cached_tokenizer, reference_token_ids


def assert_valid_packing(plan, rows):
    """Assert that ``plan`` packs exactly the pieces of ``rows`` into contiguous sequences within capacity.

    Return the number of sequences.
    """
    expected = Counter()
    for doc_id, text in rows:
        ids = np.append(reference_token_ids(text, WORD_TOKENIZER), 0).astype("<u4")
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected[doc_id, piece_index, start, len(chunk), zlib.crc32(chunk)] += 1
    assert Counter(row[:5] for row in plan) == expected
    sequences = group_rows(sorted(plan, key=lambda row: row.offset), "sequence_id")
    for pieces in sequences.values():
        end_offsets = np.cumsum([row.length for row in pieces])
        assert [row.offset for row in pieces] == [0, *end_offsets[:-1]] and end_offsets[
            -1
        ] <= 2048
    return len(sequences)


@pytest.mark.parametrize(
    "bins, lengths",
    [
        pytest.param([[0], [1], [2]], [6, 4, 9], id="move"),
        pytest.param([[0, 1], [2, 3, 4], [5]], [4, 4, 3, 3, 3, 3], id="one for one"),
        pytest.param([[0, 1, 2], [3], [4, 5]], [3, 1, 5, 5, 3, 3], id="two for one"),
    ],
)
def test_swaps_eliminate_a_bin(bins, lengths):
    assert len(improve_by_swaps(bins, lengths, 10)) == 2


def test_swaps_close_most_of_best_fit_decreasing_optimality_gap():
    lengths = sorted(
        np.random.default_rng(0).integers(400, 900, 900).tolist(), reverse=True
    )
    initial = best_fit(lengths, 2048)
    lower_bound = math.ceil(sum(lengths) / 2048)
    assert (
        len(improve_by_swaps(initial, lengths, 2048)) - lower_bound
        < (len(initial) - lower_bound) / 3
    )


def test_small_cases_are_close_to_brute_force_optimum():
    def find_min_bins(lengths, loads=()):
        if not lengths:
            return len(loads)
        bin_by_load = {
            load: i for i, load in enumerate((*loads, 0)) if load + lengths[0] <= 30
        }
        options = (
            (*loads[:i], load + lengths[0], *loads[i + 1 :])
            for load, i in bin_by_load.items()
        )
        return min(find_min_bins(lengths[1:], option) for option in options)

    cases = -np.sort(-np.random.default_rng(0).integers(4, 17, (150, 9)))
    gaps = [
        len(improve_by_swaps(best_fit(case, 30), case, 30)) - find_min_bins(case)
        for case in cases.tolist()
    ]
    assert set(gaps) <= {0, 1} and sum(gaps) <= 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=50))
def test_swaps_preserve_items_and_never_reduce_sum_of_squared_loads(lengths):
    initial = best_fit(lengths, 30)
    improved = improve_by_swaps(initial, lengths, 30)
    before, after = (
        np.array([sum(lengths[item] for item in items) for items in bins])
        for bins in (initial, improved)
    )
    assert sorted(sum(improved, [])) == list(range(len(lengths)))
    assert (
        after.max() <= 30
        and after @ after >= before @ before
        and len(after) <= len(before)
    )


def test_packs_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_valid_packing(
        queries.build_packing_plan(odd_docs).collect(), edge_case_rows()
    )
    assert queries.build_packing_plan(no_docs).count() == 0


def test_sequences_contain_their_pieces_regardless_of_partitioning(odd_docs):
    pieces = split_into_pieces(
        odd_docs, read_cached_tokenizer(WORD_TOKENIZER), capacity=300
    )
    pieces = pieces.withColumns({"group": lit(1), "offset": lit("")})
    packed, shuffled = (
        pack_pieces(pieces.repartition(n_partitions), 300, group_pieces=100)
        for n_partitions in (1, 5)
    )
    assert collect_multiset(packed) == collect_multiset(shuffled)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(pieces, capacity=299)


def test_merges_underfilled_sequences_across_groups(spark):
    pieces = spark.range(600).withColumn("length", col("id") % 40 + 1)
    plan = pack_pieces(pieces, capacity=500, group_pieces=30).collect()
    assert sorted(row.id for row in plan) == list(range(600))
    sequences = group_rows(sorted(plan, key=lambda row: row.offset), "sequence_id")
    for rows in sequences.values():
        end_offsets = np.cumsum([row.length for row in rows])
        assert [row.offset for row in rows] == [0, *end_offsets[:-1]] and end_offsets[
            -1
        ] <= 500
    assert len(sequences) == math.ceil(sum(row.length for row in plan) / 500)


def test_query_is_within_one_sequence_of_lower_bound(spark, data_dir, given_rows):
    plan = queries.sequence_packing(spark, data_dir).collect()
    assert (
        assert_valid_packing(plan, given_rows)
        <= math.ceil(sum(row.length for row in plan) / 2048) + 1
    )
