import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pixflock.bounded import create_small_dataframe
from pixflock.llm import queries, simhash
from pixflock.llm.edits import (
    are_similar,
    edit_distance,
    may_be_similar,
    is_within_edit_distance,
)
from pixflock.llm.fuzzy_lines import (
    LineMatchSettings,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from pixflock.llm.line_views import build_line_views
from pixflock.llm.simhash import (
    SimilarityCriteria,
    find_similar_groups,
    compute_simhashes,
)
from tests.llm.corpora import (
    components,
    collect_multiset,
    documents,
    replace_words,
    nulls_last_key,
    edge_case_rows,
    make_text,
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def plain_simhash(features):
    votes = np.zeros(256, int)
    mean = len(features) / 512
    for (sign, row), count in Counter(
        divmod(feature >> 23, 256) for feature in features
    ).items():
        weight = (1024 + row) * min(count, math.ceil(mean + 3 * math.sqrt(mean)))
        votes += np.where(
            (np.bitwise_count(row & simhash._BIT_ORDER) + sign) % 2, -weight, weight
        )
    return np.packbits(votes > 0).tobytes()


def fingerprints_match(left, right, radius):
    """Return whether two fingerprints share a block and are within Hamming distance ``radius``."""
    differences = [a ^ b for a, b in zip(left, right)]
    return 0 in differences and sum(map(int.bit_count, differences)) <= radius


def replace_chars(line, positions, rng):
    chars = list(line)
    for pos in positions:
        chars[pos] = rng.choice("abcdefghijklmnopqrstuvwxyz".replace(chars[pos], ""))
    return "".join(chars)


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower the tile limits so that test-sized pools count as oversized and are split."""
    monkeypatch.setattr(simhash, "TILE_ENTRIES", 8)
    monkeypatch.setattr(simhash, "MOST_OPEN_TILES", 3)


def reference_similar_pairs(lines, percent):
    """Yield the index pairs of all lines within the edit distance threshold.

    A 4-gram filter prunes candidates for speed: one edit changes at most four 4-grams and shifts the rest by at most one.
    """
    lengths, index = np.array(list(map(len, lines))), defaultdict(list)
    for i, line in enumerate(lines):
        for pos in range(len(line) - 3):
            index[line[pos : pos + 4]].append((i, pos))
    index = {gram: np.array(postings, np.int32) for gram, postings in index.items()}
    for i, line in enumerate(lines):
        max_edits = (100 - percent) * len(line) // 100
        is_candidate = (
            (lengths <= len(line))
            & (lengths >= len(line) - max_edits)
            & (np.arange(len(lines)) != i)
        )
        if is_candidate.any() and len(line) > 3:
            postings = [index[line[pos : pos + 4]] for pos in range(len(line) - 3)]
            line_ids, positions = np.concatenate(postings).T
            is_nearby = (
                abs(
                    positions
                    - np.arange(len(postings)).repeat(list(map(len, postings)))
                )
                <= max_edits
            )
            is_candidate &= (
                np.bincount(line_ids[is_nearby], minlength=len(lines))
                >= len(postings) - 4 * max_edits
            )
        yield from (
            (i, j)
            for j in np.flatnonzero(is_candidate)
            if edit_distance(line, lines[j]) <= max_edits
        )


def reference_dedup(rows, match=LineMatchSettings()):
    """Return the expected (doc_id, text, n_lines, n_removed) rows using all-pairs edit similarity of lines."""
    occurrences = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        for line_no, line in enumerate(pc.utf8_lower(row[1] or "").as_py().split("\n")):
            occurrences[re.sub(r"[^a-z0-9\x80-\U0010ffff]", "", line)].append(
                (row, line_no)
            )
    normalized_lines = [normalized for normalized in occurrences if normalized]
    edges = reference_similar_pairs(normalized_lines, match.percent)
    removed = {
        occurrence
        for normalized in normalized_lines
        for occurrence in occurrences[normalized]
    }
    removed -= {
        occurrences[normalized_lines[root]][0]
        for root in components(len(normalized_lines), edges)
    }
    result = Counter()
    for row in rows:
        lines = (row[1] or "").split("\n")
        remaining = [
            line for line_no, line in enumerate(lines) if (row, line_no) not in removed
        ]
        result[
            row[0], "\n".join(remaining), len(lines), len(lines) - len(remaining)
        ] += 1
    return result


@settings(deadline=None)
@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=70),
    st.text("abc", max_size=30),
)
def test_edit_distance_matches_reference(left, right, affix):
    left = affix + left + affix
    right = affix + right + affix
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(20, 300),
    st.integers(0, 200),
    st.integers(0, 200),
    st.integers(0, 20),
)
def test_banded_check_matches_full_edit_distance(
    seed, n_words, n_trimmed, n_appended, n_replaced
):
    original = make_text(seed, n_words)
    edited = replace_words(original, seed, n_replaced)[n_trimmed:] + "z" * n_appended
    distance = edit_distance(original, edited)
    assert is_within_edit_distance(
        original, edited, distance
    ) and not is_within_edit_distance(edited, original, distance - 1)


def test_similarity_check_handles_very_long_lines():
    line = make_text(1, 15_000)
    unrelated = make_text(2, 15_000)
    assert are_similar(
        [line, line], [unrelated, re.sub("(.{6}).", r"\1z", line)], 80
    ).tolist() == [False, True]


def test_simhashes_match_weighted_majority_reference():
    rng = random.Random(0)
    feature_lists = [
        rng.choices([rng.getrandbits(32) for _ in range(size)], k=2 * size)
        for size in [*range(1, 300), 20_000]
    ]
    actual = compute_simhashes(
        np.concatenate(feature_lists).astype(np.uint32),
        np.cumsum([0, *map(len, feature_lists)]),
    )
    assert list(map(bytes, actual)) == list(map(plain_simhash, feature_lists))


def test_splitting_oversized_buckets_preserves_similar_pairs(spark, tiny_tiles):
    rng = random.Random(0)
    centres = [rng.getrandbits(256)] * 20 + [rng.getrandbits(200) for _ in range(60)]
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(256), i % 50))
        for i in range(300)
    ]
    entries = [
        ([0, 0, 0, 1, i // 40][i % 5], i, 100, fingerprint.to_bytes(32))
        for i, fingerprint in enumerate(fingerprints)
    ]
    entries_df = create_small_dataframe(
        spark, entries, "pool int, node bigint, length int, print binary"
    )
    groups = defaultdict(set)
    for row in find_similar_groups(entries_df, SimilarityCriteria(60, 80)).collect():
        groups[row.node].add(row.group)
    similar_pairs = [
        (a[1], b[1])
        for a, b in combinations(entries, 2)
        if a[0] == b[0] and fingerprints_match(a[3], b[3], 60)
    ]
    assert len(similar_pairs) > 300 and all(
        groups[a] & groups[b] for a, b in similar_pairs
    )
    assert components(
        300, [(node, group) for node in groups for group in groups[node]]
    ) == components(300, similar_pairs)


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 90),
    st.integers(0, 99),
    st.integers(0, 99),
    st.integers(0, 5),
)
def test_prefilter_has_no_false_negatives(
    seed, n_words, n_trimmed, n_appended, n_replaced
):
    original = make_text(seed, n_words)
    edited = (
        replace_words(original, seed, min(n_words, n_replaced))[n_trimmed:]
        + "z" * n_appended
    )
    percent = 100 + -100 * edit_distance(original, edited) // max(
        len(original), len(edited)
    )
    assert may_be_similar([original, edited], np.array([[0, 1], [1, 0]]), percent).all()


@pytest.mark.parametrize("tile_entries", [256, 32_768])
def test_finds_duplicate_lines_down_to_similarity_threshold(
    spark, monkeypatch, tile_entries
):
    monkeypatch.setattr(simhash, "TILE_ENTRIES", tile_entries)
    # The lines and their corrupted copies are synthetic.
    rows = []
    for n_words in range(8, 200, 4):
        line = make_text(n_words, n_words)
        rows += [line, replace_words(line, n_words, n_words // 7)]
    for length in range(5, 24):
        line = make_text(1000 + length, 10).replace(" ", "")[:length]
        rows += [line, re.sub("(....).", r"\1z", line)]
    for length in (10, 16, 24, 32, 48, 64, 128, 256, 2000):
        line = make_text(2000 + length, length).replace(" ", "")[:length]
        rows += [line, line[length // 5 :], line[: -(length // 5) - 1]]
    rows = list(enumerate(rows))
    expected = reference_dedup(rows)
    assert sum(row[3] for row in expected) > 60
    assert (
        collect_multiset(
            find_duplicate_lines(
                documents(spark, rows), LineMatchSettings(exact=True)
            ).drop("removed")
        )
        == expected
    )
    missed = (
        collect_multiset(find_duplicate_lines(documents(spark, rows)).drop("removed"))
        - expected
    )
    assert missed.total() <= 0.1 * sum(row[3] for row in expected) and not any(
        row[3] for row in missed
    )


def test_recall_is_at_least_90_percent_for_dense_substitutions(spark):
    # The lines and their corrupted copies are synthetic.
    rng, rows = random.Random(0), []
    for doc_id in range(800):
        length, n_edits = [(300, 30), (300, 45), (300, 60), (400, None)][doc_id % 4]
        line = make_text(doc_id, 100).replace(" ", "")[:length]
        positions = (
            rng.sample(range(length), n_edits) if n_edits else range(0, length, 15)
        )
        rows.append((doc_id, f"{line}\n{replace_chars(line, positions, rng)}"))
    removed_counts = (
        find_duplicate_lines(documents(spark, rows))
        .groupBy(col("doc_id") % 4)
        .agg(F.sum("n_removed"))
    )
    assert all(180 <= count <= 200 for _, count in removed_counts.collect())


def test_dissimilar_lines_with_shared_prefix_are_rarely_candidates():
    prefix = make_text(0, 12)
    views = build_line_views(
        [f"{prefix} {make_text(seed, 24)}".replace(" ", "") for seed in range(1, 2001)],
        80,
        3,
    ).flatten()
    fingerprints = np.frombuffer(
        b"".join(views.field("print").to_pylist()), np.uint64
    ).reshape(-1, 4)
    n_candidates = sum(
        (np.bitwise_count(fingerprints[:i] ^ probe).sum(axis=1) <= 68).sum()
        for i, probe in enumerate(fingerprints)
    )
    assert n_candidates < 2000


def test_edge_cases_match_reference(odd_docs):
    assert collect_multiset(
        find_duplicate_lines(odd_docs).drop("removed")
    ) == reference_dedup(edge_case_rows())


def test_empty_input_returns_no_rows(no_docs):
    assert find_duplicate_lines(no_docs).count() == 0


def test_edit_distance_check_splits_hot_candidate_group(spark, tiny_tiles):
    base, rng = make_text(1, 150), random.Random(0)
    variants = [
        base[:pos] + "q" * rng.choice([1, 2, 3, 40]) + base[pos:]
        for pos in rng.sample(range(len(base)), 80)
    ]
    rows = [
        (i, f"{make_text(i + 10, 12)}\n{variant}\nAll rights reserved{'.!'[i % 2]}")
        for i, variant in enumerate(variants)
    ]
    strict = LineMatchSettings(percent=99)
    expected = reference_dedup(rows, strict)
    assert (
        collect_multiset(
            find_duplicate_lines(documents(spark, rows), strict).drop("removed")
        )
        == expected
    )
    assert (
        79
        < sum(row[3] for row in expected)
        < sum(row[3] for row in reference_dedup(rows))
    )


def test_dedup_preserves_schema_and_drops_only_emptied_documents(spark):
    rows = list(
        enumerate(
            [
                "Read more\nFirst story",
                "READ MORE...\n\nSecond story",
                "first story!\n",
                None,
                "",
            ],
            1,
        )
    )
    docs = documents(spark, rows, clashing=True).withColumn("n_chars", lit(99))
    cleaned = drop_duplicate_lines(docs)
    assert cleaned.dtypes == docs.dtypes
    assert set(collect_multiset(cleaned, "doc_id", "text", "n_chars", "key")) == {
        (1, "Read more\nFirst story", 21, "key"),
        (2, "\nSecond story", 13, "key"),
        (4, None, 99, "key"),
        (5, "", 0, "key"),
    }


def test_exact_mode_matches_reference_on_sample_documents(spark, given_rows):
    # Exact mode is quadratic, so limit the input to texts that share a prefix with another.
    prefix_counts = Counter(text[:12] for _, text in given_rows)
    rows = [row for row in given_rows if prefix_counts[row[1][:12]] > 1]
    assert collect_multiset(
        find_duplicate_lines(
            documents(spark, rows), LineMatchSettings(exact=True)
        ).drop("removed")
    ) == reference_dedup(rows)


def test_query_has_high_recall_and_no_false_positives(spark, data_dir, given_rows):
    expected = reference_dedup(given_rows)
    actual = {
        row.doc_id: row for row in queries.fuzzy_line_dedup(spark, data_dir).collect()
    }
    assert all(
        Counter(text.splitlines()) <= Counter(actual[doc_id].text.splitlines())
        for doc_id, text, *_ in expected
    )
    n_exact = (
        find_duplicate_lines(
            documents(spark, given_rows), LineMatchSettings(percent=100)
        )
        .agg(F.sum("n_removed"))
        .first()[0]
    )
    assert sum(row.n_removed for row in actual.values()) - n_exact >= 0.9 * (
        sum(row[3] for row in expected) - n_exact
    )
