import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pixflock.llm import linking, queries
from pixflock.llm.jaccard import SetIndex, drop_near_duplicates, jaccard_components
from tests.llm.corpora import (
    components,
    collect_multiset,
    documents,
    replace_words,
    nulls_last_key,
    edge_case_rows,
    make_text,
    split_words,
)


def reference_similarity_join(rows, width=5, percent=75):
    """Return the expected (doc_id, n_shingles, component_id, n_links) rows using all-pairs Jaccard similarity."""
    rows, shingle_sets = sorted(rows, key=lambda row: nulls_last_key(row[0])), []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                b" ".join(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = components(len(rows), edges)
    return Counter(
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], degrees[i])
        for i, row in enumerate(rows)
    )


def skewed_rows():
    """Build a hot near-duplicate group with outliers, an edit chain, exact duplicates and texts sharing only a passage."""
    base = make_text(1, 150)
    chain = [make_text(2, 100)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 2))
    texts = [replace_words(base, seed, seed % 6) for seed in range(90)] + chain
    texts += [
        f"{make_text(3, 100)} {make_text(seed, 8 + seed % 25)}"
        for seed in range(100, 140)
    ]
    return list(zip(random.Random(0).sample(range(1000), len(texts)), texts))


def test_edge_cases_match_reference(odd_docs):
    assert collect_multiset(
        jaccard_components(odd_docs, count_links=True)
    ) == reference_similarity_join(edge_case_rows())


def test_empty_input_returns_no_components(no_docs):
    assert jaccard_components(no_docs).count() == 0


@pytest.mark.parametrize("count_links", [False, True])
def test_tiling_does_not_drop_or_double_count_edges(spark, monkeypatch, count_links):
    monkeypatch.setattr("pixflock.llm.jaccard.SHARD_BYTES", 20_000)
    monkeypatch.setattr("pixflock.llm.census.RANGE_BITS", 12)
    actual = jaccard_components(
        documents(spark, skewed_rows()), count_links=count_links, tile_members=12
    )
    assert collect_multiset(actual) == Counter(
        row[: 3 + count_links] for row in reference_similarity_join(skewed_rows())
    )


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_index_finds_all_pairs_at_or_above_threshold(percent):
    rng = np.random.default_rng(percent)
    base_masks = [rng.random(40) < density for density in (0.1, 0.3, 0.6, 0.8)]
    sets = sorted(
        (
            np.flatnonzero(base_masks[i % 4] ^ (rng.random(40) < 0.04))
            for i in range(120)
        ),
        key=len,
    )
    sets = [elements for elements in sets if len(elements)]
    index = SetIndex(sets, list(map(len, sets)), percent)
    actual = set()
    for probe in range(len(sets)):
        candidates, _, hits = index.candidates(probe)
        if candidates.size:
            actual.update(
                (match, probe)
                for match in index.answers(probe, candidates, candidates[hits.argmax()])
            )
    pairs = combinations(enumerate(map(set, sets)), 2)
    assert actual == {
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    }
    assert index.derived > 0


def test_dedup_keeps_one_row_per_component_and_preserves_columns(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.schema.names == odd_docs.schema.names and collect_multiset(
        deduplicated
    ) <= collect_multiset(odd_docs)
    dropped = collect_multiset(odd_docs, "doc_id") - collect_multiset(
        deduplicated, "doc_id"
    )
    assert dropped == Counter([(None,), (4,), (5,), (6,), (9,), (14,)])


def template_pages(count):
    """Build pages that share two thirds of their shingles, plus three shorter pages that can match some of them."""
    template = make_text(1, 104)
    pages = [
        f"{template} {make_text(10 + i, 22 + i % 8, vocabulary=10**6)}"
        for i in range(count)
    ]
    return list(
        enumerate(
            [
                *pages,
                f"{template} {make_text(2, 10)}",
                f"{template} {make_text(3, 14)}",
                pages[7][:-60],
            ]
        )
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_template_pages_match_reference(spark, count_links):
    actual = jaccard_components(
        documents(spark, template_pages(150)), count_links=count_links, tile_members=10
    )
    assert collect_multiset(actual) == Counter(
        row[: 3 + count_links] for row in reference_similarity_join(template_pages(150))
    )


def test_template_pages_scale_linearly(spark, monkeypatch):
    payload_counts = Counter()
    original_run = linking._run

    def counting_run(jobs, *args):
        payload_counts[case] += jobs.count()
        return original_run(jobs, *args)

    monkeypatch.setattr(linking, "_run", counting_run)
    for case, rows in {
        "unlinked": template_pages(8000)[:-3],
        "some linked": template_pages(8000),
    }.items():
        jaccard_components(documents(spark, rows))
    assert payload_counts["unlinked"] < 100 and payload_counts["some linked"] < 8000


def test_query_matches_reference(spark, data_dir, given_rows):
    expected = Counter(row[:3] for row in reference_similarity_join(given_rows))
    assert (
        collect_multiset(queries.near_duplicate_components(spark, data_dir)) == expected
    )
