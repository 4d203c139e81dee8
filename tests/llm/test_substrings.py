from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from pixflock.llm import queries
from pixflock.llm.automaton import SuffixAutomaton, build_automaton
from pixflock.llm.substrings import remove_duplicate_spans
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    make_text,
    split_words,
)


def reference_substring_removal(rows, width):
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        result[
            doc_id,
            len(words),
            len(removed),
            " ".join(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return result


def run_substring_removal(docs, *args):
    rows = remove_duplicate_spans(docs, *args).collect()
    assert all(
        sum(end - start for start, end in row.spans) == row.n_removed for row in rows
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_automaton_finds_exactly_the_maximal_matches(reference, query):
    serialized, _ = build_automaton([char.encode() for char in reference], 2)
    matches = list(
        SuffixAutomaton(serialized).maximal_matches(
            [char.encode() for char in query], 2
        )
    )
    spans = {
        (a, b)
        for b in range(len(query) + 1)
        for a in range(b - 1)
        if query[a:b] in reference
    }
    maximal_spans = sorted(
        (a, b) for a, b in spans if (a - 1, b) not in spans and (a, b + 1) not in spans
    )
    assert [(end - length, end) for end, length, _ in matches] == maximal_spans
    assert all(
        query[end - length : end] == reference[ref_end - length : ref_end]
        for end, length, ref_end in matches
    )


def test_edge_cases_match_reference(odd_docs, no_docs):
    assert run_substring_removal(odd_docs) == reference_substring_removal(
        edge_case_rows(), 35
    )
    assert not run_substring_removal(no_docs)


def test_matches_reference_with_hash_collisions_many_shards_and_skew(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("pixflock.llm.census.RANGE_BITS", 11)
    monkeypatch.setattr("pixflock.llm.substrings.SPARE_BITS", 0)
    rows = [
        (i, make_text(i, i % 90, vocabulary=12) + f" {make_text(0, 30)}" * (i % 3 == 0))
        for i in range(300)
    ]
    expected = reference_substring_removal(rows, 5)
    assert run_substring_removal(documents(spark, rows), 5, 8000, -1) == expected
    assert 0.2 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.8


def test_applies_exact_window_threshold_and_preserves_surrounding_whitespace(spark):
    rows = [(1, "Title\n\na b\tc\nend"), (2, "x a b c"), (3, "a b x b c")]
    actual = (
        remove_duplicate_spans(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["Title\n\n\nend", "x ", "a b x b c"]
    assert [row.spans for row in actual] == [[(1, 4)], [(1, 4)], []]


def test_query_matches_reference(spark, data_dir, given_rows):
    expected = Counter(
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in reference_substring_removal(given_rows, 35)
    )
    assert collect_multiset(queries.repeated_span_removal(spark, data_dir)) == expected
