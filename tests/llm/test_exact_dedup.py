from collections import Counter, defaultdict
from hashlib import sha256

from pixflock.llm import queries
from pixflock.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import (
    collect_multiset,
    documents,
    nulls_last_key,
    edge_case_rows,
    make_text,
    split_words,
)


def reference_duplicates(rows):
    groups, result = defaultdict(list), Counter()
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), nulls_last_key(row[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    for content, ids in groups.items():
        digest = sha256(content.encode()).hexdigest()
        result.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return result


def test_keeps_one_row_per_duplicate_group_on_edge_cases(odd_docs, no_docs):
    assert collect_multiset(find_exact_duplicates(odd_docs)) == reference_duplicates(
        edge_case_rows()
    )
    assert find_exact_duplicates(no_docs).count() == 0


def test_hash_collisions_and_skew_cause_no_false_duplicates(spark, no_broadcasts):
    rows = [
        (i, "hot" + " " * (i % 7) + "text" if i % 3 == 0 else make_text(i % 400, 4))
        for i in range(900)
    ]
    actual_df = find_exact_duplicates(
        documents(spark, rows, partitions=7), salts=3, digest_chars=1
    )
    assert collect_multiset(actual_df) == reference_duplicates(rows)


def test_exact_dedup_query_matches_reference(spark, data_dir, given_rows):
    assert collect_multiset(
        queries.exact_dedup(spark, data_dir)
    ) == reference_duplicates(given_rows)
