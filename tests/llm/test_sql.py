from collections import Counter

import duckdb
import pytest

from pixflock.llm import queries
from tests.llm.corpora import collect_multiset


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.near_duplicate_components,
        queries.repeated_span_removal,
        queries.phrase_collocations,
    ],
)
def test_query_matches_duckdb_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.sql(query.__name__))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert collect_multiset(result) == Counter(expected.fetchall())
