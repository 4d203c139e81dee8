import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, edge_case_rows


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def given_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, edge_case_rows(), clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], clashing=True)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcasting so that every lookup uses the large-corpus code path."""
    monkeypatch.setattr("pixflock.operators.skew.BROADCAST_BYTES", -1)
