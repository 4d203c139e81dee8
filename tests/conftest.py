"""Fixtures for the shared Spark session and the data folders used in query tests."""

import os

import pytest

from pixflock.session import build_session
from tests.helpers import DataFolder
from tests.made_tables import write_empty_tables, write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built,sf0.01",
        help="data folders to check the queries on: 'built' for the tests' own odd rows, or names in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built(spark, tmp_path_factory):
    """Provide a data folder with small tables of edge-case rows."""
    return DataFolder(
        spark, write_edge_case_tables(spark, tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="session")
def empty(request, spark, tmp_path_factory):
    """Provide a data folder in which all tables except the stored models are empty."""
    return precompute_queries(
        DataFolder(spark, write_empty_tables(tmp_path_factory.mktemp("empty"))), request
    )


@pytest.fixture(scope="session")
def folder(request, spark):
    if request.param == "built":
        return precompute_queries(request.getfixturevalue("built"), request)
    return precompute_queries(
        DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param)),
        request,
    )


def precompute_queries(data_folder, request):
    """Run all queries concurrently up front if most of them are going to be tested."""
    if (
        sum(request.fixturename in test.fixturenames for test in request.session.items)
        > 80
    ):
        data_folder.run_all()
    return data_folder
