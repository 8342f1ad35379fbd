"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from ledgermark.operators.sizing import SMALL_TABLE_SETTING
from ledgermark.schemas import TABLE_SCHEMAS
from ledgermark.session import get_or_create_session
from ledgermark.sources.scratch import SHARED_FOLDER_SETTING
from tests import odd_tables
from tests.support import settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session on all cores. As on a cluster, tasks retry on failure and cannot import the package."""
    shared_dir = str(tmp_path_factory.mktemp("shared"))
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
    }
    with chdir(shared_dir):
        session = get_or_create_session(
            "local[*,2]", test_conf | {SHARED_FOLDER_SETTING: shared_dir}
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write edge-case tables with nulls, ties and extreme values, each split across several files."""
    output_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_tables.generate_tables().items():
        write_table(output_dir, table_name, rows, files=3)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        write_table(output_dir, table_name, [])
    return str(output_dir)


@pytest.fixture
def data_dir(request):
    """Resolve the data directory fixture named by an indirect parameter."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def nothing_is_small(spark):
    """Force every operator onto its large-data code path."""
    large_data_conf = {
        SMALL_TABLE_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield
