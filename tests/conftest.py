"""Shared fixtures: one local Spark session, the test data folders and a SQL cross-check."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from table_compare import SqlOracle, norm_rows


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    return odd


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("warestar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="warestar-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def oracle_for():
    cache: dict[str, SqlOracle] = {}

    def get(data_dir: str) -> SqlOracle:
        if data_dir not in cache:
            cache[data_dir] = SqlOracle(data_dir)
        return cache[data_dir]

    return get


@pytest.fixture(scope="session")
def assert_matches_sql(oracle_for):
    """Compare a Spark result with a SQL statement, as multisets (or in order)."""

    def check(df, sql: str, data_dir: str, ordered: bool = False):
        got = norm_rows(df.collect())
        want = norm_rows(oracle_for(data_dir).rows(sql))
        if ordered:
            assert got == want
        else:
            missing = Counter(want) - Counter(got)
            extra = Counter(got) - Counter(want)
            assert not missing and not extra, (
                f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:5]}; "
                f"extra {list(extra.items())[:5]}"
            )

    return check
