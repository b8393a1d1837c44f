import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
MEDIUM = os.path.join(DATA_DIR, "sf0.01")
TABLES = ("fare_quotes", "fare_messages", "fare_csv_lines")


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="farelens-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("farelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(root, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-")


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small():
    return _duck(SMALL)


@pytest.fixture(scope="session")
def duck_medium():
    return _duck(MEDIUM)


def norm(v, places=9):
    """A comparable form of a value: floats rounded, NaN as a marker."""
    if isinstance(v, float):
        if v != v:
            return "NaN"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def as_multiset(rows, places=9):
    from collections import Counter

    return Counter(tuple(norm(x, places) for x in r) for r in rows)
