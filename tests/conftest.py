"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from skiplens.session import build_session

TABLES = [
    "play_log",
    "scoring_history",
    "scoring_targets",
    "model_scores",
    "track_catalog",
    "track_prior",
    "vocab_entries",
    "finished_shards",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="skiplens-test-ckpt-")
    session = build_session(
        "local[8]",
        "skiplens-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": checkpoints,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return scale_dir("odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, data_dir: str):
    """Compare a DataFrame with SQL run on DuckDB over the same tables."""
    con = duck(data_dir)
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert list(df.columns) == names, (df.columns, names)
    got = normalized([tuple(r) for r in df.collect()])
    want = normalized(expected_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
