"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("feed_lines", "archive_requests", "header_files", "collected_files", "logger_lines", "archive_file_lines", "stored_archive_lines")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="solarchive-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("solarchive-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path)


def _normalised_select(con, relation: str) -> str:
    """`relation`'s columns with doubles rounded to 9 places and -0.0 folded into 0.0."""
    cols = con.execute(f"DESCRIBE {relation}").fetchall()
    parts = []
    for name, kind, *_ in cols:
        quoted = '"' + name.replace('"', '""') + '"'
        if kind in ("DOUBLE", "FLOAT"):
            parts.append(f"round({quoted}, 9) + 0.0 AS {quoted}")
        else:
            parts.append(quoted)
    return f"SELECT {', '.join(parts)} FROM {relation}"


def assert_same_as_sql(df, tables_dir: str, sql: str) -> None:
    """The DataFrame holds the same multiset of rows, under the same column names, as the DuckDB SQL.

    The Spark result is written to Parquet and compared inside DuckDB with EXCEPT ALL
    in both directions, so large results never pass through Python.
    """
    out = tempfile.mkdtemp(prefix="solarchive-result-")
    df.write.mode("overwrite").parquet(f"{out}/actual")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    con.execute(f"CREATE TEMP TABLE expected AS {sql}")
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{out}/actual/*.parquet')")
    expected_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    assert df.columns == expected_cols
    a, e = _normalised_select(con, "actual"), _normalised_select(con, "expected")
    n_actual = con.execute("SELECT count(*) FROM actual").fetchone()[0]
    n_expected = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    assert n_actual == n_expected
    only_actual = con.execute(f"SELECT * FROM ({a} EXCEPT ALL {e}) LIMIT 5").fetchall()
    only_expected = con.execute(f"SELECT * FROM ({e} EXCEPT ALL {a}) LIMIT 5").fetchall()
    assert only_actual == [] and only_expected == [], (only_actual, only_expected)
