"""Each job with a DuckDB statement of its result returns the same rows as DuckDB, at sf0.01 and on
the odd tables (NULLs, repeated rows and repeated keys)."""

import os

import duckdb
import pytest

from brasa import entrypoints
from brasa.plans.sql import oracle_statements
from brasa.sources.tables import ALL_TABLES

from compare import assert_same_rows

STATEMENTS = oracle_statements()


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    connections = {}
    for folder_name in FOLDERS:
        con = duckdb.connect()
        folder = os.path.join(data_root, folder_name)
        for name in ALL_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        connections[folder_name] = con
    return connections


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_duckdb(spark, ducks, data_root, name, folder):
    job = getattr(entrypoints, name)
    result = job(spark, os.path.join(data_root, folder))
    expected = ducks[folder].execute(STATEMENTS[name])
    expected_cols = [d[0] for d in expected.description]
    assert result.columns == expected_cols
    assert_same_rows([tuple(r) for r in result.collect()], expected.fetchall(), expected_cols)
