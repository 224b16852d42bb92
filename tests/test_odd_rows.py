"""Relational jobs on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from conftest import TABLES
from fermata.plans import quality as Q
from fermata.plans import scheduler as S


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


def test_quarantine_holds_odd_readings_once(spark, odd_dir):
    got = Q.run_quarantine_invalid_readings(spark, odd_dir)
    assert got.count() == got.select("id").distinct().count() > 0
