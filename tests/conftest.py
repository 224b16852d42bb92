"""Shared fixtures: one local Spark session, the sf0.01 tables, and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("raw_readings", "landed_readings", "soft_sensor_models", "scheduler_runs")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("fermata-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fermata-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    yield con
    con.close()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date):
        a, b = (a if not isinstance(a, dt.datetime) else a.date()), (b if not isinstance(b, dt.datetime) else b.date())
    if isinstance(a, float) or isinstance(b, float):
        if b is None:
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "__len__") and not isinstance(a, str):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(spark_df, duck_sql: str, con, key: list[str], rel=1e-9, abs_=1e-9):
    """Compare a Spark result with DuckDB SQL, row by row after sorting on ``key``."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(con.execute(duck_sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            a = None if a is pd.NaT else a
            b = None if b is pd.NaT else b
            if hasattr(a, "item") and not hasattr(a, "__len__"):
                a = a.item()
            if hasattr(b, "item") and not hasattr(b, "__len__"):
                b = b.item()
            if isinstance(a, pd.Timestamp):
                a = a.to_pydatetime()
            if isinstance(b, pd.Timestamp):
                b = b.to_pydatetime()
            assert _same(a, b, rel, abs_), (c, i, a, b, got.iloc[i].to_dict())
