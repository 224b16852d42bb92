"""Small Parquet tables for the corpus operators, which locate rows by their place in a file."""

from __future__ import annotations

import itertools

import pytest


@pytest.fixture
def table(spark, tmp_path):
    names = itertools.count()

    def write(rows: list[tuple], schema: str, files: int = 2):
        path = str(tmp_path / f"table-{next(names)}")
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(path)
        return spark.read.parquet(path)

    return write


@pytest.fixture
def docs(table):
    """Documents with columns named like those that operators add."""

    def write(rows: list[tuple]):
        schema = "doc_id long, text string, file string, row int, score double, kept boolean, fingerprint string"
        return table([(*r, "f", 1, 0.5, True, "x") for r in rows], schema)

    return write
