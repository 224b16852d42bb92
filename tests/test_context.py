"""Batch segmentation and context tables against DuckDB reference SQL and small hand cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from fermata.operators.batches import range_join, segment_batches
from fermata.plans import context as C

CASES = [
    ("run_number_batches", C.NUMBER_BATCHES_SQL, ["start_id"]),
    ("run_batch_bounds", C.BATCH_BOUNDS_SQL, ["batch_number"]),
    ("run_batch_first_id", C.BATCH_FIRST_ID_SQL, ["batch_number"]),
    ("run_assign_timestamps", C.ASSIGN_TIMESTAMPS_SQL, ["id"]),
    ("run_assign_row_ids", C.ASSIGN_ROW_IDS_SQL, ["id"]),
    ("run_build_batch_context", C.BATCH_CONTEXT_SQL, ["id"]),
    ("run_build_sample_context", C.SAMPLE_CONTEXT_SQL, ["id"]),
    ("run_build_raman_context", C.RAMAN_CONTEXT_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, job, sql, key):
    assert_frames_match(getattr(C, job)(spark, data_dir), sql, duck, key)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "id long, vessel string, time_h double")


def test_segments_hand_case(spark):
    rows = [(1, "A", 0.6), (2, "A", 0.2), (3, "A", 0.4), (4, "A", 0.2), (5, "A", 0.2),
            (6, "A", 0.4), (7, "A", None)]
    got = segment_batches(_readings(spark, rows)).orderBy("id").collect()
    assert [r.id for r in got] == [2, 3, 4, 5, 6, 7]
    assert [r.batch_number for r in got] == [1, 1, 2, 3, 3, 3]


def test_segments_do_not_depend_on_blocks_or_partitions(spark):
    rows = [(i, "AB"[(i // 7) % 2], 0.2 if i % 5 == 0 else 1.0) for i in range(1, 200)]
    df = _readings(spark, rows)
    base = {(r.id, r.batch_number) for r in segment_batches(df).collect()}
    for block, parts in [(3, 1), (8, 5), (64, 3)]:
        got = segment_batches(df.repartition(parts), block_size=block).collect()
        assert {(r.id, r.batch_number) for r in got} == base


def test_no_start_gives_nothing(spark):
    df = _readings(spark, [(1, "A", 0.4), (2, "A", 0.6)])
    assert segment_batches(df).count() == 0


def test_range_join_edges(spark):
    pts = spark.createDataFrame([(4,), (5,), (9,), (10,)], "k long")
    iv = spark.createDataFrame([(5, 10)], "lo long, hi long")
    got = sorted(r.k for r in range_join(pts, iv, "k", "lo", "hi", bin_width=3).collect())
    assert got == [5, 9]
    plan = range_join(pts, iv, "k", "lo", "hi", bin_width=3)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_segmented_scan_windows_are_partitioned(spark, data_dir):
    """Windows over readings are partitioned by block; only the per-block tables are global."""
    df = C.run_build_sample_context(spark, data_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "NestedLoop" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "_seq_block" not in line:
            # a window without a block key may only order the small block table
            assert "_seq_n" in line or "_seq_tail" in line, line
