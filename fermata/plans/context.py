"""Batch context and the two warehouse context tables.

Every plan here starts from a narrow projection of the raw readings, so the 1,601 channel
columns are never read, collapses repeated landings on that projection, and labels readings
with their batch through the blocked segmented scan in :mod:`fermata.operators.batches`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fermata.functions.columns import (
    conform_schema,
    fill_nulls,
    rename_columns,
)
from fermata.operators.batches import (
    assign_timestamps,
    batch_bounds,
    batch_first_id,
    number_batches,
    segment_batches,
)
from fermata.operators.sequence import dense_row_number
from fermata.schema import (
    RAMAN_CONTEXT_RENAMES,
    RAMAN_CONTEXT_SCHEMA,
    SAMPLE_CONTEXT_RENAMES,
    SAMPLE_CONTEXT_SCHEMA,
)
from fermata.sources.readings import collapse_copies, read_raw_readings, table_path
from fermata.sources.tables import parquet_overwrite, shared_scratch

SEGMENT_COLUMNS = ("id", "vessel", "time_h")
DEFAULT_ANCHOR_TS = dt.datetime(2026, 3, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)


def raw_readings(spark: SparkSession, data_dir: str, channels: bool = True) -> DataFrame:
    """The raw readings of a data folder; ``channels=False`` declares the reading columns only."""
    return read_raw_readings(spark, table_path(data_dir, "raw_readings"), channels)


def distinct_readings(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per id over a narrow projection (copies are identical, any one will do)."""
    cols = list(dict.fromkeys(["id", *columns]))
    return collapse_copies(raw.select(*cols))


def batched_readings(raw: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Batched readings, one per id, with ``batch_start_id``, ``batch_number`` and ``columns``."""
    return segment_batches(distinct_readings(raw, [*SEGMENT_COLUMNS, *columns]))


def batch_context(raw: DataFrame) -> DataFrame:
    """The batch context dataset: id, time_h, batch_number, sample_ts, vessel."""
    return batched_readings(raw, ["sample_ts"]).select(
        "id", "time_h", "batch_number", "sample_ts", "vessel"
    )


def sample_context(batched: DataFrame) -> DataFrame:
    """``t_sample_context`` rows from batched readings carrying the sample columns."""
    renamed = rename_columns(
        batched.select(*SAMPLE_CONTEXT_RENAMES, "id", "batch_number", "sample_ts"),
        SAMPLE_CONTEXT_RENAMES,
    )
    return conform_schema(fill_nulls(renamed), SAMPLE_CONTEXT_SCHEMA)


def raman_context(batched: DataFrame) -> DataFrame:
    """``t_raman_context`` rows (flags only, no spectra) from batched readings."""
    renamed = rename_columns(
        batched.select("id", "batch_number", "sample_ts", *RAMAN_CONTEXT_RENAMES, "fault_flag"),
        RAMAN_CONTEXT_RENAMES,
    )
    return conform_schema(
        fill_nulls(renamed, ["1_raman_spec_recorded", "2_pat_control", "fault_flag"]),
        RAMAN_CONTEXT_SCHEMA,
    )


SAMPLE_SOURCE_COLUMNS = ("sample_ts", *SAMPLE_CONTEXT_RENAMES)
RAMAN_SOURCE_COLUMNS = ("sample_ts", *RAMAN_CONTEXT_RENAMES, "fault_flag")


def run_number_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start readings with their dense batch numbers."""
    readings = distinct_readings(raw_readings(spark, data_dir, channels=False), [*SEGMENT_COLUMNS, "sample_ts"])
    return number_batches(readings).select("start_id", "vessel", "sample_ts", "batch_number")


def run_batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open id ranges of every batch."""
    readings = distinct_readings(raw_readings(spark, data_dir, channels=False), SEGMENT_COLUMNS)
    return batch_bounds(readings)


def run_batch_first_id(spark: SparkSession, data_dir: str, batch: int = 31) -> DataFrame:
    """The first id of batch 31 (or of the last batch when there are fewer)."""
    readings = distinct_readings(raw_readings(spark, data_dir, channels=False), SEGMENT_COLUMNS)
    return batch_first_id(number_batches(readings, keep=()), batch)


def run_assign_timestamps(
    spark: SparkSession,
    data_dir: str,
    anchor_ts: dt.datetime = DEFAULT_ANCHOR_TS,
    batch: int = 31,
    step_ms: int = 60,
) -> DataFrame:
    """Replay clock of every batched reading, anchored at the first reading of a batch."""
    readings = distinct_readings(raw_readings(spark, data_dir, channels=False), SEGMENT_COLUMNS)
    batched = segment_batches(readings).select("id")
    starts = number_batches(readings, keep=())
    return assign_timestamps(batched, starts, anchor_ts, batch, step_ms).select("id", "replay_ts")


def run_assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense row numbers in export (id) order over distinct ids."""
    ids = raw_readings(spark, data_dir, channels=False).select("id").distinct()
    return dense_row_number(ids, "id", "row_no")


def run_build_batch_context(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Write the batch context dataset (overwritten as a whole) and read it back."""
    out = shared_scratch(spark, "batch-context")
    parquet_overwrite(batch_context(raw_readings(spark, data_dir, channels=False)), out, files=files)
    return spark.read.parquet(out)


def run_build_sample_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """``t_sample_context`` rows for every batched reading."""
    return sample_context(batched_readings(raw_readings(spark, data_dir, channels=False), SAMPLE_SOURCE_COLUMNS))


def run_build_raman_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """``t_raman_context`` rows for every batched reading."""
    return raman_context(batched_readings(raw_readings(spark, data_dir, channels=False), RAMAN_SOURCE_COLUMNS))


# Reference SQL (DuckDB) for the relational queries above, over the tables as views ------------

DISTINCT_READINGS_SQL = """
    SELECT DISTINCT id, vessel, recipe, batch_ref, time_h, sample_ts, landed_at, penicillin_g_l,
           fault_ref, control_ref, raman_recorded, pat_ref, fault_flag,
           biomass_g_l, substrate_g_l, dissolved_o2_pct
    FROM raw_readings
"""

BATCHED_READINGS_SQL = f"""
    WITH r AS ({DISTINCT_READINGS_SQL}),
    starts AS (
        SELECT id AS start_id, vessel AS start_vessel, sample_ts AS start_ts,
               row_number() OVER (ORDER BY id) AS batch_number
        FROM r WHERE time_h = 0.2
    ),
    lab AS (
        SELECT r.*, max(CASE WHEN time_h = 0.2 THEN id END)
                   OVER (PARTITION BY vessel ORDER BY id ROWS UNBOUNDED PRECEDING) AS batch_start_id
        FROM r
    )
    SELECT lab.*, starts.batch_number FROM lab JOIN starts ON starts.start_id = lab.batch_start_id
"""

NUMBER_BATCHES_SQL = f"""
    WITH r AS ({DISTINCT_READINGS_SQL})
    SELECT id AS start_id, vessel, sample_ts, row_number() OVER (ORDER BY id) AS batch_number
    FROM r WHERE time_h = 0.2
"""

BATCH_BOUNDS_SQL = f"""
    WITH r AS ({DISTINCT_READINGS_SQL}),
    s AS (SELECT id AS start_id, vessel, row_number() OVER (ORDER BY id) AS batch_number
          FROM r WHERE time_h = 0.2),
    e AS (SELECT vessel, max(id) + 1 AS vessel_end FROM r GROUP BY vessel)
    SELECT batch_number, s.vessel, start_id,
           coalesce(lead(start_id) OVER (PARTITION BY s.vessel ORDER BY start_id), e.vessel_end) AS end_id
    FROM s JOIN e ON s.vessel = e.vessel
"""

BATCH_FIRST_ID_SQL = f"""
    WITH b AS ({BATCHED_READINGS_SQL}),
    pick AS (SELECT coalesce(max(CASE WHEN batch_number = 31 THEN batch_number END),
                             max(batch_number)) AS bn FROM b)
    SELECT bn AS batch_number, (SELECT min(id) FROM b WHERE batch_number = bn) AS first_id FROM pick
"""

ASSIGN_TIMESTAMPS_SQL = f"""
    WITH b AS ({BATCHED_READINGS_SQL}),
    p AS (SELECT id, batch_number, row_number() OVER (ORDER BY id) AS pos FROM b),
    pick AS (SELECT coalesce(max(CASE WHEN batch_number = 31 THEN batch_number END),
                             max(batch_number)) AS bn FROM b),
    p0 AS (SELECT min(pos) AS p0 FROM p WHERE batch_number = (SELECT bn FROM pick))
    SELECT id, TIMESTAMPTZ '2026-03-01 00:00:00.123456+00'
               + to_microseconds(CAST((pos - (SELECT p0 FROM p0)) * 60000 AS BIGINT)) AS replay_ts
    FROM p
"""

ASSIGN_ROW_IDS_SQL = """
    SELECT id, row_number() OVER (ORDER BY id) AS row_no FROM (SELECT DISTINCT id FROM raw_readings)
"""

BATCH_CONTEXT_SQL = f"""
    SELECT id, time_h, batch_number, sample_ts, vessel FROM ({BATCHED_READINGS_SQL})
"""

SAMPLE_CONTEXT_SQL = f"""
    SELECT coalesce(CASE WHEN isnan(time_h) THEN 0 ELSE time_h END, 0.0) AS time_hrs,
           coalesce(CASE WHEN isnan(penicillin_g_l) THEN 0 ELSE penicillin_g_l END, 0.0)
               AS penicillin_concentration_g_l,
           coalesce(fault_ref, 0) AS fault_reference,
           coalesce(control_ref, 0) AS recipe_0_or_operator_1_controlled,
           id, batch_number, sample_ts
    FROM ({BATCHED_READINGS_SQL})
"""

RAMAN_CONTEXT_SQL = f"""
    SELECT id, batch_number, sample_ts, coalesce(raman_recorded, 0) AS "1_raman_spec_recorded",
           coalesce(pat_ref, 0) AS "2_pat_control", coalesce(fault_flag, 0) AS fault_flag
    FROM ({BATCHED_READINGS_SQL})
"""
