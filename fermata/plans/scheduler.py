"""Reports over the scheduler's run log, and the link from readings to the load that took them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.functions.columns import seconds_between, utc_date
from fermata.operators.sequence import previous_in_sequence
from fermata.plans.context import BATCHED_READINGS_SQL, batched_readings, raw_readings
from fermata.sources.readings import read_scheduler_runs, table_path

TICK_MICROS = 300_000_000
HOUR_MICROS = 3_600_000_000
KNOWN_STATES = ("success", "failed", "skipped", "running")


def scheduler_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scheduler_runs(spark, table_path(data_dir, "scheduler_runs"))


def run_health(runs: DataFrame) -> DataFrame:
    """Per job and UTC run date: attempts by state, retries, distinct ticks, worst start delay."""
    state = F.col("state")
    return (
        runs.withColumn("run_date", utc_date("logical_ts"))
        .groupBy("job", "run_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            *[F.count_if(state == s).alias(n) for s, n in zip(KNOWN_STATES, ("succeeded", "failed", "skipped", "running"))],
            F.count_if(~F.coalesce(state.isin(*KNOWN_STATES), F.lit(False))).alias("other"),
            F.count_if(F.col("try_number") > 1).alias("retries"),
            F.count_distinct("logical_ts").alias("distinct_ticks"),
            F.max(seconds_between("logical_ts", "started_at")).alias("max_start_delay_s"),
        )
    )


def schedule_gaps(
    runs: DataFrame, jobs: tuple[str, ...] = ("load", "score"), tick_micros: int = TICK_MICROS
) -> DataFrame:
    """Consecutive successful ticks of a job more than two intervals apart."""
    ticks = (
        runs.where(F.col("job").isin(*jobs) & (F.col("state") == "success"))
        .select("job", F.unix_micros("logical_ts").alias("t"))
        .distinct()
    )
    with_prev = previous_in_sequence(ticks, ["job"], "t", [], block_size=86_400_000_000)
    gaps = with_prev.where((F.col("t") - F.col("prev_t")) > 2 * tick_micros)
    return gaps.select(
        "job",
        F.timestamp_micros("prev_t").alias("gap_start"),
        F.timestamp_micros("t").alias("gap_end"),
        (F.expr(f"(t - prev_t) div {tick_micros}") - 1).cast("long").alias("missed_ticks"),
    )


def reading_to_load_run(batched: DataFrame, runs: DataFrame, block_micros: int = HOUR_MICROS) -> DataFrame:
    """For each reading, the first successful load at or after both its sample and landing time.

    A load takes what became due since the load before it. Readings join these intervals by time
    block, so a bulk landing meets a few intervals and is never sorted or held in one task. The first
    load takes everything due before it. Ties in load time go to the smallest run id.
    """
    ticks = (
        runs.where(F.col("job").isin("load", "backfill") & (F.col("state") == "success"))
        .groupBy(F.unix_micros("logical_ts").alias("t"))
        .agg(F.min("run_id").alias("run_id"))
    )
    block = lambda micros: F.expr(f"{micros} div {block_micros}")
    intervals = previous_in_sequence(ticks, [], "t", [], block_size=86_400_000_000).select(
        "run_id", "t", "prev_t",
        F.explode(F.sequence(F.coalesce(block("prev_t"), block("t")), block("t"))).alias("block"),
    )
    first_block = ticks.agg(F.min(block("t"))).scalar()
    due = batched.select("id", "sample_ts", F.unix_micros(F.greatest("sample_ts", "landed_at")).alias("due"))
    taken = due.withColumn("block", F.greatest(block("due"), first_block)).join(
        intervals.withColumnRenamed("block", "_block"),
        (F.col("block") == F.col("_block"))
        & (F.col("due") <= F.col("t"))
        & (F.col("prev_t").isNull() | (F.col("due") > F.col("prev_t"))),
        "left",
    )
    return taken.withColumn("logical_ts", F.timestamp_micros("t")).select(
        "id",
        "run_id",
        "logical_ts",
        seconds_between("sample_ts", "logical_ts").alias("delay_s"),
    )


# Jobs over a data folder ---------------------------------------------------------------------


def run_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_health(scheduler_runs(spark, data_dir))


def run_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_gaps(scheduler_runs(spark, data_dir))


def run_reading_to_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    batched = batched_readings(raw_readings(spark, data_dir, channels=False), ["sample_ts", "landed_at"])
    return reading_to_load_run(batched, scheduler_runs(spark, data_dir))


# Reference SQL (DuckDB) ----------------------------------------------------------------------

RUN_HEALTH_SQL = """
    SELECT job, CAST(timezone('UTC', logical_ts) AS DATE) AS run_date, count(*) AS attempts,
           count(*) FILTER (WHERE state = 'success') AS succeeded,
           count(*) FILTER (WHERE state = 'failed') AS failed,
           count(*) FILTER (WHERE state = 'skipped') AS skipped,
           count(*) FILTER (WHERE state = 'running') AS running,
           count(*) FILTER (WHERE state IS NULL
                            OR state NOT IN ('success', 'failed', 'skipped', 'running')) AS other,
           count(*) FILTER (WHERE try_number > 1) AS retries,
           count(DISTINCT logical_ts) AS distinct_ticks,
           max(epoch_us(started_at) - epoch_us(logical_ts)) / 1e6 AS max_start_delay_s
    FROM scheduler_runs GROUP BY ALL
"""

SCHEDULE_GAPS_SQL = """
    WITH t AS (SELECT DISTINCT job, logical_ts FROM scheduler_runs
               WHERE job IN ('load', 'score') AND state = 'success'),
    l AS (SELECT job, lag(logical_ts) OVER (PARTITION BY job ORDER BY logical_ts) AS gap_start,
                 logical_ts AS gap_end FROM t)
    SELECT job, gap_start, gap_end,
           CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 300000000) - 1 AS BIGINT) AS missed_ticks
    FROM l WHERE epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""

READING_TO_LOAD_RUN_SQL = f"""
    WITH b AS ({BATCHED_READINGS_SQL}),
    t AS (SELECT logical_ts, min(run_id) AS run_id FROM scheduler_runs
          WHERE job IN ('load', 'backfill') AND state = 'success' GROUP BY logical_ts),
    m AS (SELECT b.id, b.sample_ts, t.run_id, t.logical_ts
          FROM b ASOF LEFT JOIN t ON t.logical_ts >= greatest(b.sample_ts, b.landed_at))
    SELECT id, run_id, logical_ts, (epoch_us(logical_ts) - epoch_us(sample_ts)) / 1e6 AS delay_s FROM m
"""
