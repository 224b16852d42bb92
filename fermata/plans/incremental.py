"""Incremental loads of the context and prediction tables, safe to repeat and to resume.

Which readings are due at a run's ``now``: the batched readings with
``window_start < sample_ts <= now`` and ``landed_at <= now``, where ``window_start`` is the
first run's ``now`` minus its lookback (microsecond bounds, no rounding to seconds).

Every sink keeps its own progress: a small log table inside the sink's folder (``_progress``,
which readers of the sink ignore) with one record per committed run. A run

1. reads the sink's last committed ``now`` (none when the sink or its log is missing; only a
   missing table counts as empty, any other read error fails the run),
2. takes the due readings that were not due at that point (sampled or landed after it),
3. removes those already in the sink by an anti-join on (id, sample date), so partition pruning
   limits the sink side to the dates the increment touches,
4. writes the increment to a staging folder (materialised, so the append cannot see itself),
5. appends it to the sink, partitioned by sample date, and records its ``now`` in the log.

A run that stops anywhere before step 5 ends leaves no progress record; the next run starts
from the last committed ``now`` again, and the anti-join drops whatever the stopped run had
already written, so the increment is completed and never duplicated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.functions.columns import MICROS_PER_DAY
from fermata.plans.scoring import (
    TARGET,
    choose_model,
    compile_model,
    models_table,
    raw_predictions,
)
from fermata.plans.context import (
    RAMAN_SOURCE_COLUMNS,
    SAMPLE_SOURCE_COLUMNS,
    batched_readings,
    raman_context,
    raw_readings,
    sample_context,
)
from fermata.schema import PREDICTION_SCHEMA, RAMAN_CONTEXT_SCHEMA, SAMPLE_CONTEXT_SCHEMA
from fermata.sources.tables import scan_if_exists, shared_scratch, with_sample_date, written

MINUTE = 60_000_000
LOAD_LOOKBACK = 7 * MINUTE
SCORE_LOOKBACK = 5 * MINUTE
BACKFILL_LOOKBACK = 2 * MICROS_PER_DAY

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("now_us", T.LongType()),
        T.StructField("window_start_us", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("full", T.BooleanType()),
    ]
)


def with_date_field(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with the ``sample_date`` partition column appended."""
    return T.StructType([*schema.fields, T.StructField("sample_date", T.DateType())])


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


@dataclass(frozen=True)
class Progress:
    now_us: int | None
    window_start_us: int | None


def read_progress(spark: SparkSession, sink: str) -> Progress:
    """The sink's last committed ``now`` and its window start; empty when no run has begun.

    A sink has a window start but no ``now`` while its first run is not yet committed.
    """
    log = scan_if_exists(spark, f"{sink}/_progress", PROGRESS_SCHEMA)
    if log is None:
        return Progress(None, None)
    row = log.agg(F.max("now_us").alias("now"), F.min("window_start_us").alias("start")).first()
    return Progress(row["now"], row["start"])


def due_readings(batched: DataFrame, window_start_us: int, now_us: int) -> DataFrame:
    """Batched readings sampled in (window_start, now] and landed by now."""
    start, now = F.timestamp_micros(F.lit(window_start_us)), F.timestamp_micros(F.lit(now_us))
    return batched.where((F.col("sample_ts") > start) & (F.col("sample_ts") <= now) & (F.col("landed_at") <= now))


def new_since(due: DataFrame, committed_us: int | None) -> DataFrame:
    """Due readings that were not yet due at the last committed run."""
    if committed_us is None:
        return due
    committed = F.timestamp_micros(F.lit(committed_us))
    return due.where((F.col("sample_ts") > committed) | (F.col("landed_at") > committed))


@dataclass(frozen=True)
class Sink:
    """A partitioned warehouse table and how to build its rows from batched readings."""

    path: str
    schema: T.StructType
    build: Callable[[DataFrame], DataFrame]


def write_progress(spark: SparkSession, sink: str, *record) -> None:
    spark.createDataFrame([record], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{sink}/_progress")


def open_window(spark: SparkSession, sink: str, window_start_us: int, full: bool) -> Progress:
    """Record where a sink's first run starts, before any row is written; later runs keep that start.

    If the first run stops half-way, the next one covers its window as well.
    """
    progress = read_progress(spark, sink)
    if progress.window_start_us is None:
        write_progress(spark, sink, None, window_start_us, 0, full)
        progress = Progress(None, window_start_us)
    return progress


def load_sink(
    spark: SparkSession,
    batched: DataFrame,
    sink: Sink,
    now: dt.datetime,
    lookback_us: int,
    full: bool = False,
) -> DataFrame:
    """Append to one sink what became due since its own last committed run; return the increment."""
    now_us = micros(now)
    progress = open_window(spark, sink.path, now_us - lookback_us, full)
    window_start = progress.window_start_us
    if full:
        # A backfill also repairs what an outage longer than its lookback left out.
        window_start = min(window_start, now_us - lookback_us)
        candidates = due_readings(batched, window_start, now_us)
    else:
        candidates = new_since(due_readings(batched, window_start, now_us), progress.now_us)
    rows = with_sample_date(sink.build(candidates))
    existing = scan_if_exists(spark, sink.path, with_date_field(sink.schema))
    if existing is not None:
        ordered = rows.columns
        rows = rows.join(existing.select("id", "sample_date"), ["id", "sample_date"], "left_anti").select(*ordered)
    staging = f"{sink.path}/_staging/{now_us}-{uuid.uuid4().hex}"
    rows.write.parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    count = staged.count()
    if count:
        staged.write.mode("append").partitionBy("sample_date").parquet(sink.path)
    write_progress(spark, sink.path, now_us, window_start, count, full)
    return staged.drop("sample_date")


def read_sink(spark: SparkSession, sink: Sink) -> DataFrame:
    """The sink's rows in the declared column order (without the partition column)."""
    df = scan_if_exists(spark, sink.path, with_date_field(sink.schema))
    if df is None:
        return spark.createDataFrame([], sink.schema)
    return df.select(*[f.name for f in sink.schema.fields])


def context_sinks(root: str) -> tuple[Sink, Sink]:
    sample = Sink(f"{root}/t_sample_context", SAMPLE_CONTEXT_SCHEMA, sample_context)
    raman = Sink(f"{root}/t_raman_context", RAMAN_CONTEXT_SCHEMA, raman_context)
    return sample, raman


LOAD_COLUMNS = tuple(dict.fromkeys(["sample_ts", "landed_at", *SAMPLE_SOURCE_COLUMNS, *RAMAN_SOURCE_COLUMNS]))


def load_context_tables(
    spark: SparkSession,
    batched: DataFrame,
    root: str,
    now: dt.datetime,
    lookback_us: int = LOAD_LOOKBACK,
    full: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """One load run: both context tables, each from its own resume point."""
    sample, raman = context_sinks(root)
    for sink in (sample, raman):
        open_window(spark, sink.path, micros(now) - lookback_us, full)
    return (
        load_sink(spark, batched, sample, now, lookback_us, full),
        load_sink(spark, batched, raman, now, lookback_us, full),
    )


def day_zero_us(batched: DataFrame) -> int:
    """Microseconds of the UTC midnight at or before the earliest batched sample time."""
    first = batched.agg(F.min(F.unix_micros("sample_ts"))).first()[0]
    return (first // MICROS_PER_DAY) * MICROS_PER_DAY


def load_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batched readings with everything the loads need, materialised once per job."""
    batched = batched_readings(raw_readings(spark, data_dir, channels=False), LOAD_COLUMNS)
    path = shared_scratch(spark, "batched")
    batched.write.parquet(path)
    return spark.read.parquet(path)


def prediction_sink(root: str, raw: DataFrame, model) -> Sink:
    """The prediction table; its rows are scored from the raw spectra of the increment's ids.

    The increment's id range becomes a literal filter on the raw scan, so Parquet skips the row
    groups outside it (ids increase in export order); only the increment's rows are scored.
    """

    def build(candidates: DataFrame) -> DataFrame:
        ids = candidates.select(
            "id", "batch_number", "sample_ts", F.coalesce(F.nanvl(F.col(TARGET), F.lit(0.0)), F.lit(0.0)).alias("_y")
        )
        bounds = ids.agg(F.min("id"), F.max("id")).first()
        if bounds[0] is None:
            return ids.select(
                "id", "batch_number", "sample_ts", F.col("_y").alias("penicillin_concentration_g_l"),
                F.lit(None).cast("double").alias("predicted_penicillin_concentration"),
            ).limit(0)
        window = raw.where(F.col("id").between(int(bounds[0]), int(bounds[1])))
        preds = raw_predictions(window, [model], ["_pred"]).select("id", "_pred").dropDuplicates(["id"])
        return ids.join(preds, "id").select(
            "id",
            "batch_number",
            "sample_ts",
            F.col("_y").alias("penicillin_concentration_g_l"),
            F.col("_pred").alias("predicted_penicillin_concentration"),
        )

    return Sink(f"{root}/t_raman_prediction", PREDICTION_SCHEMA, build)


def unscored_readings(spark: SparkSession, sample: Sink, predictions: Sink) -> DataFrame:
    """Sample context rows whose reading the prediction table lacks.

    No time mark is involved, so readings that were loaded late are found whatever has been scored since. Both
    tables hold a reading once and the predictions hold no others, so dates with equal counts are complete, and only
    the remaining dates are compared.
    """
    loaded = scan_if_exists(spark, sample.path, with_date_field(sample.schema))
    if loaded is None:
        return spark.createDataFrame([], with_date_field(sample.schema))
    scored = scan_if_exists(spark, predictions.path, with_date_field(predictions.schema))
    if scored is None:
        return loaded
    counts = loaded.select("sample_date", F.lit(1).alias("n")).unionByName(scored.select("sample_date", F.lit(-1).alias("n")))
    open_dates = [r.sample_date for r in counts.groupBy("sample_date").agg(F.sum("n").alias("n")).where("n <> 0").collect()]
    within = F.col("sample_date").isin(open_dates)
    return loaded.where(within).join(scored.where(within).select("id", "sample_date"), ["id", "sample_date"], "left_anti")


def score_loaded_readings(spark: SparkSession, sample: Sink, predictions: Sink) -> DataFrame:
    """Score what the sample context table holds and the prediction table lacks; return the appended rows.

    Without such readings nothing is written.
    """
    missing = written(unscored_readings(spark, sample, predictions), "unscored")
    scored = predictions.build(missing.withColumnRenamed("penicillin_concentration_g_l", TARGET))
    if missing.isEmpty():
        return scored
    rows = written(with_sample_date(scored), "scored")
    rows.write.mode("append").partitionBy("sample_date").parquet(predictions.path)
    return rows.drop("sample_date")


# Jobs over a data folder ---------------------------------------------------------------------


def run_backfill_context_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two days before day0 + 3 days, twice; the second run must add nothing."""
    batched = load_batched(spark, data_dir)
    now = from_micros(day_zero_us(batched) + 3 * MICROS_PER_DAY)
    root = shared_scratch(spark, "warehouse")
    for _ in range(2):
        load_context_tables(spark, batched, root, now, BACKFILL_LOOKBACK, full=True)
    return read_sink(spark, context_sinks(root)[0])


def run_incremental_context_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads at day0 + 1 day, + 2 days and + 2.5 days; the rows the last run appended."""
    batched = load_batched(spark, data_dir)
    d0 = day_zero_us(batched)
    root = shared_scratch(spark, "warehouse")
    for days in (1.0, 2.0):
        load_context_tables(spark, batched, root, from_micros(d0 + int(days * MICROS_PER_DAY)))
    appended, _ = load_context_tables(spark, batched, root, from_micros(d0 + int(2.5 * MICROS_PER_DAY)))
    return appended


def run_incremental_score(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Scoring runs at day0 + 1 day, + 2 days and + 2.5 days; the rows the last run appended."""
    raw = raw_readings(spark, data_dir)
    model = compile_model(choose_model(models_table(spark, data_dir), model_id))
    batched = load_batched(spark, data_dir)
    d0 = day_zero_us(batched)
    sink = prediction_sink(shared_scratch(spark, "warehouse"), raw, model)
    appended = None
    for days in (1.0, 2.0, 2.5):
        appended = load_sink(spark, batched, sink, from_micros(d0 + int(days * MICROS_PER_DAY)), SCORE_LOOKBACK)
    return appended


def run_incremental_score_from_sample_table(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Load and score at day0 + 1.5 days, load again at day0 + 2.5 days, and return what the next scoring appends."""
    model = compile_model(choose_model(models_table(spark, data_dir), model_id))
    batched = load_batched(spark, data_dir)
    d0, root = day_zero_us(batched), shared_scratch(spark, "warehouse")
    sample, predictions = context_sinks(root)[0], prediction_sink(root, raw_readings(spark, data_dir), model)
    open_window(spark, sample.path, d0 + MICROS_PER_DAY - LOAD_LOOKBACK, full=False)
    for days in (1.5, 2.5):
        load_sink(spark, batched, sample, from_micros(d0 + int(days * MICROS_PER_DAY)), LOAD_LOOKBACK)
        appended = score_loaded_readings(spark, sample, predictions)
    return appended


def run_context_rows_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample context rows sampled in [day0 + 1 day, day0 + 2 days], read by partition range."""
    from fermata.sources.tables import date_range_predicate, table_append_partitioned

    batched = load_batched(spark, data_dir)
    d0 = day_zero_us(batched)
    path = shared_scratch(spark, "sample-context")
    table_append_partitioned(sample_context(batched), path)
    lo = F.lit(from_micros(d0 + MICROS_PER_DAY))
    hi = F.lit(from_micros(d0 + 2 * MICROS_PER_DAY))
    table = spark.read.schema(with_date_field(SAMPLE_CONTEXT_SCHEMA)).parquet(path)
    return table.where(date_range_predicate(lo, hi)).select(*[f.name for f in SAMPLE_CONTEXT_SCHEMA.fields])


def run_partitioned_context_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample context stored by sample date, batch rows together, read back with the date."""
    from fermata.sources.tables import table_append_clustered

    batched = batched_readings(raw_readings(spark, data_dir, channels=False), SAMPLE_SOURCE_COLUMNS)
    path = shared_scratch(spark, "sample-context")
    table_append_clustered(sample_context(batched), path)
    return spark.read.schema(with_date_field(SAMPLE_CONTEXT_SCHEMA)).parquet(path)


def run_sink_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: rows loaded by day0 + 2 days (first load at day0 + 1 day), newest times, lag."""
    batched = load_batched(spark, data_dir)
    d0 = day_zero_us(batched)
    first, now = d0 + MICROS_PER_DAY, d0 + 2 * MICROS_PER_DAY
    loaded = due_readings(batched, first - LOAD_LOOKBACK, now)
    return loaded.groupBy("vessel").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.max("sample_ts").alias("max_sample_ts"),
        F.max("landed_at").alias("max_landed_at"),
        ((F.lit(now) - F.max(F.unix_micros("sample_ts"))).cast("double") / 1e6).alias("lag_s"),
    )


def replay_runs(spark: SparkSession, data_dir: str, root: str) -> None:
    """Fill the three tables under ``root`` as the scheduler's run log leaves them.

    Each committed run adds exactly the readings due at its ``now`` but not at the commit before, and attempts that
    failed leave nothing that the next commit does not make good. A table's last successful run therefore
    settles what it holds; the first backfill attempt, successful or not, settles where its window starts.
    """
    from fermata.plans.scheduler import scheduler_runs

    now, done = F.unix_micros("logical_ts"), F.col("state") == "success"
    first, loaded, scored = scheduler_runs(spark, data_dir).agg(
        F.min(F.when(F.col("full_backfill"), now)),
        F.max(F.when(done & F.col("job").isin("load", "backfill"), now)),
        F.max(F.when(done & (F.col("job") == "score"), now)),
    ).first()
    if first is None:
        return
    model = compile_model(choose_model(models_table(spark, data_dir)))
    batched = load_batched(spark, data_dir)
    predictions = prediction_sink(root, raw_readings(spark, data_dir), model)
    for sink, last in [*((sink, loaded) for sink in context_sinks(root)), (predictions, scored)]:
        if last is not None:
            open_window(spark, sink.path, first - BACKFILL_LOOKBACK, full=True)
            load_sink(spark, batched, sink, from_micros(last), LOAD_LOOKBACK)


def run_replay_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final sample context table after the scheduler's run log, whatever attempts failed."""
    root = shared_scratch(spark, "warehouse")
    replay_runs(spark, data_dir, root)
    return read_sink(spark, context_sinks(root)[0])
