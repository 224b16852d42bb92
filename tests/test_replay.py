"""The scheduler's run log replayed: a failed backfill, late attempts, and all three tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from fermata.plans import incremental as I
from fermata.plans import scheduler


def test_tables_hold_what_the_last_successful_runs_cover(spark, data_dir, tmp_path, monkeypatch):
    batched, root = I.load_batched(spark, data_dir), str(tmp_path / "warehouse")
    d0, day = I.day_zero_us(batched), I.MICROS_PER_DAY
    # A made-up log: the backfill fails, and the last load and the last score run fail as well.
    log = [
        ("backfill", 1.0, "failed", True), ("load", 1.5, "success", False), ("score", 1.5, "success", False),
        ("load", 2.5, "success", False), ("load", 3.0, "failed", False), ("score", 3.0, "running", False),
    ]
    runs = spark.createDataFrame([(job, d0 + int(at * day), state, full) for job, at, state, full in log],
                                 "job string, now long, state string, full_backfill boolean")
    monkeypatch.setattr(scheduler, "scheduler_runs", lambda *_: runs.withColumn("logical_ts", F.timestamp_micros("now")))
    I.replay_runs(spark, data_dir, root)
    sample, raman = I.context_sinks(root)
    predictions = I.Sink(f"{root}/t_raman_prediction", I.PREDICTION_SCHEMA, None)
    for sink, last in ((sample, 2.5), (raman, 2.5), (predictions, 1.5)):
        got = [r.id for r in I.read_sink(spark, sink).select("id").collect()]
        want = I.due_readings(batched, d0 - day, d0 + int(last * day)).select("id").collect()
        assert sorted(got) == sorted(r.id for r in want) and got
