"""Retraining in steps against training from scratch."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fermata.plans import retraining as R
from fermata.plans.context import raw_readings
from fermata.plans.training import train


@pytest.fixture(scope="module")
def late(spark, data_dir, tmp_path_factory):
    """The readings, where each vessel's first batch start lands a day after all others."""
    raw, path = raw_readings(spark, data_dir), str(tmp_path_factory.mktemp("late") / "raw")
    first = [r._first_start for r in R.vessel_first_starts(raw).collect()]
    last = raw.agg(F.max("landed_at")).first()[0]
    landed = F.when(F.col("id").isin(first), F.lit(last) + F.expr("interval 1 day")).otherwise(F.col("landed_at"))
    raw.withColumn("landed_at", landed).write.parquet(path)
    return spark.read.schema(raw.schema).parquet(path)


def test_steps_give_the_model_of_one_fit(spark, late, tmp_path):
    narrow = late.select("id", "vessel", "time_h", "landed_at")
    times = late.selectExpr("percentile_approx(unix_micros(landed_at), array(0.3, 0.7, 0.99, 1.0))").first()[0]
    for now in [*times, times[-1]]:
        got = R.retrain(spark, late, narrow, str(tmp_path), R.from_micros(now))
    want = train(late, training_batches=10**6)
    assert (got.model.training_rows, got.holdout_rows, got.selected) == (want.model.training_rows, want.holdout_rows, want.selected)
    assert np.allclose(got.rmse, want.rmse, rtol=1e-6)
    assert np.allclose(got.model.mean, want.model.mean) and np.allclose(got.model.std, want.model.std)
    assert np.allclose(got.model.coefficients[0], want.model.coefficients[0], rtol=1e-6, atol=1e-9)
    assert len(R.version_numbers(spark, f"{tmp_path}/statistics")) == len(set(times))
