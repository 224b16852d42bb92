"""Accuracy and distribution reports against pandas over the same scored readings."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fermata.operators.spectra import preprocess
from fermata.plans import scoring as S


@pytest.fixture(scope="module")
def scores(spark, duck, data_dir) -> pd.DataFrame:
    rows = S.run_score_readings(spark, data_dir).toPandas()
    facts = duck.execute("SELECT DISTINCT id, vessel, recipe, time_h, fault_ref, fault_flag FROM raw_readings").df()
    rows = rows.merge(facts, on="id", validate="one_to_one")
    rows["measured"], rows["predicted"] = rows["penicillin_concentration_g_l"], rows["predicted_penicillin_concentration"]
    rows["e"] = rows["predicted"] - rows["measured"]
    return rows


def check(job: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    """Same keys, and the same values in every column that ``want`` has."""
    got = job.sort_values(keys).reset_index(drop=True)
    want = want.reset_index().sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[list(want.columns)], want, check_dtype=False, rtol=1e-9, atol=1e-9)


def metrics(groups) -> pd.DataFrame:
    return groups["e"].agg(
        readings="size", rmse=lambda e: np.sqrt((e**2).mean()), mae=lambda e: e.abs().mean(), mean_error="mean"
    )


def test_accuracy_by_batch(spark, data_dir, scores):
    groups = scores.groupby("batch_number")
    want = metrics(groups).assign(
        vessel=groups["vessel"].first(), mean_measured=groups["measured"].mean(), mean_predicted=groups["predicted"].mean()
    )
    check(S.run_accuracy_by_batch(spark, data_dir).toPandas(), want, ["batch_number"])


@pytest.mark.parametrize("key", ["recipe", "vessel"])
def test_accuracy_by_key(spark, data_dir, scores, key):
    groups = scores.groupby(key, dropna=False)
    want = metrics(groups).assign(batches=groups["batch_number"].nunique())
    job = S.run_accuracy_by_recipe
    if key == "vessel":
        want["max_abs_error"] = groups["e"].agg(lambda e: e.abs().max())
        job = S.run_accuracy_by_vessel
    check(job(spark, data_dir).toPandas(), want, [key])


def test_accuracy_by_fault_state(spark, data_dir, scores):
    states = scores.assign(
        fault_reference=scores["fault_ref"].fillna(0).astype(int), fault_flag=scores["fault_flag"].fillna(0).astype(int)
    )
    keys = ["fault_reference", "fault_flag"]
    check(S.run_accuracy_by_fault_state(spark, data_dir).toPandas(), metrics(states.groupby(keys)), keys)


def test_concentration_trajectory(spark, data_dir, scores):
    timed = scores[scores["time_h"].notna()]
    groups = timed.assign(hour=np.floor(timed["time_h"]).astype(int)).groupby(["batch_number", "hour"])
    want = groups.agg(readings=("id", "size"), mean_measured=("measured", "mean"), mean_predicted=("predicted", "mean"))
    check(S.run_concentration_trajectory(spark, data_dir).toPandas(), want, ["batch_number", "hour"])


def test_concentration_distribution(spark, data_dir, scores):
    long = scores.melt(value_vars=["measured", "predicted"], var_name="series", value_name="v")
    long["bin_lo"] = np.floor(long["v"] / 0.5) * 0.5
    want = long.groupby(["series", "bin_lo"]).size().to_frame("readings").reset_index("bin_lo")
    want["bin_hi"] = want["bin_lo"] + 0.5
    check(S.run_concentration_distribution(spark, data_dir, 0.5).toPandas(), want, ["series", "bin_lo"])


def test_residual_outliers_are_strictly_beyond_the_factor(spark):
    # Errors of batch 1 are 0 but for one; batch 2 has a single reading.
    rows = [(i, 1, 0.0, 0.0) for i in range(15)] + [(15, 1, 0.0, 8.0), (16, 2, 0.0, 9.0)]
    scored = spark.createDataFrame(
        rows, "id long, batch_number long, penicillin_concentration_g_l double, predicted_penicillin_concentration double"
    )
    assert [(r.id, r.residual, r.batch_rmse) for r in S.residual_outliers(scored).collect()] == [(15, 8.0, 2.0)]
    assert S.residual_outliers(scored, factor=4.0).count() == 0


def test_model_comparison(spark, data_dir, scores):
    got = S.run_model_comparison(spark, data_dir).toPandas().set_index("model_id")
    assert len(got) == S.models_table(spark, data_dir).where(F.col("target") == S.TARGET).count()
    chosen = got.loc[S.choose_model(S.models_table(spark, data_dir))["model_id"]]
    assert chosen["readings"] == len(scores)
    assert chosen["rmse"] == pytest.approx(np.sqrt((scores["e"] ** 2).mean()))


def test_spectral_drift(spark, data_dir, scores):
    row = S.choose_model(S.models_table(spark, data_dir))
    model = S.compile_model(row)
    spectra = S.batched_spectra(S.raw_readings(spark, data_dir), model.wavenumbers).toPandas()
    z = (preprocess(np.stack(spectra["spectrum"]), model.params) - model.mean) / model.scale
    drift = spectra[["id"]].assign(d=(z**2).mean(axis=1)).merge(scores[["id", "batch_number"]], on="id")
    want = drift.groupby("batch_number")["d"].agg(readings="size", mean_drift="mean", max_drift="max")
    check(S.run_spectral_drift_by_batch(spark, data_dir).toPandas(), want, ["batch_number"])


def test_results_view_has_every_scored_reading(spark, data_dir, scores):
    got = S.run_results_view(spark, data_dir).toPandas().set_index("id").sort_index()
    want = scores.set_index("id").sort_index()
    assert got.index.equals(want.index)
    assert np.allclose(got["predicted_penicillin_concentration"], want["predicted"])
    assert (got["batch_number"] == want["batch_number"]).all()
