"""Raw-zone landing, copies of spectra, and training on a window of batches."""

from __future__ import annotations

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from fermata.operators.spectra import preprocess
from fermata.plans import models as M
from fermata.plans import scoring as S
from fermata.plans import spectra as P
from fermata.plans import training as TR
from fermata.schema import ALL_CHANNELS, MODEL_CHANNELS, READING_COLUMNS
from fermata.sources.readings import land_csv, land_raw_readings


def landed(spark, path):
    return {r.id: r for r in spark.read.parquet(str(path)).select(*READING_COLUMNS, "spectrum").collect()}


def test_landing_keeps_each_reading_once_and_whole(spark, duck, data_dir, tmp_path):
    land_raw_readings(P.raw_readings(spark, data_dir), f"{tmp_path}/zone", rows_per_file=50)
    got = landed(spark, tmp_path / "zone")
    columns = ", ".join([*READING_COLUMNS, *(f"raman_{w}" for w in ALL_CHANNELS)])
    want = duck.execute(f"SELECT {columns} FROM raw_readings").df().drop_duplicates("id").set_index("id")
    assert set(got) == set(want.index)
    spectra = want[[f"raman_{w}" for w in ALL_CHANNELS]].astype(float)
    for i, row in got.items():
        assert np.array_equal(np.array(row.spectrum, float), spectra.loc[i].to_numpy(), equal_nan=True)
        assert row.vessel == want.loc[i, "vessel"]
    sizes = [spark.read.parquet(f).count() for f in glob.glob(f"{tmp_path}/zone/*.parquet")]
    assert max(sizes) <= 50 and sum(sizes) == len(got)


def test_csv_lands_like_parquet(spark, data_dir, tmp_path):
    few = P.raw_readings(spark, data_dir).orderBy("id", "landed_at").limit(12)
    few.write.parquet(f"{tmp_path}/few")
    few = spark.read.parquet(f"{tmp_path}/few")
    export = few.unionByName(few).coalesce(1).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    export.option("header", True).csv(f"{tmp_path}/csv")
    land_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/from-csv")
    land_raw_readings(few, f"{tmp_path}/from-parquet")
    a, b = landed(spark, tmp_path / "from-csv"), landed(spark, tmp_path / "from-parquet")
    assert str(sorted(a.items())) == str(sorted(b.items()))  # as text, because NaN differs from itself


def test_csv_with_other_columns_is_refused(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "vessel long, id long").write.option("header", True).csv(f"{tmp_path}/csv")
    with pytest.raises(Exception, match="(?i)header"):
        land_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/zone")


def test_spectra_are_not_shuffled_to_remove_copies(spark, data_dir):
    for job in (P.run_pack_spectrum, P.run_savgol_smooth, P.run_preprocess_spectra):
        result = job(spark, data_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
        assert result.count() == result.select("id").distinct().count()


def test_range_cut_takes_positions(spark, data_dir):
    whole = {r.id: r.spectrum for r in P.run_pack_spectrum(spark, data_dir, ALL_CHANNELS).collect()}
    for row in P.run_range_cut(spark, data_dir, 3, 9).collect():
        assert str(row.spectrum) == str(whole[row.id][3:9])


def test_later_batches_are_scored_by_models_of_the_window(spark, data_dir):
    raw = P.raw_readings(spark, data_dir)
    numbers = {r.id: r.batch_number for r in S.batched_readings(raw).collect()}
    window = max(numbers.values()) - 1
    assert window >= 1
    t = TR.train(raw, training_batches=window)
    rows = P.batched_spectra(raw, MODEL_CHANNELS, [TR.LABEL]).toPandas()
    later = rows[rows["id"].map(numbers) > window]
    assert t.model.training_rows + t.holdout_rows == len(rows) - len(later)
    x = preprocess(np.stack(later["spectrum"]))
    y = np.nan_to_num(later[TR.LABEL].to_numpy(float))
    scale = np.where(t.model.std == 0, 1, t.model.std)
    for row in TR.later_errors(raw, t, window).collect():
        predicted = t.model.intercept + ((x - t.model.mean) / scale) @ t.model.coefficients[row.n_components - 1]
        assert row.readings == len(later)
        assert row.rmse == pytest.approx(np.sqrt(np.mean((predicted - y) ** 2)), rel=1e-6)


def test_training_reads_only_the_id_ranges_of_its_window(spark, data_dir):
    rows = P.modelling_rows(P.raw_readings(spark, data_dir), training_batches=1)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id" in plan
    assert {r.batch_number for r in rows.select("batch_number").distinct().collect()} == {1}


def test_training_matrix_is_scaled_by_its_training_rows(spark, data_dir):
    rows = TR.run_training_matrix(spark, data_dir).toPandas()
    z = np.stack(rows["z"])[~rows["is_holdout"].to_numpy(bool)]
    assert np.allclose(z.mean(0), 0, atol=1e-8)
    assert np.all(np.isclose(z.std(0), 1, atol=1e-8) | np.isclose(z.std(0), 0, atol=1e-8))


def test_models_come_back_unchanged(spark, data_dir):
    stored = M.run_save_and_load_model(spark, data_dir).orderBy("model_id", "version").collect()
    assert str(stored) == str(S.models_table(spark, data_dir).orderBy("model_id", "version").collect())


def test_callers_predictor_sees_preprocessed_spectra(spark, data_dir):
    got = {r.id: r.prediction for r in S.run_apply_external_predictor(spark, data_dir, lambda x: x.max(axis=1)).collect()}
    want = {r.id: max(r.features) for r in P.run_preprocess_spectra(spark, data_dir).select("id", F.col("features")).collect()}
    assert got == pytest.approx(want)
