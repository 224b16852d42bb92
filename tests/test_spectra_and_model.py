"""Filter identities, PLS against plain NIPALS, and scoring against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fermata.operators.pls import GroupStats, fit_pls, krylov_pls, rmse_from_stats
from fermata.operators.spectra import (
    linear_baseline,
    norris_williams,
    preprocess,
    preprocessing_matrix,
    savgol_smooth,
    savgol_weights,
)
from fermata.plans import scoring as S
from fermata.plans import spectra as P
from fermata.plans import training as TR
from fermata.schema import MODEL_CHANNELS


def test_savgol_weights_for_15_and_2():
    want = np.array([-78, -13, 42, 87, 122, 147, 162, 167, 162, 147, 122, 87, 42, -13, -78]) / 1105
    assert np.allclose(savgol_weights(15, 2), want, atol=1e-14)


def test_straight_line_laws():
    i = np.arange(1400, dtype=float)
    x = (3 + 2 * i)[None, :]
    assert np.allclose(linear_baseline(x), 0, atol=1e-9)
    y = norris_williams(x)
    assert np.allclose(y[0, 8:-8], 4 / 3)


def test_quadratic_kept_by_savgol():
    i = np.arange(200, dtype=float)
    x = (i * i)[None, :]
    assert np.allclose(savgol_smooth(x)[0, 7:-7], x[0, 7:-7])


def test_baseline_ignores_added_line_and_reverse_negates_derivative():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4, 300))
    line = 5 - 0.3 * np.arange(300)
    assert np.allclose(linear_baseline(x + line), linear_baseline(x))
    d = norris_williams(x)
    r = norris_williams(x[:, ::-1])[:, ::-1]
    assert np.allclose(d[:, 8:-8], -r[:, 8:-8])


def test_preprocessing_matrix_is_the_chain():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(5, 120))
    assert np.allclose(x @ preprocessing_matrix(120), preprocess(x), atol=1e-10)


def nipals(xs, yc, k):
    w_list, p_list, q_list = [], [], []
    e, f = xs.copy(), yc.copy()
    for _ in range(k):
        w = e.T @ f
        w = w / np.linalg.norm(w)
        t = e @ w
        tt = t @ t
        p = e.T @ t / tt
        q = f @ t / tt
        e = e - np.outer(t, p)
        f = f - q * t
        w_list.append(w), p_list.append(p), q_list.append(q)
    w_mat, p_mat = np.column_stack(w_list), np.column_stack(p_list)
    return w_mat @ np.linalg.solve(p_mat.T @ w_mat, np.array(q_list))


def test_krylov_pls_matches_nipals():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 12)) * rng.uniform(0.5, 3, size=12) + rng.normal(size=12)
    y = x @ rng.normal(size=12) + rng.normal(scale=0.1, size=80)
    st = GroupStats.of(np.hstack([x, y[:, None]]))
    model = fit_pls(st, 5)
    xs = (x - x.mean(0)) / x.std(0)
    for k in range(1, 6):
        assert np.allclose(model.coefficients[k - 1], nipals(xs, y - y.mean(), k), atol=1e-8)


def test_exact_fit_and_no_nan_past_rank():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=50), rng.normal(size=50)
    x = np.column_stack([a, b])
    y = 1 + 2 * a - b
    st = GroupStats.of(np.hstack([x, y[:, None]]))
    model = fit_pls(st, 4)
    assert all(np.isfinite(c).all() for c in model.coefficients)
    assert rmse_from_stats(model, model.coefficients[1], st) < 1e-9
    assert np.allclose(model.coefficients[3], model.coefficients[1])


def test_chan_merge_equals_one_pass():
    rng = np.random.default_rng(7)
    v = rng.normal(size=(30, 4)) + 100
    whole = GroupStats.of(v)
    merged = GroupStats.of(v[:11]).merge(GroupStats.of(v[11:]))
    assert np.allclose(whole.cross, merged.cross) and np.allclose(whole.mean, merged.mean)


def test_selection_ties_to_fewer_components():
    assert TR.select_components([0.5, 0.2, 0.3, 0.2]) == 2
    assert TR.select_components([None] * 5) == 1


def test_training_matches_numpy_on_the_same_rows(spark, data_dir):
    rows = P.modelling_rows(P.raw_readings(spark, data_dir))
    pdf = rows.select("grp", "penicillin_g_l", "spectrum").toPandas()
    x = preprocess(np.stack(pdf["spectrum"].to_numpy()))
    y = np.nan_to_num(pdf["penicillin_g_l"].to_numpy(dtype=float))
    train = (pdf["grp"] == P.TRAIN).to_numpy()
    mean, std = x[train].mean(0), x[train].std(0)
    std = np.where(std == 0, 1, std)
    t = TR.train(P.raw_readings(spark, data_dir))
    assert t.model.training_rows == train.sum()
    for k in range(1, 6):
        b = nipals((x[train] - mean) / std, y[train] - y[train].mean(), k)
        assert np.allclose(t.model.coefficients[k - 1], b, rtol=1e-6, atol=1e-9)
        if (~train).any():
            pred = y[train].mean() + ((x[~train] - mean) / std) @ b
            assert np.isclose(t.rmse[k - 1], np.sqrt(np.mean((y[~train] - pred) ** 2)), rtol=1e-7)


def test_folded_scores_equal_direct_scores(spark, data_dir):
    row = S.choose_model(S.models_table(spark, data_dir))
    folded = {r.id: r.predicted_penicillin_concentration for r in S.scored(spark, data_dir).collect()}
    direct = {r.id: r.prediction for r in S.run_apply_external_predictor(spark, data_dir).collect()}
    assert set(folded) == set(direct)
    for i, v in folded.items():
        assert np.isclose(v, direct[i], rtol=1e-9, atol=1e-9)
    assert row["is_active"]


def test_prediction_does_not_depend_on_other_rows(spark, data_dir):
    model = S.compile_model(S.choose_model(S.models_table(spark, data_dir)))
    raw = S.raw_readings(spark, data_dir)
    one_id = raw.select("id").orderBy("id").first()[0]
    alone = S.raw_predictions(raw.where(F.col("id") == one_id), [model], ["p"]).first()["p"]
    together = {r.id: r.p for r in S.raw_predictions(raw, [model], ["p"]).collect()}
    assert np.isclose(alone, together[one_id], rtol=1e-12)


def test_full_width_column_order_does_not_matter(spark, data_dir):
    model = S.compile_model(S.choose_model(S.models_table(spark, data_dir)))
    raw = S.raw_readings(spark, data_dir)
    cols = raw.columns
    shuffled = raw.select(*(cols[:23] + list(reversed(cols[23:]))))
    a = {r.id: r.p for r in S.raw_predictions(raw, [model], ["p"]).collect()}
    b = {r.id: r.p for r in S.raw_predictions(shuffled, [model], ["p"]).collect()}
    assert a == b


def test_pack_spectrum_keeps_nulls_and_order(spark, data_dir):
    from fermata.operators.spectra import pack_channels

    raw = S.raw_readings(spark, data_dir)
    w = MODEL_CHANNELS[:5]
    packed = {r.id: r.spectrum for r in pack_channels(raw, w, ["id"]).collect()}
    direct = {r.id: list(r)[1:] for r in raw.select("id", *[f"raman_{c}" for c in w]).collect()}
    for i, vals in direct.items():
        for a, b in zip(packed[i], vals):
            assert (a is None and b is None) or (a != a and b != b) or a == pytest.approx(b)


def test_feature_moments_and_scale_laws(spark, data_dir):
    z = np.stack([np.asarray(r.z) for r in P.run_standard_scale(spark, data_dir).collect()])
    assert np.allclose(z.mean(0), 0, atol=1e-8)
    sd = z.std(0)
    assert np.all(np.isclose(sd, 1, atol=1e-8) | np.isclose(sd, 0, atol=1e-8))


def test_predictors_get_few_readings_at_a_time(spark):
    rows = spark.range(0, 1_201, numPartitions=1).selectExpr("id", "array(1D, 2D) AS features")
    sizes = [r.prediction for r in S.apply_model(rows, lambda x: np.full(len(x), len(x))).collect()]
    assert len(sizes) == 1_201 and max(sizes) <= 500
