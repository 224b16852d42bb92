"""Cross-validation over whole batches against models fitted directly on each fold's training rows."""

from __future__ import annotations

import numpy as np
import pytest

from fermata.operators.spectra import Preprocessing, preprocess
from fermata.plans import validation as V
from fermata.plans.context import raw_readings
from fermata.plans.spectra import modelling_rows


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    rows = modelling_rows(raw_readings(spark, data_dir)).collect()
    target = np.nan_to_num(np.array([r.penicillin_g_l or 0.0 for r in rows]))
    return np.array([r.batch_number % 5 for r in rows]), np.array([r.spectrum for r in rows]), target


def direct_errors(fold, own, x, y, components=5):
    """Squared errors on one fold by deflating the training rows, component by component."""
    train = fold != own
    mean, std = x[train].mean(0), x[train].std(0)
    std[std == 0] = 1
    z, left, held = (x[train] - mean) / std, y[train] - y[train].mean(), (x[~train] - mean) / std
    weights, loads, gains, errors = [], [], [], []
    for _ in range(components):
        w = z.T @ left
        w /= np.linalg.norm(w)
        t = z @ w
        p, q = z.T @ t / (t @ t), left @ t / (t @ t)
        z, left = z - np.outer(t, p), left - q * t
        weights, loads, gains = [*weights, w], [*loads, p], [*gains, q]
        w_all, p_all = np.array(weights).T, np.array(loads).T
        b = w_all @ np.linalg.solve(p_all.T @ w_all, np.array(gains))
        errors.append((((y[train].mean() + held @ b) - y[~train]) ** 2).sum())
    return errors


def test_folds_equal_direct_fits(spark, data_dir, readings):
    fold, spectra, target = readings
    x = preprocess(spectra)
    got = {(r.fold, r.n_components): r for r in V.run_cross_validate_by_batch(spark, data_dir).collect()}
    assert len(got) == 5 * len(set(fold))
    for own in set(fold):
        for k, error in enumerate(direct_errors(fold, own, x, target), start=1):
            row = got[own, k]
            assert (row.training_rows, row.readings) == ((fold != own).sum(), (fold == own).sum())
            assert row.rmse == pytest.approx(np.sqrt(error / row.readings), rel=1e-6)


def test_settings_equal_direct_fits(spark, data_dir, readings):
    fold, spectra, target = readings
    rows = V.run_tune_preprocessing(spark, data_dir).collect()
    got = {tuple(r)[:4]: r.rmse for r in rows}
    assert len(got) == len(rows) == 90 and all(r.readings == len(fold) for r in rows)
    for smooth, deriv, gap in [(15, 15, 3), (31, 7, 7)]:
        x = preprocess(spectra, Preprocessing(smooth_window=smooth, deriv_window=deriv, deriv_gap=gap))
        total = np.sum([direct_errors(fold, own, x, target) for own in set(fold)], axis=0)
        for k in range(1, 6):
            assert got[smooth, deriv, gap, k] == pytest.approx(np.sqrt(total[k - 1] / len(fold)), rel=1e-5)
    assert [r.rmse for r in rows if r.selected] == [min(got.values())]


def test_one_fold_alone_has_no_error():
    stats = {2: V.GroupStats.of(np.random.default_rng(1).normal(size=(9, 41)))}
    assert {error for *_, error in V.fold_errors(stats)} == {None}
    assert not any(selected for *_, selected in V.tuned_preprocessing(stats))
