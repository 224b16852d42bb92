"""Cross-validation of the soft sensor over whole batches, and the choice of its preprocessing.

Readings of one batch resemble each other, so a fair test estimates batches that the model has never seen. A batch's
fold is its number modulo ``FOLDS``. One pass over the spectra yields means and cross-products per fold; those of
a fold's training rows are the merged statistics of all other folds, and the error on the fold follows from
its own. No model reads the spectra again.

Smoothing and derivative are linear in the spectrum. The statistics under any settings therefore follow
from those of the raw spectra, and trying many settings takes one pass as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.operators.pls import (
    GroupStats,
    collect_stats,
    cross_product_stats,
    fit_pls,
    residual_sum_of_squares,
)
from fermata.operators.spectra import DEFAULT_PREPROCESSING, Preprocessing, preprocessing_matrix
from fermata.plans.context import raw_readings
from fermata.plans.spectra import modelling_rows
from fermata.plans.training import CANDIDATE_COMPONENTS, LABEL

FOLDS = 5
SMOOTH_WINDOWS = (7, 15, 31)
DERIV_WINDOWS = (7, 15, 31)
DERIV_GAPS = (3, 7)


def fold_stats(raw: DataFrame, params: Preprocessing | None = DEFAULT_PREPROCESSING) -> dict[int, GroupStats]:
    """Statistics of the training window's spectra and measured values per fold; of raw spectra without ``params``."""
    fold = (F.col("batch_number") % FOLDS).cast("int").alias("fold")
    return collect_stats(cross_product_stats(modelling_rows(raw).select(fold, LABEL, "spectrum"), "spectrum", LABEL, "fold", params))


def fold_errors(
    stats: dict[int, GroupStats], components: int = CANDIDATE_COMPONENTS
) -> Iterator[tuple[int, int, int, int, float | None]]:
    """``fold, components, rows fitted on, rows of the fold, sum of squared errors``; null without rows to fit on."""
    for fold, own in sorted(stats.items()):
        others = [other for key, other in stats.items() if key != fold]
        model = fit_pls(reduce(GroupStats.merge, others), components) if others else None
        for k in range(components):
            error = residual_sum_of_squares(model, model.coefficients[k], own) if model else None
            yield fold, k + 1, model.training_rows if model else 0, own.n, error


def under(stats: GroupStats, params: Preprocessing) -> GroupStats:
    """The statistics of raw spectra as they would be after preprocessing; the measured value stays last."""
    channels = len(stats.mean) - 1
    change = np.eye(channels + 1)
    change[:channels, :channels] = preprocessing_matrix(channels, params)
    return GroupStats(stats.n, stats.mean @ change, change.T @ stats.cross @ change)


def tuned_preprocessing(stats: dict[int, GroupStats]) -> list[tuple[int, int, int, int, int, float | None, bool]]:
    """Error over all folds of every setting and number of components, from the statistics of raw spectra.

    Of equal errors, fewer components count as best, then smaller windows and gaps. With one fold nothing is selected.
    """
    tried = []
    for smooth, deriv, gap in product(SMOOTH_WINDOWS, DERIV_WINDOWS, DERIV_GAPS):
        params = Preprocessing(smooth_window=smooth, deriv_window=deriv, deriv_gap=gap)
        errors = list(fold_errors({fold: under(own, params) for fold, own in stats.items()}))
        rows = sum(own.n for own in stats.values())
        for k in range(1, CANDIDATE_COMPONENTS + 1):
            squares = [error for _, components, _, _, error in errors if components == k]
            rmse = None if None in squares else sqrt(sum(squares) / rows)
            tried.append((rmse, k, smooth, deriv, gap, rows))
    best = min((t for t in tried if t[0] is not None), default=None)
    return [(smooth, deriv, gap, k, rows, rmse, t == best) for t in tried for rmse, k, smooth, deriv, gap, rows in [t]]


def run_cross_validate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of one to five PLS components on each fold of batches, fitted on the other folds."""
    rows = [
        (fold, k, fitted, own, None if error is None else sqrt(error / own))
        for fold, k, fitted, own, error in fold_errors(fold_stats(raw_readings(spark, data_dir)))
    ]
    return spark.createDataFrame(rows, "fold int, n_components int, training_rows long, readings long, rmse double")


def run_tune_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every setting of smoothing and derivative with its error on unseen batches; the best one is marked."""
    stats = fold_stats(raw_readings(spark, data_dir), params=None)
    schema = (
        "smooth_window int, deriv_window int, deriv_gap int, n_components int, readings long, rmse double, selected boolean"
    )
    return spark.createDataFrame(tuned_preprocessing(stats) if stats else [], schema)
