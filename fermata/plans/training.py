"""Training the concentration soft sensor on the first 30 batches.

One distributed pass (:func:`fermata.operators.pls.cross_product_stats`) yields the training and
held-out statistics; the PLS fit for every component count and the held-out error of each follow
from them on the driver, without scoring the rows again. Later batches are scored by all candidates
in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.functions.columns import zero_if_missing
from fermata.operators.pls import (
    GroupStats,
    PlsSolution,
    collect_moments,
    collect_stats,
    cross_product_stats,
    feature_moment_stats,
    fit_pls,
    rmse_from_stats,
)
from fermata.plans.context import BATCHED_READINGS_SQL, batched_readings, raw_readings
from fermata.plans.scoring import CompiledModel, compile_model, raw_predictions
from fermata.plans.spectra import HOLDOUT, TRAIN, TRAINING_BATCHES, holdout_flag, modelling_rows, scaled_features
from fermata.schema import MODEL_CHANNELS, MODEL_SCHEMA
from fermata.sources.tables import shared_scratch

CANDIDATE_COMPONENTS = 5
LABEL = "penicillin_g_l"


@dataclass
class Training:
    model: PlsSolution
    rmse: list[float | None]
    selected: int
    holdout_rows: int


def select_components(rmse: list[float | None]) -> int:
    """Lowest held-out error, ties to fewer components; 1 when nothing is held out."""
    best, best_k = None, 1
    for k, r in enumerate(rmse, start=1):
        if r is not None and (best is None or r < best):
            best, best_k = r, k
    return best_k


def train(
    raw: DataFrame, components: int = CANDIDATE_COMPONENTS, training_batches: int = TRAINING_BATCHES
) -> Training:
    """Fit PLS for 1..components on the training split and score each on the held-out rows."""
    rows = modelling_rows(raw, training_batches=training_batches)
    return train_from(collect_stats(cross_product_stats(rows, "spectrum", LABEL, "grp")), components)


def train_from(stats: dict[int, GroupStats], components: int = CANDIDATE_COMPONENTS) -> Training:
    """As :func:`train`, from the merged statistics of the training and the held-out rows."""
    if TRAIN not in stats:
        raise ValueError("no training rows: the input has no batched readings in the training window")
    model = fit_pls(stats[TRAIN], components)
    held = stats.get(HOLDOUT)
    rmse = [rmse_from_stats(model, b, held) for b in model.coefficients]
    return Training(model, rmse, select_components(rmse), held.n if held else 0)


def registry_row(t: Training, k: int, name: str = "penicillin_pls", model_id: int = 1) -> dict:
    """The candidate with ``k`` components in the registry's schema."""
    return {
        "model_id": model_id,
        "model_name": name,
        "version": 1,
        "trained_at": dt.datetime.now(dt.timezone.utc),
        "is_active": True,
        "target": LABEL,
        "channels": list(MODEL_CHANNELS),
        "baseline": "linear",
        "smooth_window": 15,
        "smooth_order": 2,
        "deriv_window": 15,
        "deriv_gap": 3,
        "mean": t.model.mean.tolist(),
        "std": t.model.std.tolist(),
        "coefficients": t.model.coefficients[k - 1].tolist(),
        "intercept": t.model.intercept,
        "n_components": k,
        "validation_rmse": t.rmse[k - 1],
        "notes": None,
    }


def later_accuracy(raw: DataFrame, models: Sequence[CompiledModel], training_batches: int = TRAINING_BATCHES) -> DataFrame:
    """One row: the ``readings`` after the training window, and an array with the ``rmse`` of each model on them."""
    outs = [f"_p{m}" for m in range(len(models))]
    preds = raw_predictions(raw, models, outs).drop("vessel").dropDuplicates(["id"])
    later = batched_readings(raw, [LABEL]).where(F.col("batch_number") > training_batches).select(
        "id", zero_if_missing(LABEL, T.DoubleType()).alias("_y")
    )
    return later.join(preds, "id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.array(*[F.sqrt(F.avg((F.col(o) - F.col("_y")) ** 2)) for o in outs]).alias("rmse"),
    )


def later_errors(raw: DataFrame, t: Training, training_batches: int = TRAINING_BATCHES) -> DataFrame:
    """``n_components, readings, rmse`` of each candidate on the batches after the training window."""
    models = [compile_model(registry_row(t, k)) for k in range(1, len(t.rmse) + 1)]
    errors = later_accuracy(raw, models, training_batches)
    return errors.select("readings", F.posexplode("rmse").alias("k", "rmse")).select(
        (F.col("k") + 1).alias("n_components"), "readings", "rmse"
    )


# Jobs over a data folder ---------------------------------------------------------------------


def run_train_soft_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, select and save the model as a one-row table; return the saved row."""
    return saved_model(spark, train(raw_readings(spark, data_dir)), shared_scratch(spark, "model"))


def saved_model(spark: SparkSession, t: Training, path: str) -> DataFrame:
    """Save the selected model as a one-row table that scoring can load; return it with its row counts."""
    spark.createDataFrame([registry_row(t, t.selected)], MODEL_SCHEMA).write.parquet(path)
    saved = spark.read.schema(MODEL_SCHEMA).parquet(path)
    return saved.select(
        "channels",
        "mean",
        "std",
        "coefficients",
        "intercept",
        "n_components",
        "validation_rmse",
        F.lit(t.model.training_rows).cast("long").alias("training_rows"),
        F.lit(t.holdout_rows).cast("long").alias("holdout_rows"),
    )


def run_pls_fit(spark: SparkSession, data_dir: str, components: int = 3) -> DataFrame:
    """PLS with a given number of components on the training split."""
    t = train(raw_readings(spark, data_dir), components)
    row = (
        components,
        t.model.intercept,
        t.model.coefficients[components - 1].tolist(),
        t.model.training_rows,
    )
    return spark.createDataFrame(
        [row], "n_components int, intercept double, coefficients array<double>, training_rows bigint"
    )


def run_pls_component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of each candidate component count, marking the selected one."""
    t = train(raw_readings(spark, data_dir))
    rows = [(k, r, k == t.selected) for k, r in enumerate(t.rmse, start=1)]
    return spark.createDataFrame(rows, "n_components int, validation_rmse double, selected boolean")


def run_later_batches_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each candidate model on the batches after the training window."""
    raw = raw_readings(spark, data_dir)
    return later_errors(raw, train(raw))


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 membership of every batched reading."""
    batched = batched_readings(raw_readings(spark, data_dir, channels=False))
    return batched.select("id", holdout_flag("id").alias("is_holdout"))


def run_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training matrix of the first 30 batches with split labels."""
    rows = modelling_rows(raw_readings(spark, data_dir))
    moments = collect_moments(feature_moment_stats(rows.where(F.col("grp") == TRAIN), "spectrum", "grp"))
    m = moments[TRAIN]
    labelled = rows.select(
        "id",
        "batch_number",
        (F.col("grp") == HOLDOUT).alias("is_holdout"),
        F.coalesce(F.nanvl(F.col(LABEL), F.lit(0.0)), F.lit(0.0)).alias("y"),
        "spectrum",
    )
    return scaled_features(labelled, "spectrum", m.mean, m.std, ["id", "batch_number", "is_holdout", "y"])


TRAIN_TEST_SPLIT_SQL = f"""
    SELECT id, CAST(('0x' || substr(md5('1:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE)
               < 0.2 * 4294967296 AS is_holdout
    FROM ({BATCHED_READINGS_SQL})
"""
