"""Scoring readings with registered soft-sensor models, and the dashboard's accuracy reports.

A registered model is linear in the raw channels: baseline removal, smoothing, derivative and
z-scaling are linear or affine, and so is the PLS model. Compiling a model therefore gives one
weight per raw channel and one offset (:func:`compile_model`), and scoring a reading is one dot
product on its raw channels, done in an Arrow kernel directly on the wide rows. The kernel
emits ``(id, vessel, prediction)``; everything after it (batch filter, collapse of repeated
landings, join with the context) runs on narrow rows. Several models score in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.functions.columns import error_metrics, zero_if_missing
from fermata.operators.spectra import (
    DEFAULT_PREPROCESSING,
    Preprocessing,
    affine_scores,
    list_matrix,
    map_spectra,
    pack_channels,
    preprocess,
    preprocessing_matrix,
    spectrum_filter,
)
from fermata.plans.context import (
    RAMAN_SOURCE_COLUMNS,
    SAMPLE_SOURCE_COLUMNS,
    batched_readings,
    raman_context,
    raw_readings,
    sample_context,
)
from fermata.plans.spectra import batched_spectra
from fermata.schema import MODEL_CHANNELS, PREDICTION_SCHEMA
from fermata.sources.readings import read_models, table_path
from fermata.sources.tables import shared_scratch, written

TARGET = "penicillin_g_l"


def models_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_models(spark, table_path(data_dir, "soft_sensor_models"))


def default_model_filter(target: str = TARGET) -> Column:
    return F.col("is_active") & (F.col("target") == target)


def choose_model(models: DataFrame, model_id: int | None = None, target: str = TARGET) -> dict:
    """The model row with ``model_id``, else the latest active model of ``target``."""
    if model_id is not None:
        rows = models.where(F.col("model_id") == model_id).limit(1).collect()
    else:
        rows = (
            models.where(default_model_filter(target))
            .orderBy(F.col("trained_at").desc(), F.col("model_id").desc())
            .limit(1)
            .collect()
        )
    if not rows:
        raise ValueError("no registered model matches")
    return rows[0].asDict()


@dataclass(frozen=True)
class CompiledModel:
    """A registered model folded into weights on raw channels: ``offset + x . weights``."""

    model_id: int
    wavenumbers: tuple[int, ...]
    weights: np.ndarray
    offset: float
    params: Preprocessing
    mean: np.ndarray
    scale: np.ndarray


def compile_model(row: dict) -> CompiledModel:
    """Fold preprocessing, scaling and coefficients into one weight per raw channel."""
    params = Preprocessing(
        row["baseline"], row["smooth_window"], row["smooth_order"], row["deriv_window"], row["deriv_gap"]
    )
    channels = tuple(int(c) for c in row["channels"])
    mean = np.asarray(row["mean"], dtype=np.float64)
    std = np.asarray(row["std"], dtype=np.float64)
    scale = np.where(std == 0, 1.0, std)
    coef = np.asarray(row["coefficients"], dtype=np.float64)
    if not (len(channels) == len(mean) == len(std) == len(coef)):
        raise ValueError("model arrays differ in length")
    u = coef / scale
    weights = preprocessing_matrix(len(channels), params) @ u
    offset = float(row["intercept"]) - float(u @ mean)
    return CompiledModel(int(row["model_id"]), channels, weights, offset, params, mean, scale)


def raw_predictions(raw: DataFrame, models: Sequence[CompiledModel], outs: Sequence[str]) -> DataFrame:
    """``(id, vessel, out_1..out_k)`` for every raw row, one dot product per model."""
    union = sorted({w for m in models for w in m.wavenumbers}, reverse=True)
    pos = {w: i for i, w in enumerate(union)}
    weights = np.zeros((len(union), len(models)))
    for k, m in enumerate(models):
        for w, v in zip(m.wavenumbers, m.weights):
            weights[pos[w], k] += v
    offsets = np.array([m.offset for m in models])
    return affine_scores(raw, union, weights, offsets, outs, keep=("id", "vessel"))


def score_readings(
    raw: DataFrame, model: CompiledModel, extra: Sequence[str] = (), narrow: DataFrame | None = None
) -> DataFrame:
    """The prediction table rows of every batched reading (plus ``extra`` reading columns).

    ``narrow`` may be the same readings declared without channel columns, for the batch labels.
    """
    narrow = raw if narrow is None else narrow
    return score_batched(raw, model, batched_readings(narrow, ["sample_ts", TARGET, *extra]), extra)


def score_batched(raw: DataFrame, model: CompiledModel, batched: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """As :func:`score_readings`, for readings whose batches are known already."""
    preds = raw_predictions(raw, [model], ["_pred"]).select("id", "_pred").dropDuplicates(["id"])
    return batched.join(preds, "id").select(
        "id",
        "batch_number",
        "sample_ts",
        zero_if_missing(TARGET, T.DoubleType()).alias("penicillin_concentration_g_l"),
        F.col("_pred").alias("predicted_penicillin_concentration"),
        "vessel",
        *[c for c in extra if c != "vessel"],
    )


def scored(spark: SparkSession, data_dir: str, extra: Sequence[str] = (), model_id: int | None = None) -> DataFrame:
    raw = raw_readings(spark, data_dir)
    model = compile_model(choose_model(models_table(spark, data_dir), model_id))
    return score_readings(raw, model, extra, raw_readings(spark, data_dir, channels=False))


def estimation_error() -> Column:
    """Predicted minus measured concentration."""
    return F.col("predicted_penicillin_concentration") - F.col("penicillin_concentration_g_l")


def accuracy_by_batch(scores: DataFrame) -> DataFrame:
    return scores.groupBy("batch_number").agg(
        F.any_value("vessel").alias("vessel"),
        F.count(F.lit(1)).alias("readings"),
        *error_metrics(estimation_error()),
        F.avg("penicillin_concentration_g_l").alias("mean_measured"),
        F.avg("predicted_penicillin_concentration").alias("mean_predicted"),
    )


def accuracy_by(scores: DataFrame, keys: Sequence[str | Column], max_abs: bool = False, batches: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("readings")]
    if batches:
        aggs.append(F.count_distinct("batch_number").alias("batches"))
    aggs += error_metrics(estimation_error())
    if max_abs:
        aggs.append(F.max(F.abs(estimation_error())).alias("max_abs_error"))
    return scores.groupBy(*keys).agg(*aggs)


def residual_outliers(scores: DataFrame, factor: float = 3.0) -> DataFrame:
    """Readings whose residual exceeds ``factor`` times their batch's RMSE (batches of 2+)."""
    per_batch = scores.groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("_n"), F.sqrt(F.avg(estimation_error() * estimation_error())).alias("batch_rmse")
    )
    joined = scores.select("id", "batch_number", estimation_error().alias("residual")).join(per_batch, "batch_number")
    return joined.where((F.col("_n") >= 2) & (F.abs("residual") > F.lit(factor) * F.col("batch_rmse"))).select(
        "id", "batch_number", "residual", "batch_rmse"
    )


def drift_scores(raw: DataFrame, model: CompiledModel) -> DataFrame:
    """Per reading: mean squared z-score of the model's scaled features."""
    packed = pack_channels(raw, model.wavenumbers, ("id",), "x", zero_missing=True)
    m = len(model.wavenumbers)

    def kernel(batches):
        for b in batches:
            z = (preprocess(list_matrix(b.column("x")), model.params) - model.mean) / model.scale
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array((z * z).sum(axis=1) / m)], names=["id", "d"])

    return map_spectra(packed, kernel, "id long, d double").dropDuplicates(["id"])


def concentration_distribution(scores: DataFrame, width: float = 1.0) -> DataFrame:
    """Histogram of measured and predicted values on a shared grid of bins of ``width``."""
    long = scores.select(
        F.explode(
            F.array(
                F.struct(F.lit("measured").alias("series"), F.col("penicillin_concentration_g_l").alias("v")),
                F.struct(F.lit("predicted").alias("series"), F.col("predicted_penicillin_concentration").alias("v")),
            )
        ).alias("p")
    ).select("p.series", "p.v")
    lo = (F.floor(F.col("v") / F.lit(width)) * F.lit(width)).cast("double")
    return (
        long.withColumn("bin_lo", lo)
        .groupBy("series", "bin_lo")
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("series", "bin_lo", (F.col("bin_lo") + F.lit(width)).alias("bin_hi"), "readings")
    )


def results_view(spark: SparkSession, scores: DataFrame, sample: DataFrame, raman: DataFrame, name: str = "results") -> DataFrame:
    """Predictions joined to sample and Raman context on id, published as a temporary view."""
    view = (
        scores.select("id", "predicted_penicillin_concentration")
        .join(sample, "id")
        .join(raman.drop("batch_number", "sample_ts"), "id")
        .select(
            "id",
            "batch_number",
            "sample_ts",
            "time_hrs",
            "penicillin_concentration_g_l",
            "predicted_penicillin_concentration",
            "fault_reference",
            "recipe_0_or_operator_1_controlled",
            "1_raman_spec_recorded",
            "2_pat_control",
            "fault_flag",
        )
    )
    view.createOrReplaceTempView(name)
    return spark.table(name)


def apply_model(
    df: DataFrame,
    predictor: Callable[[np.ndarray], np.ndarray],
    column: str = "features",
    keep: Sequence[str] = ("id",),
    out: str = "prediction",
) -> DataFrame:
    """Score an array column with a caller-supplied batch predictor (matrix in, vector out).

    The predictor travels to the executors with the task closure and sees a few hundred readings as a
    rows x channels matrix at a time.
    """
    keep = list(keep)

    def kernel(batches):
        for b in batches:
            y = np.asarray(predictor(list_matrix(b.column(column))), dtype=np.float64).reshape(-1)
            yield pa.RecordBatch.from_arrays([b.column(k) for k in keep] + [pa.array(y)], names=[*keep, out])

    schema = T.StructType([*[df.schema[k] for k in keep], T.StructField(out, T.DoubleType())])
    return map_spectra(df.select(*keep, column), kernel, schema)


def predict_readings(
    raw: DataFrame,
    predictor: Callable[[np.ndarray], np.ndarray],
    wavenumbers: Sequence[int] = MODEL_CHANNELS,
    params: Preprocessing = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """``id, prediction`` of every batched reading by the caller's predictor on preprocessed spectra."""
    features = spectrum_filter(batched_spectra(raw, wavenumbers), "spectrum", "preprocess", out="features", params=params)
    return apply_model(features, predictor)


class LinearPredictor:
    """A batch predictor over preprocessed features: ``intercept + ((f - mean) / std) . coef``."""

    def __init__(self, row: dict):
        std = np.asarray(row["std"], dtype=np.float64)
        self.mean = np.asarray(row["mean"], dtype=np.float64)
        self.scale = np.where(std == 0, 1.0, std)
        self.coef = np.asarray(row["coefficients"], dtype=np.float64)
        self.intercept = float(row["intercept"])

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + ((features - self.mean) / self.scale) @ self.coef


# Jobs over a data folder ---------------------------------------------------------------------

PREDICTION_COLUMNS = [f.name for f in PREDICTION_SCHEMA.fields]


def run_score_readings(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Score every batched reading and append to the prediction table; return the table."""
    rows = scored(spark, data_dir, model_id=model_id).select(*PREDICTION_COLUMNS)
    path = shared_scratch(spark, "predictions")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path)


def run_accuracy_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_by_batch(scored(spark, data_dir))


def run_accuracy_by_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_by(scored(spark, data_dir, ["recipe"]), ["recipe"])


def run_accuracy_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_by(scored(spark, data_dir, ["vessel"]), ["vessel"], max_abs=True)


def run_accuracy_by_fault_state(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir, ["fault_ref", "fault_flag"])
    keys = [
        F.coalesce("fault_ref", F.lit(0)).alias("fault_reference"),
        F.coalesce("fault_flag", F.lit(0)).alias("fault_flag"),
    ]
    return accuracy_by(s, keys, batches=False)


def run_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_outliers(scored(spark, data_dir))


def run_concentration_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir, ["time_h"]).where(F.col("time_h").isNotNull())
    return (
        s.withColumn("hour", F.floor("time_h").cast("long"))
        .groupBy("batch_number", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("penicillin_concentration_g_l").alias("mean_measured"),
            F.avg("predicted_penicillin_concentration").alias("mean_predicted"),
        )
    )


def run_concentration_distribution(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    return concentration_distribution(scored(spark, data_dir), width)


def run_approx_residual_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.abs(estimation_error()), [0.5, 0.9], accuracy)
    return (
        scored(spark, data_dir)
        .groupBy("batch_number")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("batch_number", "readings", F.col("q")[0].alias("p50_abs_error"), F.col("q")[1].alias("p90_abs_error"))
    )


def run_spectral_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_readings(spark, data_dir)
    model = compile_model(choose_model(models_table(spark, data_dir)))
    drift = drift_scores(raw, model)
    batched = batched_readings(raw).select("id", "batch_number")
    return (
        batched.join(drift, "id")
        .groupBy("batch_number")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("d").alias("mean_drift"), F.max("d").alias("max_drift"))
    )


def run_model_comparison(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Every registered model of the target scored on all batched readings, in one pass."""
    raw = raw_readings(spark, data_dir)
    registry = models_table(spark, data_dir).where(F.col("target") == target)
    rows = [r.asDict() for r in registry.collect()]
    models = [compile_model(r) for r in rows]
    outs = [f"_p{i}" for i in range(len(models))]
    preds = raw_predictions(raw, models, outs).drop("vessel").dropDuplicates(["id"])
    measured = batched_readings(raw, [TARGET]).select(
        "id", zero_if_missing(TARGET, T.DoubleType()).alias("_y")
    )
    long = measured.join(preds, "id").select(
        "_y",
        F.explode(F.array(*[F.struct(F.lit(m.model_id).alias("model_id"), F.col(o).alias("p")) for m, o in zip(models, outs)])).alias("s"),
    )
    err = F.col("s.p") - F.col("_y")
    metrics = long.groupBy(F.col("s.model_id").alias("model_id")).agg(
        F.count(F.lit(1)).alias("readings"), *error_metrics(err)
    )
    return (
        registry.select("model_id", "model_name", "version", "is_active")
        .join(metrics, "model_id", "left")
        .select(
            "model_id",
            "model_name",
            "version",
            "is_active",
            F.coalesce("readings", F.lit(0)).alias("readings"),
            "rmse",
            "mae",
            "mean_error",
        )
    )


def run_results_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's result set. Readings are labelled with their batches once, for all three tables."""
    columns = [*SAMPLE_SOURCE_COLUMNS, *RAMAN_SOURCE_COLUMNS]
    batched = written(batched_readings(raw_readings(spark, data_dir, channels=False), columns), "batched")
    model = compile_model(choose_model(models_table(spark, data_dir)))
    scores = score_batched(raw_readings(spark, data_dir), model, batched)
    return results_view(spark, scores, sample_context(batched), raman_context(batched))


def run_apply_external_predictor(
    spark: SparkSession, data_dir: str, predictor: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """Every batched reading scored by ``predictor``; without one, by the default registered model."""
    raw = raw_readings(spark, data_dir)
    if predictor is not None:
        return predict_readings(raw, predictor)
    row = choose_model(models_table(spark, data_dir))
    model = compile_model(row)
    return predict_readings(raw, LinearPredictor(row).predict, model.wavenumbers, model.params)
