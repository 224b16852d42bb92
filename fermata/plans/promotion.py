"""Putting a newly trained soft sensor into use if it beats the present one on batches that it has not seen."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.operators.batches import number_batches
from fermata.plans.context import SEGMENT_COLUMNS, distinct_readings, raw_readings
from fermata.plans.incremental import from_micros
from fermata.plans.models import rescored, upsert_predictions
from fermata.plans.scoring import TARGET, choose_model, compile_model, default_model_filter, models_table
from fermata.plans.training import later_accuracy, registry_row, train
from fermata.schema import MODEL_SCHEMA
from fermata.sources.tables import read_version, shared_scratch, write_version

MODEL_NAME = "penicillin_pls"


@dataclass(frozen=True)
class Promotion:
    """The registry after a comparison, and the error of each compared model on the later batches."""

    registry: DataFrame
    later_rmse: dict[int, float | None]
    promoted: bool


def training_window(raw: DataFrame) -> int:
    """Three tenths of the batches, rounded up."""
    batches = number_batches(distinct_readings(raw, SEGMENT_COLUMNS), keep=()).count()
    return (3 * batches + 9) // 10


def challenger_row(raw: DataFrame, models: DataFrame, training_batches: int) -> dict:
    """A model trained on the first batches, as the registry's next version; it is the newest of all models."""
    trained = train(raw, training_batches=training_batches)
    last_id, last_version, last_trained = models.agg(
        F.max("model_id"), F.max(F.when(F.col("model_name") == MODEL_NAME, F.col("version"))), F.max(F.unix_micros("trained_at"))
    ).first()
    row = registry_row(trained, trained.selected, MODEL_NAME, (last_id or 0) + 1)
    if last_trained is not None:
        # A clock behind the registry's must not hide the new model from those who take the latest one.
        row["trained_at"] = max(row["trained_at"], from_micros(last_trained + 1))
    return row | {"version": (last_version or 0) + 1}


def promote_soft_sensor(
    spark: SparkSession, raw: DataFrame, models: DataFrame, root: str, narrow: DataFrame | None = None
) -> Promotion:
    """Train a challenger, compare it with the model in use, and store the registry under ``root``.

    The challenger wins with a strictly lower error on the later batches, or if no model is in use. History is then
    scored again, before the registry names the new model, so a run that stops between the two is made good by the next.
    ``narrow`` may be the same readings declared without channel columns.
    """
    window = training_window(raw if narrow is None else narrow)
    challenger = challenger_row(raw, models, window)
    champion = None if models.where(default_model_filter(TARGET)).isEmpty() else choose_model(models)
    compared = [row for row in (champion, challenger) if row is not None]
    errors = later_accuracy(raw, [compile_model(row) for row in compared], window).first()["rmse"]
    later = {row["model_id"]: error for row, error in zip(compared, errors)}
    ours = later[challenger["model_id"]]
    wins = champion is None or (ours is not None and ours < later[champion["model_id"]])
    if wins:
        upsert_predictions(spark, f"{root}/t_raman_prediction", rescored(raw, challenger))
        if champion is not None:
            replaced = F.col("model_id") == champion["model_id"]
            models = models.withColumn("is_active", F.col("is_active") & ~replaced)
    added = spark.createDataFrame([challenger | {"is_active": wins}], MODEL_SCHEMA)
    write_version(spark, models.select(*MODEL_SCHEMA.names).unionByName(added), f"{root}/soft_sensor_models")
    return Promotion(read_version(spark, f"{root}/soft_sensor_models", MODEL_SCHEMA), later, wins)


def run_promote_soft_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model registry after a challenger has met the model in use, with both errors on later batches."""
    done = promote_soft_sensor(
        spark, raw_readings(spark, data_dir), models_table(spark, data_dir), shared_scratch(spark, "promotion"),
        raw_readings(spark, data_dir, channels=False),
    )
    later = spark.createDataFrame(list(done.later_rmse.items()), "model_id long, later_rmse double")
    return done.registry.join(later, "model_id", "left").select(
        "model_id", "model_name", "version", "is_active", "target", "n_components", "validation_rmse", "later_rmse"
    )
