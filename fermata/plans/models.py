"""Model storage, history re-scoring, and landing the raw zone.

Models are stored as a Parquet table in the registry's schema, never as a language-specific
object file, so any engine can read them and arrays and doubles round-trip bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.plans.context import raw_readings
from fermata.plans.scoring import choose_model, compile_model, models_table, score_readings
from fermata.schema import MODEL_SCHEMA, PREDICTION_SCHEMA, READING_COLUMNS, RAW_READINGS_SCHEMA
from fermata.sources.readings import land_raw_readings, read_models, table_path
from fermata.sources.tables import read_version, shared_scratch, write_version

VERSIONED_PREDICTIONS = T.StructType([*PREDICTION_SCHEMA.fields, T.StructField("model_id", T.LongType())])


def save_models(models: DataFrame, path: str) -> None:
    """Write model rows to model storage (a Parquet table)."""
    models.select(*[f.name for f in MODEL_SCHEMA.fields]).write.mode("append").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read model rows back with the registry's declared schema."""
    return read_models(spark, path)


def upsert_predictions(spark: SparkSession, table: str, fresh: DataFrame) -> DataFrame:
    """Replace the prediction table's rows by ``fresh`` and return the table.

    ``fresh`` holds one row per batched reading, so it updates the ids that the table has, inserts those
    that it lacks and leaves out ids that are no batched readings any more.
    """
    write_version(spark, fresh.select(*VERSIONED_PREDICTIONS.fieldNames()), table)
    return read_version(spark, table, VERSIONED_PREDICTIONS)


def rescored(raw: DataFrame, row: dict) -> DataFrame:
    """All history scored with a model of the registry: one row per batched reading, tagged with the model."""
    scored = score_readings(raw, compile_model(row))
    return scored.select(*PREDICTION_SCHEMA.fieldNames(), F.lit(int(row["model_id"])).alias("model_id"))


def fresh_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """As :func:`rescored`, with a registered model and the readings of a data folder."""
    return rescored(raw_readings(spark, data_dir), choose_model(models_table(spark, data_dir), model_id))


# Jobs over a data folder ---------------------------------------------------------------------


def run_save_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered model written to model storage and read back unchanged."""
    path = shared_scratch(spark, "model-store")
    save_models(models_table(spark, data_dir), path)
    return load_models(spark, path)


def run_land_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export in the raw zone (declared schema, copies collapsed, packed spectrum)."""
    export = spark.read.schema(RAW_READINGS_SCHEMA).parquet(table_path(data_dir, "raw_readings"))
    out = shared_scratch(spark, "raw-zone")
    land_raw_readings(export, out)
    return spark.read.parquet(out).select(*READING_COLUMNS, "spectrum")
