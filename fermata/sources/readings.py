"""Reading the plant's raw export and the raw zone.

The export is wide (23 reading columns plus 1,601 float channels). Every reader here takes a
declared schema, so Spark plans without touching file footers, and leaves column pruning to
Catalyst: a query that selects five columns reads five column chunks per row group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.operators.spectra import pack_channels
from fermata.schema import (
    ALL_CHANNELS,
    LANDED_READINGS_SCHEMA,
    MODEL_SCHEMA,
    RAW_READINGS_SCHEMA,
    READING_COLUMNS,
    SCHEDULER_RUNS_SCHEMA,
)
from fermata.sources.tables import written


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


READING_SCHEMA = T.StructType([f for f in RAW_READINGS_SCHEMA.fields if f.name in READING_COLUMNS])


def read_raw_readings(spark: SparkSession, path: str, channels: bool = True) -> DataFrame:
    """Scan raw readings with the declared schema (no inference).

    With ``channels=False`` the relation declares only the 23 reading columns: plans that never
    touch spectra are analysed over 23 attributes instead of 1,624, and the scan reads the same
    column chunks it would after pruning.
    """
    return spark.read.schema(RAW_READINGS_SCHEMA if channels else READING_SCHEMA).parquet(path)


def read_landed_readings(spark: SparkSession, path: str) -> DataFrame:
    """Scan readings that landed with their spectrum in one array."""
    return spark.read.schema(LANDED_READINGS_SCHEMA).parquet(path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Scan a soft-sensor model table with the declared schema."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def read_scheduler_runs(spark: SparkSession, path: str) -> DataFrame:
    """Scan the scheduler's run log with the declared schema."""
    return spark.read.schema(SCHEDULER_RUNS_SCHEMA).parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a wide comma-separated export with a header; infer types only if no schema is given.

    A header that differs from the schema is an error, so no column is read under another's name.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def collapse_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key. Rows equal in the key are identical copies, so any copy will do.

    Meant for narrow projections: the shuffle moves only the selected columns.
    """
    return df.dropDuplicates([key])


PLACE = ("_file", "_row")


def _place_columns() -> list[Column]:
    return [F.col("_metadata.file_path").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1])]


def with_places(table: DataFrame) -> DataFrame:
    """The rows of a Parquet table with the file and row number where each is stored."""
    return table.select("*", *_place_columns())


def drop_copies(rows: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """One row per key of ``rows``, which carry their places in ``table``.

    Meant for rows with spectra. Surplus copies are found on keys and places alone and then removed by
    place, so while few readings landed twice no spectrum is shuffled.
    """
    places = table.select(key, *_place_columns())
    repeated = (
        places.groupBy(F.col(key).alias("_key"))
        .agg(F.min(F.struct(*PLACE)).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
    )
    surplus = places.join(repeated, F.col(key).eqNullSafe(F.col("_key"))).where(F.struct(*PLACE) != F.col("_first"))
    return rows.join(written(surplus.select(*PLACE), "surplus-copies"), list(PLACE), "left_anti").drop(*PLACE)


def land_raw_readings(readings: DataFrame, out_path: str, rows_per_file: int = 10_000) -> None:
    """Write a Parquet export to a new raw zone: one row per reading, the spectrum packed into one array.

    Files hold at most ``rows_per_file`` rows.
    """
    packed = pack_channels(with_places(readings), ALL_CHANNELS, [*READING_COLUMNS, *PLACE], "spectrum")
    drop_copies(packed, readings).write.option("maxRecordsPerFile", rows_per_file).parquet(out_path)


def land_csv(spark: SparkSession, csv_path: str, out_path: str, rows_per_file: int = 10_000) -> None:
    """Write a comma-separated export to a new raw zone, as :func:`land_raw_readings` does."""
    export = csv_scan(spark, csv_path, RAW_READINGS_SCHEMA)
    packed = written(pack_channels(export, ALL_CHANNELS, READING_COLUMNS, "spectrum"), "landing")
    drop_copies(with_places(packed), packed).write.option("maxRecordsPerFile", rows_per_file).parquet(out_path)
