"""Landing the historian's CSV export, whose lines have no ids of their own.

A reading's id is the position of its line among all data lines, files taken in the order of their names. Texts may
hold line breaks, so a file is read by one task from start to end, and Spark's increasing row ids are consecutive
within it. A reading's line is then its row id less the file's first one, plus the lines of the files before;
no reading is sorted or shuffled to be numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.operators.spectra import pack_channels
from fermata.schema import ALL_CHANNELS, RAW_READINGS_SCHEMA, READING_COLUMNS
from fermata.sources.tables import written

LINE = ("_file", "_row")


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header, found by name and read with their declared types.

    Further columns are left out. A column that is missing, a file whose header differs from the first one's,
    and a value that does not fit its type are errors.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST", "enforceSchema": False}
    header = spark.read.options(**options).csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"the export's header lacks {', '.join(missing)}")
    fields = [schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header]
    return spark.read.options(**options).schema(T.StructType(fields)).csv(path)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``id`` for rows that carry their file and Spark's row id: 1 for the first line of the first file, without gaps."""
    files = lines.groupBy("_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("_file", (F.coalesce(before, F.lit(0)) + 1 - F.col("_first")).alias("_offset"))
    return lines.join(F.broadcast(offsets), "_file").withColumn("id", F.col("_row") + F.col("_offset")).drop("_file", "_row", "_offset")


def land_csv_export(spark: SparkSession, csv_path: str, out_path: str, rows_per_file: int = 10_000) -> None:
    """Write a CSV export to a new raw zone: one row per line, numbered, the spectrum packed into one array.

    Every line becomes a reading, and nothing is filled. An empty text becomes null. Files hold at most
    ``rows_per_file`` rows.
    """
    columns = [name for name in READING_COLUMNS if name != "id"]
    schema = T.StructType([f for f in RAW_READINGS_SCHEMA.fields if f.name != "id"])
    export = read_csv_export(spark, csv_path, schema).withColumns(
        {"_file": F.col("_metadata.file_path"), "_row": F.monotonically_increasing_id()}
    )
    packed = written(pack_channels(export, ALL_CHANNELS, [*columns, *LINE], "spectrum"), "csv-lines")
    texts = {name: F.when(F.col(name) != "", F.col(name)) for name in ("vessel", "recipe")}
    landed = numbered_lines(packed).withColumns(texts).select(*READING_COLUMNS, "spectrum")
    landed.write.option("maxRecordsPerFile", rows_per_file).parquet(out_path)
