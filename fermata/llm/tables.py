"""Intermediate tables of the corpus jobs, written once and reread by later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.sources.tables import shared_scratch


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared scratch folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation. The folder stays until
    the scratch folder is cleared, because the returned DataFrame reads from it.
    """
    spark = df.sparkSession
    path = shared_scratch(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` locates by ``file`` and ``row``; columns stay as they are."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return (
        docs.select(F.struct(*docs.columns).alias("doc"), place.alias("place"))
        .select("doc", "place.file", "place.row")
        .join(dropped.select("file", "row"), ["file", "row"], "left_anti")
        .select("doc.*")
    )
