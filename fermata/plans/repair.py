"""Repair of warehouse context tables that hold some readings several times and lack others.

Loads with a fixed lookback repeat readings where their ranges overlap, and leave gaps after outages and late
landings. A repair counts the stored copies of every reading, then replaces the rows of the readings at fault. Rows
of all other readings are kept as they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.plans.context import raman_context, sample_context
from fermata.schema import RAMAN_CONTEXT_SCHEMA, SAMPLE_CONTEXT_SCHEMA
from fermata.sources.tables import read_version, write_version, written

CONTEXT_TABLES = {
    "t_sample_context": (SAMPLE_CONTEXT_SCHEMA, sample_context),
    "t_raman_context": (RAMAN_CONTEXT_SCHEMA, raman_context),
}


def copy_faults(stored: DataFrame, batched: DataFrame) -> DataFrame:
    """``id, batch_number, sample_ts, copies`` of the batched readings that ``stored`` doesn't hold exactly once."""
    counts = stored.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        batched.select("id", "batch_number", "sample_ts")
        .join(counts, "id", "left")
        .withColumn("copies", F.coalesce("copies", F.lit(0)))
        .where("copies <> 1")
    )


def repair_table(spark: SparkSession, table: str, schema: T.StructType, rows: DataFrame, batched: DataFrame) -> DataFrame:
    """Make a versioned table hold every batched reading exactly once; return the faults it had.

    ``rows`` are the table's rows as they should be. The repaired table is a new version, so readers see the old or the
    new one. Without faults nothing is written.
    """
    stored = read_version(spark, table, schema)
    faults = written(copy_faults(stored, batched), "copy-faults")
    if not faults.isEmpty():
        at_fault = faults.select("id")
        sound = stored.join(at_fault, "id", "left_anti").select(*stored.columns)
        write_version(spark, sound.unionByName(rows.join(at_fault, "id", "left_semi")), table)
    return faults


def repair_context_tables(spark: SparkSession, root: str, batched: DataFrame) -> dict[str, DataFrame]:
    """Repair both context tables under ``root``; return the faults found in each, by the table's name.

    ``batched`` holds the batched readings once each, with the source columns of both tables.
    """
    return {
        name: repair_table(spark, f"{root}/{name}", schema, build(batched), batched)
        for name, (schema, build) in CONTEXT_TABLES.items()
    }
