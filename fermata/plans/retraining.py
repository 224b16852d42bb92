"""Retraining the soft sensor on all that has landed, without reading known spectra again.

A fit needs only the count, means and cross-products of its rows. They are stored after each run, with each
vessel's first batch start. The next run adds the statistics of the readings that joined a batch since: those that
landed since, and stored ones that a late first start took in. How readings divide into batches does not
matter to the model, so late starts that split a batch change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.functions.columns import MICROS_PER_DAY
from fermata.operators.pls import collect_stats, cross_product_stats, merged_stats, stored_stats
from fermata.operators.spectra import pack_channels
from fermata.plans.context import batched_readings, raw_readings
from fermata.plans.incremental import from_micros, micros
from fermata.plans.spectra import split_group, vessel_first_starts
from fermata.plans.training import LABEL, Training, saved_model, train_from
from fermata.schema import MODEL_CHANNELS, RAW_READINGS_SCHEMA
from fermata.sources.readings import PLACE, drop_copies, with_places
from fermata.sources.tables import shared_scratch, version_numbers

FIRST_STARTS_SCHEMA = T.StructType([RAW_READINGS_SCHEMA["vessel"], T.StructField("_first_start", T.LongType())])


def state_path(root: str, part: str, now_us: int) -> str:
    return f"{root}/{part}/v{now_us}"


def joined_since(raw: DataFrame, before: DataFrame, after: DataFrame, prior_us: int | None, now_us: int) -> DataFrame:
    """``id, label, spectrum`` of readings in a batch at ``now`` that were in none at ``prior``, once each.

    ``before`` and ``after`` hold the first batch start of every vessel known at either time. What landed before
    ``prior`` is only read for vessels whose first start has changed.
    """
    landed = F.unix_micros("landed_at")
    moved = after.join(before.withColumnRenamed("_first_start", "_until"), "vessel", "left").where(
        "_until IS NULL OR _first_start < _until"
    )
    keep = ["id", "vessel", LABEL, *PLACE]

    def packed(rows: DataFrame) -> DataFrame:
        return drop_copies(pack_channels(with_places(rows), MODEL_CHANNELS, keep, "spectrum", zero_missing=True), rows)

    since = raw.where(landed <= now_us)
    if prior_us is not None:
        since = since.where(F.col("landed_at") > F.timestamp_micros(F.lit(prior_us)))
    new = packed(since).join(after, "vessel").where("id >= _first_start").drop("_first_start")
    vessels = [r.vessel for r in moved.select("vessel").collect()] if prior_us is not None else []
    if not vessels:
        return new
    older = raw.where(F.col("vessel").isin(vessels) & (F.col("landed_at") <= F.timestamp_micros(F.lit(prior_us))))
    taken_in = packed(older).join(moved, "vessel").where("id >= _first_start AND (_until IS NULL OR id < _until)")
    return new.unionByName(taken_in.drop("_first_start", "_until"))


def retrain(spark: SparkSession, raw: DataFrame, narrow: DataFrame, root: str, now: dt.datetime) -> Training | None:
    """Bring the training state under ``root`` to ``now`` and fit the model; None while no reading is in a batch.

    ``narrow`` are the same readings without their spectra. A run at or before the last one's ``now`` changes nothing.
    """
    now_us, done = micros(now), version_numbers(spark, f"{root}/statistics")
    prior = done[-1] if done else None
    if prior is None or now_us > prior:
        due = narrow.where(F.unix_micros("landed_at") <= now_us)
        before = (
            spark.createDataFrame([], FIRST_STARTS_SCHEMA) if prior is None
            else spark.read.schema(FIRST_STARTS_SCHEMA).parquet(state_path(root, "first_starts", prior))
        )
        recent = due if prior is None else due.where(F.unix_micros("landed_at") > prior)
        after = before.unionByName(vessel_first_starts(recent)).groupBy("vessel").agg(F.min("_first_start").alias("_first_start"))
        after.write.mode("overwrite").parquet(state_path(root, "first_starts", now_us))
        after = spark.read.schema(FIRST_STARTS_SCHEMA).parquet(state_path(root, "first_starts", now_us))
        rows = joined_since(raw, before, after, prior, now_us)
        stats = cross_product_stats(rows.select(split_group().alias("grp"), LABEL, "spectrum"), "spectrum", LABEL, "grp")
        if prior is not None:
            stats = merged_stats(stored_stats(spark, state_path(root, "statistics", prior)), stats)
        stats.write.mode("overwrite").parquet(state_path(root, "statistics", now_us))
        prior = now_us
    stats = collect_stats(stored_stats(spark, state_path(root, "statistics", prior)))
    return train_from(stats) if stats else None


def run_retrain_with_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first three days, take in all that landed later, and return the saved model."""
    raw, narrow = raw_readings(spark, data_dir), raw_readings(spark, data_dir, channels=False)
    first = batched_readings(narrow, ["sample_ts"]).agg(F.min(F.unix_micros("sample_ts"))).first()[0]
    last = narrow.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    root = shared_scratch(spark, "training-state")
    retrain(spark, raw, narrow, root, from_micros(min(first // MICROS_PER_DAY * MICROS_PER_DAY + 3 * MICROS_PER_DAY, last)))
    return saved_model(spark, retrain(spark, raw, narrow, root, from_micros(last)), shared_scratch(spark, "model"))
