"""Spectra of readings: packed once, then handled as one array column.

The first operator on the wide raw rows is always an Arrow kernel that packs the wanted channel
columns into one ``array<double>`` (or reduces them to scores); joins and filters then see rows of a
few fields. Copies from repeated landings are removed by their place in the raw table. Which readings
are batched follows from a table with one row per vessel: a reading is batched exactly when its id is
at or after its vessel's first batch start. Training reads only the id ranges of the first batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.operators.batches import batch_bounds, is_batch_start
from fermata.operators.pls import collect_moments, feature_moment_stats
from fermata.operators.spectra import (
    DEFAULT_PREPROCESSING,
    Preprocessing,
    list_matrix,
    map_spectra,
    matrix_list,
    pack_channels,
    preprocess,
    spectrum_filter,
)
from fermata.plans.context import SEGMENT_COLUMNS, distinct_readings, raw_readings
from fermata.schema import ALL_CHANNELS, MODEL_CHANNELS
from fermata.sources.readings import PLACE, drop_copies, with_places
from fermata.sources.tables import written


def vessel_first_starts(narrow: DataFrame) -> DataFrame:
    """One row per vessel: the id of its first batch start."""
    return narrow.where(is_batch_start()).groupBy("vessel").agg(F.min("id").alias("_first_start"))


def only_batched(packed: DataFrame, raw: DataFrame) -> DataFrame:
    """Keep rows of batched readings (id at or after the vessel's first start)."""
    first = written(vessel_first_starts(raw.select(*SEGMENT_COLUMNS)), "first-starts")
    return packed.join(first, "vessel").where(F.col("id") >= F.col("_first_start")).drop("_first_start")


def batched_spectra(
    raw: DataFrame,
    wavenumbers: Sequence[int] = MODEL_CHANNELS,
    extra: Sequence[str] = (),
    out: str = "spectrum",
) -> DataFrame:
    """One row per batched reading: id, vessel, ``extra`` and the packed channels (missing as 0)."""
    keep = list(dict.fromkeys(["id", "vessel", *extra]))
    packed = pack_channels(with_places(raw), wavenumbers, [*keep, *PLACE], out, zero_missing=True)
    return drop_copies(only_batched(packed, raw), raw)


TRAINING_BATCHES = 30
TRAIN, HOLDOUT = 0, 1


def holdout_flag(key: str = "id", seed: int = 1, share: float = 0.2) -> Column:
    """True when the first 8 hex digits of md5('seed:key'), as an integer, are below share * 2^32.

    Depends on the key alone, never on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return value < F.lit(share * 2.0**32)


def split_group(seed: int = 1, share: float = 0.2) -> Column:
    """``HOLDOUT`` or ``TRAIN`` for a reading, by its id."""
    return F.when(holdout_flag("id", seed, share), F.lit(HOLDOUT)).otherwise(F.lit(TRAIN)).cast("int")


def modelling_rows(
    raw: DataFrame,
    wavenumbers: Sequence[int] = MODEL_CHANNELS,
    label: str = "penicillin_g_l",
    training_batches: int = TRAINING_BATCHES,
    seed: int = 1,
    share: float = 0.2,
) -> DataFrame:
    """Readings of the first batches: ``id, batch_number, grp`` (0 training, 1 held out), label and spectrum.

    The batches' id ranges, at most ``training_batches`` of them, become a filter on the raw scan.
    """
    bounds = batch_bounds(distinct_readings(raw, SEGMENT_COLUMNS)).where(F.col("batch_number") <= training_batches)
    within = [
        ((F.col("vessel") == b.vessel) & (F.col("id") >= b.start_id) & (F.col("id") < b.end_id), b.batch_number)
        for b in bounds.collect()
    ]
    window = raw.where(reduce(or_, [inside for inside, _ in within], F.lit(False)))
    packed = pack_channels(
        with_places(window), wavenumbers, ["id", "vessel", label, *PLACE], "spectrum", zero_missing=True
    )
    number = F.coalesce(F.lit(None), *[F.when(inside, F.lit(n)) for inside, n in within]).cast("long")
    grp = split_group(seed, share)
    return drop_copies(packed, window).select("id", number.alias("batch_number"), grp.alias("grp"), label, "spectrum")


def scaled_features(
    df: DataFrame,
    column: str,
    mean: np.ndarray,
    std: np.ndarray,
    keep: Sequence[str],
    out: str = "z",
    params: Preprocessing = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """``(preprocess(x) - mean) / std`` per reading, a std of 0 counting as 1."""
    keep = list(keep)
    mu = np.asarray(mean, dtype=np.float64)
    sd = np.asarray(std, dtype=np.float64)
    sd = np.where(sd == 0, 1.0, sd)

    def kernel(batches):
        for b in batches:
            z = (preprocess(list_matrix(b.column(column)), params) - mu) / sd
            yield pa.RecordBatch.from_arrays([b.column(k) for k in keep] + [matrix_list(z)], names=[*keep, out])

    schema = T.StructType([*[df.schema[k] for k in keep], T.StructField(out, T.ArrayType(T.DoubleType()))])
    return map_spectra(df.select(*keep, column), kernel, schema)


# Jobs over a data folder ---------------------------------------------------------------------


def _packed_once(raw: DataFrame, wavenumbers: Sequence[int]) -> DataFrame:
    return drop_copies(pack_channels(with_places(raw), wavenumbers, ["id", *PLACE], "spectrum"), raw)


def run_pack_spectrum(
    spark: SparkSession, data_dir: str, wavenumbers: Sequence[int] = MODEL_CHANNELS
) -> DataFrame:
    """Named channel columns gathered into one ordered array, one row per distinct id."""
    return _packed_once(raw_readings(spark, data_dir), wavenumbers)


def run_range_cut(spark: SparkSession, data_dir: str, start: int = 112, end: int = 1512) -> DataFrame:
    """Positions ``start <= p < end`` of the full 1,601-channel spectrum, one row per distinct id."""
    kept = ALL_CHANNELS[max(start, 0) : max(end, start)]
    return _packed_once(raw_readings(spark, data_dir), kept)


def _filter_job(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    raw = raw_readings(spark, data_dir)
    packed = pack_channels(with_places(raw), MODEL_CHANNELS, ["id", *PLACE], "x", zero_missing=True)
    return spectrum_filter(drop_copies(packed, raw), "x", stage, out="values")


def run_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading's model channels minus the line through the end channels."""
    return _filter_job(spark, data_dir, "baseline")


def run_savgol_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading's model channels after 15-point quadratic Savitzky-Golay smoothing."""
    return _filter_job(spark, data_dir, "smooth")


def run_norris_williams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading's Norris-Williams first derivative (window 15, gap 3)."""
    return _filter_job(spark, data_dir, "derivative")


def run_preprocess_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, smoothing and derivative of every batched reading's model channels."""
    rows = batched_spectra(raw_readings(spark, data_dir))
    return spectrum_filter(rows, "spectrum", "preprocess", out="features")


def _all_batched_moments(spark: SparkSession, data_dir: str):
    rows = batched_spectra(raw_readings(spark, data_dir)).withColumn("grp", F.lit(0))
    return rows, feature_moment_stats(rows, "spectrum", "grp")


def run_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of every preprocessed channel over all batched readings."""
    _, stats = _all_batched_moments(spark, data_dir)
    first = MODEL_CHANNELS[0]
    step = MODEL_CHANNELS[1] - MODEL_CHANNELS[0]
    exploded = stats.select("n", F.posexplode(F.arrays_zip("mean", "m2")).alias("pos", "m"))
    return exploded.select(
        F.col("pos").cast("int").alias("pos"),
        (F.lit(first) + F.col("pos") * F.lit(step)).cast("int").alias("wavenumber"),
        F.col("n").alias("readings"),
        F.col("m.mean").alias("mean"),
        F.sqrt(F.greatest(F.col("m.m2") / F.col("n"), F.lit(0.0))).alias("std"),
    )


def run_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of every batched reading's preprocessed channels, moments over the same rows."""
    rows, stats = _all_batched_moments(spark, data_dir)
    moments = collect_moments(stats)[0]
    return scaled_features(rows, "spectrum", moments.mean, moments.std, ["id"], out="z")
