"""Raw-zone data quality: repeated landings, late and pending arrivals, unusable readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.functions.columns import (
    MICROS_PER_DAY,
    plus_micros,
    utc_date,
    utc_midnight,
    valid,
)
from fermata.operators.spectra import pack_channels, spectrum_flags
from fermata.plans.context import (
    BATCHED_READINGS_SQL,
    batched_readings,
    distinct_readings,
    raw_readings,
    segment_batches,
)
from fermata.schema import ALL_CHANNELS, READING_COLUMNS
from fermata.sources.readings import PLACE, drop_copies, with_places
from fermata.sources.tables import shared_scratch, written

SATURATION = 65535.0
HOUR_MICROS = 3_600_000_000


def duplicate_landings(raw: DataFrame) -> DataFrame:
    """Ids landed more than once, with copy count and whether all copies agree in every column.

    Repeated ids are found on the id column alone; only their rows are compared in full.
    Distinct rows compare nulls as equal and NaN as equal.
    """
    repeated = raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vessel").alias("vessel")
    ).where(F.col("copies") > 1)
    variants = (
        raw.join(repeated.select("id"), "id", "left_semi")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_variants"))
    )
    return repeated.join(variants, "id").select(
        "id", "vessel", "copies", (F.col("_variants") == 1).alias("identical")
    )


def late_arrivals(readings: DataFrame, late_after_micros: int = HOUR_MICROS) -> DataFrame:
    """Per vessel and sample date: readings, late ones, largest delay, early landings."""
    delay = F.unix_micros("landed_at") - F.unix_micros("sample_ts")
    return (
        readings.withColumn("_delay", delay)
        .withColumn("sample_date", utc_date("sample_ts"))
        .groupBy("vessel", "sample_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("_delay") > late_after_micros).alias("late_readings"),
            (F.max("_delay").cast("double") / 1e6).alias("max_delay_s"),
            F.count_if(F.col("_delay") < 0).alias("early_landings"),
        )
    )


QUALITY_COLUMNS = ("vessel", "time_h", "penicillin_g_l", "pat_ref", "batch_ref", "raman_recorded")


def data_quality_by_vessel(raw: DataFrame) -> DataFrame:
    """Per vessel counts of repeats, unbatched readings and missing values."""
    rows = raw.groupBy("vessel").agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_readings(raw, QUALITY_COLUMNS)
    per_vessel = distinct.groupBy("vessel").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("time_h").isNull()).alias("null_time_h"),
        F.count_if(~valid("penicillin_g_l")).alias("bad_penicillin"),
        F.count_if(F.col("pat_ref").isNull()).alias("null_pat_ref"),
        F.count_if(F.col("batch_ref").isNull()).alias("null_batch_ref"),
        F.count_if(F.coalesce(F.col("raman_recorded") != 1, F.lit(True))).alias("no_spectrum"),
    )
    batched = (
        segment_batches(distinct.select("id", "vessel", "time_h"))
        .groupBy("vessel")
        .agg(F.count(F.lit(1)).alias("_batched"))
    )
    return (
        rows.join(per_vessel, "vessel")
        .join(batched, "vessel", "left")
        .select(
            "vessel",
            "rows",
            "readings",
            (F.col("rows") - F.col("readings")).alias("extra_copies"),
            (F.col("readings") - F.coalesce("_batched", F.lit(0))).alias("unbatched"),
            "null_time_h",
            "bad_penicillin",
            "null_pat_ref",
            "null_batch_ref",
            "no_spectrum",
        )
    )


def pending_readings(readings: DataFrame, now: Column) -> DataFrame:
    """Vessels with readings sampled by ``now`` but not landed yet."""
    pending = readings.where((F.col("sample_ts") <= now) & (F.col("landed_at") > now))
    return pending.groupBy("vessel").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("sample_ts").alias("oldest_sample_ts"),
        F.max("landed_at").alias("latest_landed_at"),
    )


REASONS = ("flagged", "nan_channel", "no_measurement", "no_spectrum", "no_time", "saturated", "unbatched")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Each distinct reading with the sorted list of checks it fails (empty when clean)."""
    narrow = distinct_readings(
        raw, ["vessel", "time_h", "penicillin_g_l", "raman_recorded", "fault_flag"]
    )
    flags = spectrum_flags(raw, ALL_CHANNELS, SATURATION).dropDuplicates(["id"])
    batched = segment_batches(narrow.select("id", "vessel", "time_h")).select(
        "id", F.lit(True).alias("_batched")
    )
    joined = narrow.join(flags, "id").join(batched, "id", "left")
    checks = {
        "flagged": F.col("fault_flag") == 1,
        "nan_channel": F.col("any_nan"),
        "no_measurement": ~valid("penicillin_g_l"),
        "no_spectrum": F.coalesce(F.col("raman_recorded") != 1, F.lit(True))
        | (F.col("null_channels") == F.lit(len(ALL_CHANNELS))),
        "no_time": F.col("time_h").isNull(),
        "saturated": F.col("any_saturated"),
        "unbatched": F.col("_batched").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in REASONS]),
        lambda x: x.isNotNull(),
    )
    return joined.select("id", "vessel", reasons.alias("reasons"))


def quarantine_invalid_readings(raw: DataFrame, folder: str) -> None:
    """Store each reading whole in one of two zones of ``folder``: ``quarantined=true`` or ``=false``.

    Quarantined readings carry the ``reasons`` why they are unfit; clean ones have an empty list. Only
    the unfit ids are joined to the packed spectra, which are written in one pass.
    """
    unfit = written(quarantine_reasons(raw).where(F.size("reasons") > 0).select("id", "reasons"), "unfit")
    packed = pack_channels(with_places(raw), ALL_CHANNELS, [*READING_COLUMNS, *PLACE], "spectrum")
    (
        drop_copies(packed, raw)
        .join(unfit, "id", "left")
        .withColumn("quarantined", F.col("reasons").isNotNull())
        .withColumn("reasons", F.coalesce("reasons", F.array().cast("array<string>")))
        .write.partitionBy("quarantined")
        .parquet(folder)
    )


def spectrum_quality_report(raw: DataFrame) -> DataFrame:
    """Per batch counts of missing, NaN-damaged, saturated, flagged and unrecorded spectra."""
    batched = batched_readings(raw, ["fault_flag", "raman_recorded"])
    flags = spectrum_flags(raw, ALL_CHANNELS, SATURATION).dropDuplicates(["id"])
    return (
        batched.join(flags, "id")
        .groupBy("batch_number")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("null_channels") == F.lit(len(ALL_CHANNELS))).alias("missing_spectra"),
            F.count_if("any_nan").alias("nan_spectra"),
            F.count_if("any_saturated").alias("saturated_spectra"),
            F.count_if(F.col("fault_flag") == 1).alias("flagged_spectra"),
            F.count_if(F.coalesce(F.col("raman_recorded") != 1, F.lit(True))).alias("unrecorded"),
        )
    )


def approx_channel_quantiles(
    raw: DataFrame, wavenumbers=ALL_CHANNELS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile and exact count of valid values per channel.

    Channels are packed by an Arrow kernel, copies collapsed on the packed rows, and the array
    exploded to (position, value) for mergeable quantile sketches per channel; the relative
    rank error is 1/accuracy.
    """
    packed = pack_channels(raw, wavenumbers, ["id"], "s").dropDuplicates(["id"])
    long = packed.select(F.posexplode("s").alias("pos", "v"))
    ok = F.when(valid("v"), F.col("v"))
    q = F.percentile_approx(ok, [0.01, 0.5, 0.99], accuracy)
    agg = long.groupBy("pos").agg(F.count(ok).alias("n_values"), q.alias("q"))
    first, step = wavenumbers[0], (wavenumbers[1] - wavenumbers[0]) if len(wavenumbers) > 1 else -1
    return agg.select(
        (F.lit(first) + F.col("pos") * F.lit(step)).cast("int").alias("wavenumber"),
        "n_values",
        F.col("q")[0].alias("q01"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q99"),
    )


def approx_daily_landings(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct ids per vessel and landing date (HyperLogLog++)."""
    return (
        raw.withColumn("landed_date", utc_date("landed_at"))
        .groupBy("vessel", "landed_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("id", rsd).alias("_approx"),
        )
        .select("vessel", "landed_date", "rows", F.least("_approx", "rows").alias("distinct_ids"))
    )


def approx_concentration_quantiles(batched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of valid measured concentration per recipe."""
    ok = batched.where(valid("penicillin_g_l"))
    q = F.percentile_approx("penicillin_g_l", [0.1, 0.5, 0.9], accuracy)
    return (
        ok.groupBy("recipe")
        .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
        .select(
            "recipe",
            "values",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def day_zero(batched: DataFrame) -> Column:
    """Scalar: UTC midnight at or before the earliest sample time of a batched reading."""
    return batched.agg(utc_midnight(F.min("sample_ts")).alias("d")).scalar()


def days_after(day0: Column, days: float) -> Column:
    return plus_micros(day0, int(round(days * MICROS_PER_DAY)))


# Jobs over a data folder ---------------------------------------------------------------------


def run_duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_landings(raw_readings(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = distinct_readings(raw_readings(spark, data_dir, channels=False), ["vessel", "sample_ts", "landed_at"])
    return late_arrivals(readings)


def run_data_quality_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality_by_vessel(raw_readings(spark, data_dir, channels=False))


def run_pending_readings(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    raw = raw_readings(spark, data_dir, channels=False)
    readings = distinct_readings(raw, ["vessel", "time_h", "sample_ts", "landed_at"])
    if now is None:
        at = days_after(day_zero(segment_batches(readings)), 2.5)
    else:
        at = F.lit(now)
    return pending_readings(readings, at)


def run_quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw zone into clean and quarantined readings; return the quarantine's ids and reasons."""
    folder = shared_scratch(spark, "checked-readings")
    quarantine_invalid_readings(raw_readings(spark, data_dir), folder)
    checked = spark.read.schema("id long, vessel string, reasons array<string>, quarantined boolean").parquet(folder)
    return checked.where("quarantined").drop("quarantined")


def run_spectrum_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectrum_quality_report(raw_readings(spark, data_dir))


def run_approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_channel_quantiles(raw_readings(spark, data_dir))


def run_approx_daily_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_landings(raw_readings(spark, data_dir, channels=False).select("id", "vessel", "landed_at"))


def run_approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_concentration_quantiles(
        batched_readings(raw_readings(spark, data_dir, channels=False), ["recipe", "penicillin_g_l"])
    )


# Reference SQL (DuckDB) ----------------------------------------------------------------------

LATE_ARRIVALS_SQL = """
    WITH r AS (SELECT DISTINCT id, vessel, sample_ts, landed_at FROM raw_readings),
    d AS (SELECT *, epoch_us(landed_at) - epoch_us(sample_ts) AS delay FROM r)
    SELECT vessel, CAST(timezone('UTC', sample_ts) AS DATE) AS sample_date, count(*) AS readings,
           count(*) FILTER (WHERE delay > 3600000000) AS late_readings,
           max(delay) / 1e6 AS max_delay_s, count(*) FILTER (WHERE delay < 0) AS early_landings
    FROM d GROUP BY ALL
"""

DATA_QUALITY_BY_VESSEL_SQL = f"""
    WITH r AS (SELECT DISTINCT id, vessel, time_h, penicillin_g_l, pat_ref, batch_ref,
                      raman_recorded FROM raw_readings),
    rows AS (SELECT vessel, count(*) AS rows FROM raw_readings GROUP BY vessel),
    b AS (SELECT vessel, count(*) AS nb FROM ({BATCHED_READINGS_SQL}) GROUP BY vessel),
    v AS (SELECT vessel, count(*) AS readings,
                 count(*) FILTER (WHERE time_h IS NULL) AS null_time_h,
                 count(*) FILTER (WHERE penicillin_g_l IS NULL OR isnan(penicillin_g_l)) AS bad_penicillin,
                 count(*) FILTER (WHERE pat_ref IS NULL) AS null_pat_ref,
                 count(*) FILTER (WHERE batch_ref IS NULL) AS null_batch_ref,
                 count(*) FILTER (WHERE raman_recorded IS DISTINCT FROM 1) AS no_spectrum
          FROM r GROUP BY vessel)
    SELECT v.vessel, rows, readings, rows - readings AS extra_copies,
           readings - coalesce(nb, 0) AS unbatched, null_time_h, bad_penicillin, null_pat_ref,
           null_batch_ref, no_spectrum
    FROM v JOIN rows USING (vessel) LEFT JOIN b USING (vessel)
"""

PENDING_READINGS_SQL = f"""
    WITH r AS (SELECT DISTINCT id, vessel, sample_ts, landed_at FROM raw_readings),
    d0 AS (SELECT time_bucket(INTERVAL 1 DAY, min(sample_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00')
                  + INTERVAL 60 HOUR AS now
           FROM ({BATCHED_READINGS_SQL}))
    SELECT vessel, count(*) AS pending, min(sample_ts) AS oldest_sample_ts,
           max(landed_at) AS latest_landed_at
    FROM r, d0 WHERE sample_ts <= d0.now AND landed_at > d0.now GROUP BY vessel
"""

DUPLICATE_LANDINGS_SQL = """
    SELECT id, min(vessel) AS vessel, count(*) AS copies, true AS identical
    FROM raw_readings GROUP BY id HAVING count(*) > 1
"""

APPROX_DAILY_LANDINGS_SQL = """
    SELECT vessel, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS rows,
           count(DISTINCT id) AS distinct_ids
    FROM raw_readings GROUP BY ALL
"""
