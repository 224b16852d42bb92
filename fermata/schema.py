"""Declared schemas of the plant's raw export and of the warehouse tables.

Reading with a declared schema skips footer inference on a 1,624-column table and pins the
types the rest of the library relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raman channels of the historian export: wavenumbers 2200 down to 600 cm-1, one column each.
CHANNEL_FIRST = 2200
CHANNEL_LAST = 600
ALL_CHANNELS = list(range(CHANNEL_FIRST, CHANNEL_LAST - 1, -1))

# Channels the soft-sensor models were trained on: 2088 down to 689 (1,400 channels).
MODEL_CHANNELS = list(range(2088, 688, -1))

PROCESS_VALUES = [
    "temperature_k",
    "ph",
    "dissolved_o2_pct",
    "substrate_g_l",
    "biomass_g_l",
    "sugar_feed_l_h",
    "agitator_rpm",
    "aeration_m3_h",
    "volume_l",
    "co2_offgas_pct",
]


def channel_column(wavenumber: int) -> str:
    """Column name of the raw channel holding wavenumber W."""
    return f"raman_{wavenumber}"


READING_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("vessel", T.StringType()),
    T.StructField("recipe", T.StringType()),
    T.StructField("batch_ref", T.LongType()),
    T.StructField("time_h", T.DoubleType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("penicillin_g_l", T.DoubleType()),
    T.StructField("fault_ref", T.LongType()),
    T.StructField("control_ref", T.LongType()),
    T.StructField("raman_recorded", T.LongType()),
    T.StructField("pat_ref", T.LongType()),
    T.StructField("fault_flag", T.LongType()),
] + [T.StructField(name, T.DoubleType()) for name in PROCESS_VALUES]

READING_COLUMNS = [f.name for f in READING_FIELDS]

RAW_READINGS_SCHEMA = T.StructType(
    READING_FIELDS + [T.StructField(channel_column(w), T.FloatType()) for w in ALL_CHANNELS]
)

# Readings as they land, the spectrum already in one array, channels in the order of ALL_CHANNELS.
LANDED_COLUMNS = [
    "id", "vessel", "time_h", "sample_ts", "landed_at", "penicillin_g_l",
    "fault_ref", "control_ref", "raman_recorded", "pat_ref", "fault_flag",
]
LANDED_READINGS_SCHEMA = T.StructType(
    [f for f in READING_FIELDS if f.name in LANDED_COLUMNS] + [T.StructField("spectrum", T.ArrayType(T.FloatType()))]
)

# Warehouse tables, in declared column order.
SAMPLE_CONTEXT_SCHEMA = T.StructType(
    [
        T.StructField("time_hrs", T.DoubleType()),
        T.StructField("penicillin_concentration_g_l", T.DoubleType()),
        T.StructField("fault_reference", T.LongType()),
        T.StructField("recipe_0_or_operator_1_controlled", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("batch_number", T.LongType()),
        T.StructField("sample_ts", T.TimestampType()),
    ]
)

RAMAN_CONTEXT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("batch_number", T.LongType()),
        T.StructField("sample_ts", T.TimestampType()),
        T.StructField("1_raman_spec_recorded", T.LongType()),
        T.StructField("2_pat_control", T.LongType()),
        T.StructField("fault_flag", T.LongType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("batch_number", T.LongType()),
        T.StructField("sample_ts", T.TimestampType()),
        T.StructField("penicillin_concentration_g_l", T.DoubleType()),
        T.StructField("predicted_penicillin_concentration", T.DoubleType()),
    ]
)

# Batch context that is kept and extended: batches are named by their start reading, whose id never changes.
BATCH_START_ID = T.StructField("batch_start_id", T.LongType())
STORED_CONTEXT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("time_h", T.DoubleType()),
        BATCH_START_ID,
        T.StructField("sample_ts", T.TimestampType()),
        T.StructField("vessel", T.StringType()),
    ]
)
BATCH_STARTS_SCHEMA = T.StructType(
    [T.StructField("vessel", T.StringType()), T.StructField("start_id", T.LongType())]
)

# The same tables as the stream keeps them. ``first_batch_start_id`` is the batch a reading was first stored in.
def _by_start(schema: T.StructType, *more: T.StructField) -> T.StructType:
    return T.StructType([BATCH_START_ID if f.name == "batch_number" else f for f in schema.fields] + list(more))


LIVE_SAMPLE_SCHEMA = _by_start(SAMPLE_CONTEXT_SCHEMA, T.StructField("first_batch_start_id", T.LongType()))
LIVE_RAMAN_SCHEMA = _by_start(RAMAN_CONTEXT_SCHEMA)
LIVE_PREDICTION_SCHEMA = _by_start(PREDICTION_SCHEMA)

# Source column -> warehouse column, per context table.
SAMPLE_CONTEXT_RENAMES = {
    "time_h": "time_hrs",
    "penicillin_g_l": "penicillin_concentration_g_l",
    "fault_ref": "fault_reference",
    "control_ref": "recipe_0_or_operator_1_controlled",
}

RAMAN_CONTEXT_RENAMES = {
    "raman_recorded": "1_raman_spec_recorded",
    "pat_ref": "2_pat_control",
}

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("target", T.StringType()),
        T.StructField("channels", T.ArrayType(T.IntegerType())),
        T.StructField("baseline", T.StringType()),
        T.StructField("smooth_window", T.IntegerType()),
        T.StructField("smooth_order", T.IntegerType()),
        T.StructField("deriv_window", T.IntegerType()),
        T.StructField("deriv_gap", T.IntegerType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("std", T.ArrayType(T.DoubleType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("n_components", T.IntegerType()),
        T.StructField("validation_rmse", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

SCHEDULER_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("logical_ts", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("full_backfill", T.BooleanType()),
    ]
)
