"""Column expressions shared by the plans: null handling, renames, schema conformance, dates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def valid(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def valid_or_null(c: str | Column) -> Column:
    """The value when valid, else null (NaN becomes null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(valid(col), col)


def zero_if_missing(c: str | Column, dtype: T.DataType) -> Column:
    """Null (and NaN for floating types) replaced by zero of the column's type."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0)).cast(dtype)
    if isinstance(dtype, T.NumericType):
        return F.coalesce(col, F.lit(0)).cast(dtype)
    return col


def fill_nulls(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Replace numeric nulls and NaN by zero; timestamps and strings are left as they are."""
    wanted = set(subset) if subset is not None else None
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NumericType) and (wanted is None or f.name in wanted):
            out.append(zero_if_missing(f.name, f.dataType).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Turn source names into warehouse names, by name."""
    return df.withColumnsRenamed(dict(mapping))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to the declared types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_midnight(ts: str | Column) -> Column:
    """The UTC midnight at or before a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(
        F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def plus_micros(ts: str | Column, micros: int | Column) -> Column:
    """A timestamp moved by a number of microseconds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    m = F.lit(micros) if isinstance(micros, int) else micros
    return F.timestamp_micros(F.unix_micros(col) + m)


def error_metrics(error: Column, prefix: str = "") -> list[Column]:
    """RMSE, MAE and mean error of an error column, as aggregate expressions."""
    return [
        F.sqrt(F.avg(error * error)).alias(f"{prefix}rmse"),
        F.avg(F.abs(error)).alias(f"{prefix}mae"),
        F.avg(error).alias(f"{prefix}mean_error"),
    ]
