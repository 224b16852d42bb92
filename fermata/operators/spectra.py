"""Spectral preprocessing and per-spectrum checks as Arrow-batched kernels.

Spectra cross from the JVM to Python workers only as Arrow record batches (``mapInArrow``);
each kernel turns a batch into one NumPy matrix (rows x channels) and works on the whole matrix
at once, so there is no per-row Python. Nothing here shuffles: every kernel is a narrow, map-only
stage, and a reading's result depends on no other row.

Filter definitions (0-based ``x`` of length ``n``; an index outside ``[0, n-1]`` is clamped to the
nearest end at every stage):

* linear baseline: ``y[i] = x[i] - (x[0] + (x[n-1] - x[0]) * i / (n-1))``
* Savitzky-Golay smoothing: ``y[i] = sum_k w[k] * x[c(i+k)]``, ``w`` the centre row of the
  least-squares polynomial fit over the window
* Norris-Williams derivative: ``m`` = centred moving mean over ``window`` points, then
  ``y[i] = (m[c(i+h)] - m[c(i-h)]) / gap`` with ``h = (gap-1)/2``
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fermata.schema import channel_column


@dataclass(frozen=True)
class Preprocessing:
    """Parameters of the spectral preprocessing chain."""

    baseline: str = "linear"
    smooth_window: int = 15
    smooth_order: int = 2
    deriv_window: int = 15
    deriv_gap: int = 3


DEFAULT_PREPROCESSING = Preprocessing()


@lru_cache(maxsize=32)
def savgol_weights(window: int, order: int) -> np.ndarray:
    """Weights giving the window-centre value of the least-squares polynomial of ``order``."""
    if window % 2 != 1 or window <= order:
        raise ValueError("Savitzky-Golay window must be odd and larger than the order")
    half = window // 2
    offsets = np.arange(-half, half + 1, dtype=float)
    vander = np.vander(offsets, order + 1, increasing=True)
    return np.linalg.pinv(vander)[0]


def _clamped(x: np.ndarray, left: int, right: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (left, right)), mode="edge")


def linear_baseline(x: np.ndarray) -> np.ndarray:
    """Subtract the straight line through each row's first and last value."""
    n = x.shape[1]
    if n < 2:
        return x - x
    t = np.arange(n, dtype=float) / (n - 1)
    return x - (x[:, :1] + (x[:, -1:] - x[:, :1]) * t)


def savgol_smooth(x: np.ndarray, window: int = 15, order: int = 2) -> np.ndarray:
    """Savitzky-Golay smoothing with clamped edges."""
    w = savgol_weights(window, order)
    half = window // 2
    n = x.shape[1]
    padded = _clamped(x, half, half)
    out = np.zeros_like(x)
    for k in range(window):
        out += w[k] * padded[:, k : k + n]
    return out


def moving_mean(x: np.ndarray, window: int) -> np.ndarray:
    half = window // 2
    n = x.shape[1]
    padded = _clamped(x, half, window - 1 - half)
    out = np.zeros_like(x)
    for k in range(window):
        out += padded[:, k : k + n]
    return out / window


def norris_williams(x: np.ndarray, window: int = 15, gap: int = 3) -> np.ndarray:
    """Norris-Williams gap derivative of the centred moving mean, clamped edges."""
    m = moving_mean(x, window)
    h = (gap - 1) // 2
    n = x.shape[1]
    padded = _clamped(m, h, h)
    return (padded[:, 2 * h : 2 * h + n] - padded[:, 0:n]) / gap


def preprocess(x: np.ndarray, params: Preprocessing = DEFAULT_PREPROCESSING) -> np.ndarray:
    """Baseline removal, smoothing, then derivative, in that order."""
    if params.baseline == "linear":
        x = linear_baseline(x)
    elif params.baseline not in ("none", ""):
        raise ValueError(f"unknown baseline {params.baseline!r}")
    x = savgol_smooth(x, params.smooth_window, params.smooth_order)
    return norris_williams(x, params.deriv_window, params.deriv_gap)


def preprocessing_matrix(n: int, params: Preprocessing = DEFAULT_PREPROCESSING) -> np.ndarray:
    """``M`` with ``preprocess(x) = x @ M`` for row vectors ``x`` (every stage is linear)."""
    return preprocess(np.eye(n), params)


# Arrow plumbing ------------------------------------------------------------------------------

ROWS_AT_ONCE = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_spectra(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str
) -> DataFrame:
    """``df.mapInArrow`` for rows with spectra: the kernel gets at most ``ROWS_AT_ONCE`` of them at a time, and never none.

    A spectrum takes 13 KB as a matrix row, and a kernel holds several copies of its matrix. The rows of
    Spark's default record batches would take a worker hundreds of megabytes. Spark reads the size of record
    batches from the session when the job runs, so a larger one is lowered there too.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= ROWS_AT_ONCE:
        conf.set(BATCH_ROWS, ROWS_AT_ONCE)

    def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, ROWS_AT_ONCE):
                yield b.slice(start, ROWS_AT_ONCE)

    return df.mapInArrow(lambda batches: kernel(small(batches)), schema)


def batch_matrix(batch: pa.RecordBatch, names: Sequence[str], zero_missing: bool = True) -> np.ndarray:
    """Rows x channels float64 matrix from separate numeric columns of a record batch."""
    cols = []
    for name in names:
        arr = batch.column(name)
        if arr.null_count:
            arr = pc.fill_null(arr, 0.0 if zero_missing else float("nan"))
        cols.append(np.array(arr.to_numpy(zero_copy_only=False), dtype=np.float64))
    x = np.column_stack(cols) if cols else np.zeros((batch.num_rows, 0))
    if zero_missing:
        x[np.isnan(x)] = 0.0
    return x


def list_matrix(arr: pa.Array, zero_missing: bool = True) -> np.ndarray:
    """Rows x n float64 matrix from a list<double> column whose rows all have length n."""
    rows = len(arr)
    if rows == 0:
        return np.zeros((0, 0))
    if arr.null_count:
        raise ValueError("null spectrum array")
    flat = arr.flatten()
    if flat.null_count:
        flat = pc.fill_null(flat, 0.0 if zero_missing else float("nan"))
    values = np.array(flat.to_numpy(zero_copy_only=False), dtype=np.float64)
    x = values.reshape(rows, -1)
    if zero_missing:
        x[np.isnan(x)] = 0.0
    return x


def matrix_list(x: np.ndarray) -> pa.Array:
    """list<double> Arrow column from a rows x n matrix."""
    rows, n = x.shape
    offsets = pa.array(np.arange(0, rows * n + 1, n, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(x).ravel(), pa.float64()))


def pack_channels(
    df: DataFrame,
    wavenumbers: Sequence[int],
    keep: Sequence[str] = ("id",),
    out: str = "spectrum",
    zero_missing: bool = False,
) -> DataFrame:
    """Gather the named channel columns into one ``array<double>`` per row, in the listed order.

    The first operator on wide rows: after it every plan handles rows of a few fields. Values
    are cast from float exactly; null channels stay null elements and NaN stays NaN unless
    ``zero_missing`` reads both as 0.
    """
    names = [channel_column(w) for w in wavenumbers]
    keep = list(keep)
    n = len(names)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.num_rows
            values = np.empty((rows, n), dtype=np.float64)
            mask = np.zeros((rows, n), dtype=bool) if not zero_missing else None
            for j, name in enumerate(names):
                arr = b.column(name)
                values[:, j] = np.asarray(arr.to_numpy(zero_copy_only=False), dtype=np.float64)
                if arr.null_count:
                    nulls = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
                    if zero_missing:
                        values[nulls, j] = 0.0
                    else:
                        mask[:, j] = nulls
            if zero_missing:
                values[np.isnan(values)] = 0.0
                flat = pa.array(values.ravel(), pa.float64())
            else:
                flat = pa.array(values.ravel(), pa.float64(), mask=mask.ravel())
            offsets = pa.array(np.arange(0, rows * n + 1, n, dtype=np.int32))
            packed = pa.ListArray.from_arrays(offsets, flat)
            yield pa.RecordBatch.from_arrays([b.column(k) for k in keep] + [packed], names=[*keep, out])

    in_schema = T.StructType([df.schema[k] for k in keep])
    schema = T.StructType([*in_schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    return map_spectra(df.select(*keep, *names), kernel, schema)


def spectrum_filter(
    df: DataFrame,
    column: str,
    stage: str,
    out: str = "values",
    keep: Sequence[str] = ("id",),
    params: Preprocessing = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """Apply one stage (``baseline``, ``smooth``, ``derivative``, ``preprocess``) per reading.

    Input: an ``array<double>`` column of equal-length spectra (null or NaN elements read as 0).
    Output: ``keep`` columns plus an array of the same length.
    """
    keep = list(keep)

    def run(x: np.ndarray) -> np.ndarray:
        if stage == "baseline":
            return linear_baseline(x)
        if stage == "smooth":
            return savgol_smooth(x, params.smooth_window, params.smooth_order)
        if stage == "derivative":
            return norris_williams(x, params.deriv_window, params.deriv_gap)
        if stage == "preprocess":
            return preprocess(x, params)
        raise ValueError(stage)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            y = run(list_matrix(b.column(column)))
            cols = [b.column(k) for k in keep] + [matrix_list(y)]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out])

    in_schema = T.StructType([df.schema[k] for k in keep])
    schema = T.StructType([*in_schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    return map_spectra(df.select(*keep, column), kernel, schema)


def affine_scores(
    df: DataFrame,
    wavenumbers: Sequence[int],
    weights: np.ndarray,
    offsets: np.ndarray,
    outs: Sequence[str],
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """``offsets[k] + x . weights[:, k]`` for each reading, one output column per ``outs[k]``.

    ``x`` is the named channel columns in the given order, null or NaN read as 0. Any linear
    preprocessing, scaling and linear model fold into ``weights`` and ``offsets``.
    """
    names = [channel_column(w) for w in wavenumbers]
    keep = list(keep)
    w = np.asarray(weights, dtype=np.float64).reshape(len(names), len(outs))
    c = np.asarray(offsets, dtype=np.float64).reshape(len(outs))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            y = batch_matrix(b, names) @ w + c
            cols = [b.column(k) for k in keep] + [pa.array(y[:, i], pa.float64()) for i in range(len(outs))]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, *outs])

    in_schema = T.StructType([df.schema[k] for k in keep])
    schema = T.StructType([*in_schema.fields, *[T.StructField(o, T.DoubleType()) for o in outs]])
    return map_spectra(df.select(*keep, *names), kernel, schema)


def array_scores(
    df: DataFrame, column: str, weights: np.ndarray, offset: float, out: str, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """``offset + x . weights`` for each reading whose spectrum is the array ``column``.

    A missing array or element, null or NaN, reads as 0; elements beyond the weights count for nothing.
    """
    keep = list(keep)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spectra = b.column(column)
            lengths = pc.fill_null(pc.list_value_length(spectra), 0).to_numpy(zero_copy_only=False)
            values = np.nan_to_num(pc.fill_null(spectra.flatten(), 0.0).to_numpy(zero_copy_only=False).astype(np.float64))
            row = np.repeat(np.arange(b.num_rows), lengths)
            position = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            used = position < len(weights)
            sums = np.bincount(row[used], values[used] * weights[position[used]], minlength=b.num_rows)
            yield pa.RecordBatch.from_arrays([*(b.column(k) for k in keep), pa.array(sums + offset)], names=[*keep, out])

    schema = T.StructType([*(df.schema[k] for k in keep), T.StructField(out, T.DoubleType())])
    return map_spectra(df.select(*keep, column), kernel, schema)


def spectrum_flags(
    df: DataFrame, wavenumbers: Sequence[int], saturation: float = 65535.0, key: str = "id"
) -> DataFrame:
    """Per reading: number of null channels, any NaN channel, any channel at saturation."""
    names = [channel_column(w) for w in wavenumbers]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.num_rows
            nulls = np.zeros(rows, dtype=np.int64)
            any_nan = np.zeros(rows, dtype=bool)
            any_sat = np.zeros(rows, dtype=bool)
            for name in names:
                arr = b.column(name)
                values = np.asarray(arr.to_numpy(zero_copy_only=False), dtype=np.float64)
                if arr.null_count:
                    is_null = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
                    nulls += is_null
                    nan = np.isnan(values) & ~is_null
                else:
                    nan = np.isnan(values)
                any_nan |= nan
                with np.errstate(invalid="ignore"):
                    any_sat |= values >= saturation
            yield pa.RecordBatch.from_arrays(
                [b.column(key), pa.array(nulls), pa.array(any_nan), pa.array(any_sat)],
                names=[key, "null_channels", "any_nan", "any_saturated"],
            )

    schema = T.StructType(
        [
            df.schema[key],
            T.StructField("null_channels", T.LongType()),
            T.StructField("any_nan", T.BooleanType()),
            T.StructField("any_saturated", T.BooleanType()),
        ]
    )
    return map_spectra(df.select(key, *names), kernel, schema)
