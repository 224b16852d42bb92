"""Distributed moments, cross-products and partial least squares (PLS1).

One pass over the rows: each partition turns its Arrow batches into a matrix and keeps, per
group (training, held-out, later batches), the row count, the mean vector and the centred
cross-product matrix of ``[features, y]``. Partition results are merged on the cluster, one
matrix row per task, with the pairwise update of Chan, Golub and LeVeque (1983), which is exact
in exact arithmetic and avoids the cancellation of raw sums of squares. Only the merged
``(p+1) x (p+1)`` matrices, whose size depends on the channel count and not on the row count,
reach the driver, where the small PLS solve runs.

PLS (Wold, Sjostrom and Eriksson, 2001; cross-product form after Dayal and MacGregor, 1997):
with ``Z`` the training features scaled by their mean and population std (a std of 0 counts
as 1), ``S = Z'Z`` and ``s = Z'(y - ybar)``, the ``k``-component coefficients are the
least-squares solution within ``span{s, Ss, ..., S^(k-1)s}``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fermata.operators.spectra import (
    DEFAULT_PREPROCESSING,
    Preprocessing,
    batch_matrix,
    list_matrix,
    map_spectra,
    matrix_list,
    preprocess,
)


@dataclass
class GroupStats:
    """Count, mean vector and centred cross-product matrix of one group's rows."""

    n: int
    mean: np.ndarray
    cross: np.ndarray

    @staticmethod
    def of(x: np.ndarray) -> "GroupStats":
        n = x.shape[0]
        mean = x.mean(axis=0)
        c = x - mean
        return GroupStats(n, mean, c.T @ c)

    def merge(self, other: "GroupStats") -> "GroupStats":
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        cross = np.outer(delta, delta)
        cross *= self.n * other.n / n
        cross += self.cross
        cross += other.cross
        return GroupStats(n, mean, cross)


_STATS_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.IntegerType()),
        T.StructField("blk", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("rows", T.ArrayType(T.DoubleType())),
    ]
)

_STATS_ARROW = pa.schema(
    [
        ("grp", pa.int32()),
        ("blk", pa.int32()),
        ("n", pa.int64()),
        ("mean", pa.list_(pa.float64())),
        ("rows", pa.list_(pa.float64())),
    ]
)

ROW_BLOCK = 128


def _rows_of(grp: int, st: GroupStats, block: int = ROW_BLOCK) -> pa.RecordBatch:
    """One record per block of ``block`` cross-product rows, each with the group's mean."""
    p = st.mean.shape[0]
    blocks = -(-p // block)
    ends = np.minimum(np.arange(blocks + 1) * block, p) * p
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(blocks, grp, np.int32)),
            pa.array(np.arange(blocks, dtype=np.int32)),
            pa.array(np.full(blocks, st.n, np.int64)),
            matrix_list(np.tile(st.mean, (blocks, 1))),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(st.cross.ravel())),
        ],
        schema=_STATS_ARROW,
    )


def _merge_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge one block of cross-product rows of one group across partitions (Chan's update)."""
    ns = pdf["n"].to_numpy(dtype=np.float64)
    means = np.stack(pdf["mean"].to_numpy())
    p = means.shape[1]
    blk = int(pdf["blk"].iloc[0])
    lo = blk * ROW_BLOCK
    hi = min(lo + ROW_BLOCK, p)
    total = ns.sum()
    grand = (ns[:, None] * means).sum(axis=0) / total
    dev = means - grand
    merged = (ns[:, None] * dev[:, lo:hi]).T @ dev
    for rows in pdf["rows"]:
        merged += np.asarray(rows, dtype=np.float64).reshape(-1, p)
    return pd.DataFrame(
        {
            "grp": [int(pdf["grp"].iloc[0])],
            "blk": [blk],
            "n": [int(total)],
            "mean": [grand],
            "rows": [merged.ravel()],
        }
    )


MERGE_PARTS = 32


def merge_in_levels(partial: DataFrame, keys: list[str], merge: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Merge the tasks' partial results by ``keys``, first within ``MERGE_PARTS`` sets of tasks, then across these."""
    parts = partial.withColumn("_part", F.spark_partition_id() % MERGE_PARTS)
    merged = parts.groupBy(*keys, "_part").applyInPandas(merge, partial.schema)
    return merged.groupBy(*keys).applyInPandas(merge, partial.schema)


def cross_product_stats(
    df: DataFrame,
    column: str,
    label: str,
    group: str,
    params: Preprocessing | None = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """Per group: n, mean and centred cross-products of ``[preprocessed spectrum, label]``.

    ``column`` holds equal-length spectra; spectrum elements and label read null or NaN as 0.
    Returns one row per (group, matrix row i) with the merged ``n``, the full mean vector and
    row ``i`` of the cross-product matrix.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, GroupStats] = {}
        for b in batches:
            x = list_matrix(b.column(column))
            if params is not None:
                x = preprocess(x, params)
            y = batch_matrix(b, [label])
            v = np.hstack([x, y])
            g = np.asarray(b.column(group).to_numpy(zero_copy_only=False))
            for key in np.unique(g):
                part = GroupStats.of(v[g == key])
                acc[int(key)] = acc[int(key)].merge(part) if int(key) in acc else part
        for key, st in acc.items():
            yield _rows_of(key, st)

    partial = map_spectra(df.select(group, label, column), kernel, _STATS_SCHEMA)
    return merge_in_levels(partial, ["grp", "blk"], _merge_rows)


def merged_stats(a: DataFrame, b: DataFrame) -> DataFrame:
    """The statistics of the rows behind ``a`` and ``b`` together, both from :func:`cross_product_stats`."""
    return a.unionByName(b).groupBy("grp", "blk").applyInPandas(_merge_rows, _STATS_SCHEMA)


def stored_stats(spark: SparkSession, path: str) -> DataFrame:
    """Statistics that were written to ``path``."""
    return spark.read.schema(_STATS_SCHEMA).parquet(path)


def collect_stats(stats: DataFrame) -> dict[int, GroupStats]:
    """Bring merged per-group statistics to the driver (size set by the channel count)."""
    out: dict[int, GroupStats] = {}
    pdf = stats.toPandas()
    for grp, part in pdf.groupby("grp"):
        part = part.sort_values("blk")
        mean = np.asarray(part["mean"].iloc[0], dtype=np.float64)
        p = mean.shape[0]
        cross = np.vstack([np.asarray(r, dtype=np.float64).reshape(-1, p) for r in part["rows"]])
        out[int(grp)] = GroupStats(int(part["n"].iloc[0]), mean, cross)
    return out


def population_std(st: GroupStats) -> np.ndarray:
    """Population standard deviation of each column (divisor n)."""
    var = np.clip(np.diag(st.cross) / max(st.n, 1), 0.0, None)
    return np.sqrt(var)


def safe_scale(std: np.ndarray) -> np.ndarray:
    """A std of 0 counts as 1."""
    return np.where(std == 0, 1.0, std)


@dataclass
class PlsSolution:
    coefficients: list[np.ndarray]
    mean: np.ndarray
    std: np.ndarray
    intercept: float
    training_rows: int


def krylov_pls(cross: np.ndarray, n: int, max_components: int, tol: float = 1e-12) -> list[np.ndarray]:
    """Coefficient vectors ``b_1..b_K`` in scaled space from centred cross-products of [X, y].

    ``b_k`` minimises ``|y_c - Z b|`` over the Krylov space of dimension ``k``; when the space
    stops growing the last solution is repeated, so asking for more components never gives NaN.
    """
    p = cross.shape[0] - 1
    std = safe_scale(np.sqrt(np.clip(np.diag(cross)[:p] / max(n, 1), 0.0, None)))
    s_mat = cross[:p, :p] / np.outer(std, std)
    s_vec = cross[:p, p] / std
    basis: list[np.ndarray] = []
    out: list[np.ndarray] = []
    v = s_vec.copy()
    ref = np.linalg.norm(s_vec)
    b = np.zeros(p)
    for _ in range(max_components):
        grown = False
        if ref > 0:
            w = v.copy()
            for _pass in range(2):
                for q in basis:
                    w -= (q @ w) * q
            norm = np.linalg.norm(w)
            if norm > tol * max(ref, np.linalg.norm(v)):
                basis.append(w / norm)
                grown = True
        if grown:
            q_mat = np.column_stack(basis)
            small = q_mat.T @ s_mat @ q_mat
            rhs = q_mat.T @ s_vec
            a = np.linalg.lstsq(small, rhs, rcond=None)[0]
            b = q_mat @ a
            v = s_mat @ basis[-1]
        out.append(b.copy())
    return out


def fit_pls(train: GroupStats, max_components: int) -> PlsSolution:
    """PLS coefficients for 1..max_components from merged training statistics."""
    p = train.mean.shape[0] - 1
    std = population_std(train)[:p]
    coefs = krylov_pls(train.cross, train.n, max_components)
    return PlsSolution(coefs, train.mean[:p], std, float(train.mean[p]), train.n)


def residual_sum_of_squares(model: PlsSolution, b: np.ndarray, other: GroupStats) -> float:
    """Sum of squared errors of ``ybar + z . b`` over another group's rows, from its statistics.

    With ``u = b / std`` and the group's centred cross-products ``C``: the error sum is
    ``C_yy - 2 u'C_xy + u'C_xx u + n (e - d'u)^2`` where ``d`` and ``e`` are the differences of
    the group's feature and label means from the training means.
    """
    p = model.mean.shape[0]
    u = b / safe_scale(model.std)
    c = other.cross
    d = other.mean[:p] - model.mean
    e = other.mean[p] - model.intercept
    sse = c[p, p] - 2.0 * (u @ c[:p, p]) + u @ c[:p, :p] @ u + other.n * (e - d @ u) ** 2
    return float(max(sse, 0.0))


def rmse_from_stats(model: PlsSolution, b: np.ndarray, other: GroupStats | None) -> float | None:
    if other is None or other.n == 0:
        return None
    return float(np.sqrt(residual_sum_of_squares(model, b, other) / other.n))


_MOMENT_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("m2", T.ArrayType(T.DoubleType())),
    ]
)


def _merge_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    ns = pdf["n"].to_numpy(dtype=np.float64)
    means = np.stack(pdf["mean"].to_numpy())
    m2 = np.stack(pdf["m2"].to_numpy())
    total = ns.sum()
    grand = (ns[:, None] * means).sum(axis=0) / total
    dev = means - grand
    merged = m2.sum(axis=0) + (ns[:, None] * dev * dev).sum(axis=0)
    return pd.DataFrame({"grp": [int(pdf["grp"].iloc[0])], "n": [int(total)], "mean": [grand], "m2": [merged]})


def feature_moment_stats(
    df: DataFrame,
    column: str,
    group: str,
    params: Preprocessing = DEFAULT_PREPROCESSING,
) -> DataFrame:
    """Per group: n, mean and sum of squared deviations of every preprocessed channel."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
        for b in batches:
            x = preprocess(list_matrix(b.column(column)), params)
            g = np.asarray(b.column(group).to_numpy(zero_copy_only=False))
            for key in np.unique(g):
                part = x[g == key]
                n2, m2_mean = part.shape[0], part.mean(axis=0)
                m2 = ((part - m2_mean) ** 2).sum(axis=0)
                if int(key) in acc:
                    n1, mean1, s1 = acc[int(key)]
                    n = n1 + n2
                    delta = m2_mean - mean1
                    acc[int(key)] = (n, mean1 + delta * (n2 / n), s1 + m2 + delta * delta * (n1 * n2 / n))
                else:
                    acc[int(key)] = (n2, m2_mean, m2)
        for key, (n, mean, m2) in acc.items():
            yield pa.RecordBatch.from_pylist(
                [{"grp": key, "n": n, "mean": mean.tolist(), "m2": m2.tolist()}],
                schema=pa.schema(
                    [("grp", pa.int32()), ("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("m2", pa.list_(pa.float64()))]
                ),
            )

    partial = map_spectra(df.select(group, column), kernel, _MOMENT_SCHEMA)
    return merge_in_levels(partial, ["grp"], _merge_moments)


@dataclass
class Moments:
    n: int
    mean: np.ndarray
    std: np.ndarray


def collect_moments(stats: DataFrame) -> dict[int, Moments]:
    """Bring merged per-group channel moments to the driver (one vector per group)."""
    out: dict[int, Moments] = {}
    for r in stats.collect():
        n = int(r["n"])
        m2 = np.asarray(r["m2"], dtype=np.float64)
        out[int(r["grp"])] = Moments(n, np.asarray(r["mean"], dtype=np.float64), np.sqrt(np.clip(m2 / max(n, 1), 0.0, None)))
    return out
