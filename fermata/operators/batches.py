"""Production batches: finding starts, numbering them, and labelling every reading.

A batch starts at a reading whose ``time_h`` equals the start value (0.2 h) exactly, and runs,
within its vessel and in id order, until the vessel's next start. Batch numbers are the 1-based
rank of the start id among all start ids, so they do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.operators.sequence import DEFAULT_BLOCK, carry_last_marker, dense_row_number

START_TIME_H = 0.2


def is_batch_start(time_col: str = "time_h", start_value: float = START_TIME_H) -> Column:
    """Start predicate: exact float equality; a null time never starts a batch."""
    return F.coalesce(F.col(time_col) == F.lit(start_value), F.lit(False))


def number_batches(
    readings: DataFrame,
    is_start: Column | None = None,
    order: str = "id",
    keep: tuple[str, ...] = ("vessel", "sample_ts"),
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """The start readings, with ``start_id`` and a dense 1-based ``batch_number`` by id order.

    ``readings`` must hold one row per id. Only start rows are ranked, so the work is
    proportional to the number of batches.
    """
    start = is_batch_start() if is_start is None else is_start
    starts = readings.where(start).select(F.col(order).alias("start_id"), *keep)
    return dense_row_number(starts, "start_id", "batch_number", block_size)


def segment_batches(
    readings: DataFrame,
    is_start: Column | None = None,
    order: str = "id",
    by: str = "vessel",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Label each reading with ``batch_start_id`` and ``batch_number``; drop unbatched readings.

    ``readings`` must hold one row per id. The batch of a reading is the last start at or before
    it within its vessel (a blocked segmented scan, never one task per vessel); readings before
    their vessel's first start belong to no batch and are left out.
    """
    start = is_batch_start() if is_start is None else is_start
    marked = readings.withColumn("_start_id", F.when(start, F.col(order)))
    labelled = carry_last_marker(
        marked, [by], order, "_start_id", "batch_start_id", block_size
    ).drop("_start_id")
    numbers = number_batches(readings, start, order, keep=(), block_size=block_size)
    return labelled.join(
        numbers.withColumnRenamed("start_id", "batch_start_id"), "batch_start_id"
    )


def batch_bounds(readings: DataFrame, by: str = "vessel", order: str = "id") -> DataFrame:
    """Half-open id ranges ``[start_id, end_id)`` per batch.

    ``end_id`` is the next start of the same vessel, or 1 + the vessel's largest id for its last
    batch. The window runs over start rows only (one row per batch).
    """
    starts = number_batches(readings, keep=(by,))
    last_ids = readings.groupBy(by).agg((F.max(order) + 1).alias("_vessel_end"))
    w = Window.partitionBy(by).orderBy("start_id")
    return (
        starts.join(last_ids, by)
        .select(
            "batch_number",
            by,
            "start_id",
            F.coalesce(F.lead("start_id").over(w), F.col("_vessel_end")).alias("end_id"),
        )
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    lo: str,
    hi: str,
    bin_width: int,
    on: tuple[str, ...] = (),
) -> DataFrame:
    """Inner join of points with half-open intervals ``lo <= key < hi`` as an equi-join on bins.

    Each interval is exploded over the bins ``lo div w .. (hi - 1) div w``; points join on their
    own bin (plus any extra equality columns ``on``) and the range predicate is applied last.
    A plain inequality join would plan as a nested loop.
    """
    w = int(bin_width)
    iv = intervals.withColumn(
        "_bin", F.explode(F.sequence(F.expr(f"`{lo}` div {w}"), F.expr(f"(`{hi}` - 1) div {w}")))
    )
    pts = points.withColumn("_bin", F.expr(f"`{key}` div {w}"))
    cond = (pts["_bin"] == iv["_bin"]) & (pts[key] >= iv[lo]) & (pts[key] < iv[hi])
    for c in on:
        cond = cond & (pts[c] == iv[c])
    joined = pts.join(iv, cond)
    return joined.drop(pts["_bin"]).drop(iv["_bin"]).drop(*[iv[c] for c in on])


def choose_batch(batches: DataFrame, wanted: int) -> Column:
    """Scalar: ``wanted`` if some batch has that number, else the highest batch number."""
    picked = batches.agg(
        F.coalesce(
            F.max(F.when(F.col("batch_number") == F.lit(wanted), F.col("batch_number"))),
            F.max("batch_number"),
        ).alias("b")
    )
    return picked.scalar()


def batch_first_id(starts: DataFrame, wanted: int = 31) -> DataFrame:
    """One row: the chosen batch and its first reading id (its start id).

    ``starts`` is the output of :func:`number_batches`. The batch is ``wanted`` if present, else
    the highest batch number.
    """
    return starts.where(F.col("batch_number") == choose_batch(starts, wanted)).select(
        "batch_number", F.col("start_id").alias("first_id")
    )


def unix_micros_literal(ts: dt.datetime) -> int:
    """Microseconds since the epoch of an aware or UTC-naive datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def assign_timestamps(
    batched: DataFrame,
    starts: DataFrame,
    anchor_ts: dt.datetime,
    anchor_batch: int = 31,
    step_ms: int = 60,
    out: str = "replay_ts",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """A regular replay clock: ``anchor_ts + (p - p0) * step`` for each batched reading.

    ``p`` is the reading's 1-based position among all batched readings in id order and ``p0``
    that of the anchor batch's first reading. Exact to the microsecond: the arithmetic is on
    integer microseconds, and ``p0`` is a scalar subquery, not a join.
    """
    positioned = dense_row_number(batched, "id", "_pos", block_size)
    anchor_id = batch_first_id(starts, anchor_batch).select("first_id").scalar()
    p0 = positioned.where(F.col("id") == anchor_id).select("_pos").scalar()
    micros = F.lit(unix_micros_literal(anchor_ts)) + (F.col("_pos") - p0) * F.lit(step_ms * 1000)
    return positioned.withColumn(out, F.timestamp_micros(micros)).drop("_pos")
