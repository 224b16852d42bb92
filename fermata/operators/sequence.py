"""Ordered-sequence primitives that never put a whole sequence into one task.

A window ordered over all readings, or over one vessel or one batch, sends that whole group to a
single task; one vessel may hold a third of all rows. These operators cut the order key into
fixed-width blocks (``key div block_size``), run the window inside each block, and carry what
a block needs from earlier blocks through a small table with one row per block. The per-block
table is joined without a hint, so adaptive execution broadcasts it when its measured size is
small and shuffles otherwise.

The order key must be unique within a partition group (the reading id after copies collapse);
then no block holds more than ``block_size`` rows, whatever the skew of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20

_BLK = "_seq_block"


def _block(order: str, block_size: int) -> Column:
    return F.expr(f"`{order}` div {int(block_size)}")


def dense_row_number(
    df: DataFrame, order: str, out: str = "row_no", block_size: int = DEFAULT_BLOCK
) -> DataFrame:
    """1-based, gap-free position of each row in ascending ``order``.

    Counts per block, a running total over the (small) block table, then ``row_number`` within
    each block plus the block's offset. Independent of partitioning and file layout.
    """
    d = df.withColumn(_BLK, _block(order, block_size))
    offsets = (
        d.groupBy(_BLK)
        .agg(F.count(F.lit(1)).alias("_seq_n"))
        .select(
            _BLK,
            F.coalesce(
                F.sum("_seq_n").over(
                    Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_seq_off"),
        )
    )
    w = Window.partitionBy(_BLK).orderBy(order)
    return (
        d.join(offsets, _BLK)
        .withColumn(out, (F.row_number().over(w) + F.col("_seq_off")).cast("long"))
        .drop(_BLK, "_seq_off")
    )


def carry_last_marker(
    df: DataFrame,
    partition_by: Sequence[str],
    order: str,
    marker: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """For each row, the last non-null ``marker`` at or before it within its partition group.

    A segmented scan: ``last(marker, ignorenulls)`` inside each block, plus the last marker of
    all earlier blocks of the same group, taken from a table with one row per block.
    """
    parts = list(partition_by)
    d = df.withColumn(_BLK, _block(order, block_size))
    w = (
        Window.partitionBy(*parts, _BLK)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = d.withColumn("_seq_in", F.last(marker, ignorenulls=True).over(w))
    tails = d.groupBy(*parts, _BLK).agg(
        F.max_by(F.col(marker), F.when(F.col(marker).isNotNull(), F.col(order))).alias("_seq_tail")
    )
    wb = (
        Window.partitionBy(*parts)
        .orderBy(_BLK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = tails.select(
        *parts, _BLK, F.last("_seq_tail", ignorenulls=True).over(wb).alias("_seq_carry")
    )
    joined = scanned.join(carry, [*parts, _BLK]) if parts else scanned.join(carry, _BLK)
    return joined.withColumn(out, F.coalesce("_seq_in", "_seq_carry")).drop(
        _BLK, "_seq_in", "_seq_carry"
    )


def previous_in_sequence(
    df: DataFrame,
    partition_by: Sequence[str],
    order: str,
    values: Sequence[str],
    prefix: str = "prev_",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Attach the previous row's ``order`` and ``values`` within each partition group.

    Adds ``{prefix}{order}`` and ``{prefix}{v}`` for each value; all null for a group's first row.
    """
    parts = list(partition_by)
    d = df.withColumn(_BLK, _block(order, block_size))
    rec = F.struct(F.col(order).alias("o"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    w = Window.partitionBy(*parts, _BLK).orderBy(order)
    lagged = d.withColumn("_seq_prev", F.lag(rec).over(w))
    tails = d.groupBy(*parts, _BLK).agg(F.max_by(rec, F.col(order)).alias("_seq_tail"))
    wb = Window.partitionBy(*parts).orderBy(_BLK)
    carry = tails.select(*parts, _BLK, F.lag("_seq_tail").over(wb).alias("_seq_carry"))
    joined = lagged.join(carry, [*parts, _BLK]) if parts else lagged.join(carry, _BLK)
    prev = F.coalesce("_seq_prev", "_seq_carry")
    out = joined.withColumn("_seq_p", prev)
    cols = {f"{prefix}{order}": F.col("_seq_p.o")}
    for i, v in enumerate(values):
        cols[f"{prefix}{v}"] = F.col(f"_seq_p.v{i}")
    return out.withColumns(cols).drop(_BLK, "_seq_prev", "_seq_carry", "_seq_p")
