"""Remove every byte that lies in a string of ``length`` bytes occurring more than once.

The texts are parsed prefix-free: a rolling hash marks trigger positions by content alone, so equal
strings are cut alike wherever they stand. Each window of ``length`` bytes belongs to the first
trigger in it, and the windows of a trigger that start close together form a set. Grouping the sets by
the bytes that all their windows hold brings the occurrences of a window together. Three cases remain:

1. Sets with the same bytes throughout: all their windows repeat.
2. Sets that only share the middle, at the ends of repeated passages: their windows, once for each
   different set, are compared themselves.
3. Sets that stand alone, nearly all in ordinary text: no window repeats.

Windows without a trigger, as in monotonous text, are compared directly. Only hashes and positions
are shuffled and compared (128 bits for every window), and a group never has more members than the
corpus has occurrences of one string.

Texts count as UTF-8 bytes and matches never cross documents. Nulls and odd rows: a null text is
empty, has no spans and the digest of no bytes. Repeated rows are occurrences like any others. An
empty table gives an empty result. Other columns are never read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fermata.llm.tables import documents, written

LENGTH = 400

_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class RollingHash:
    """64-bit hashes of any substrings of one text, each in constant time."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        size = len(data)
        if size >= len(self.powers):
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(2 * size + 1, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.cumprod(steps))
        values = _BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.powers[:size]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])

    def of(self, start: np.ndarray, size) -> np.ndarray:
        mixed = (self.sums[start + size] - self.sums[start]) * self.inverses[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        return mixed ^ (mixed >> np.uint64(29))


def parse(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``anchor, around, first, last, alone, known`` for sets of windows that start close together.

    ``first`` to ``last`` are starts of windows with the same first trigger, at most ``length // 6`` apart.
    ``anchor`` hashes bytes that all windows of the set hold, ``around`` all bytes of the set. ``alone``
    marks single windows without a trigger, and ``known`` sets that already repeat within the text.
    """
    size, step, width = len(data), length // 6, max(length // 25, 2)
    if size < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool, bool))
    hashes = RollingHash(data)
    triggers = np.nonzero(hashes.of(np.arange(size - width + 1), width) < np.uint64(2**64 // step))[0]
    gaps = np.diff(triggers, prepend=-1)
    reach = length - width
    sets = -(-np.minimum(gaps, reach + 1) // step)
    steps = np.arange(sets.sum()) - np.repeat(np.cumsum(sets) - sets, sets)
    owner = np.repeat(triggers, sets)
    anchors = owner - steps * step
    first = np.maximum(np.maximum(anchors - step, np.repeat(triggers - gaps, sets)) + 1, owner - reach)
    last = np.minimum(anchors, size - length)
    used = first <= last
    steps, owner, anchors, first, last = (x[used] for x in (steps, owner, anchors, first, last))
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    alone = np.nonzero(np.cumsum(change)[: size - length + 1] == 0)[0]
    half, span = length // 2, last + length - first
    shape = ((steps * length + owner - first) * 1_000_003 + span).astype(np.uint64) * _MIX
    return _merge_known(
        np.concatenate([hashes.of(anchors, length - step) + steps.astype(np.uint64), ~hashes.of(alone, half)]),
        np.concatenate([hashes.of(first, span) + shape, hashes.of(alone + half, length - half)]),
        np.concatenate([first, alone]),
        np.concatenate([last, alone]),
        np.repeat([False, True], [len(first), len(alone)]),
    )


def _merge_known(anchor, around, first, last, alone) -> tuple[np.ndarray, ...]:
    """Keep one of the sets that are equal within a text; the others become few long ranges."""
    _, one, group, count = np.unique(anchor ^ around * _MIX, return_index=True, return_inverse=True, return_counts=True)
    known = count > 1
    rest = np.ones(len(anchor), bool)
    rest[one] = False
    order = np.argsort(first[rest], kind="stable")
    starts, ends = first[rest][order], last[rest][order]
    new = np.concatenate([[True], starts[1:] > np.maximum.accumulate(ends)[:-1] + 1])[: len(starts)]
    begin = np.nonzero(new)[0]
    ends = np.maximum.reduceat(ends, begin) if len(begin) else ends
    more = len(begin)
    return (
        np.concatenate([anchor[one], anchor[rest][order][begin] * _MIX + np.arange(more, dtype=np.uint64)]),
        np.concatenate([around[one], np.zeros(more, np.uint64)]),
        np.concatenate([first[one], starts[begin]]),
        np.concatenate([last[one], ends]),
        np.concatenate([alone[one], np.ones(more, bool)]),
        np.concatenate([known, np.ones(more, bool)]),
    )


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, data, key``: texts compressed for the joins to come, and a stable key for each row."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor(level=1)
        return texts.map(lambda text: compressor.compress((text or "").encode()))

    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return docs.select("doc_id", pack("text").alias("data"), place.alias("key"))


def _unpacked(data: bytes) -> bytes:
    return zstandard.decompress(data) if data else b""


def _trigger_rows(docs: DataFrame, length: int) -> DataFrame:
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))

    def rows(batches):
        for batch in batches:
            for part in range(0, len(batch), 500):
                some = batch.iloc[part : part + 500]
                parsed = [parse((text or "").encode(), length) for text in some["text"]]
                anchor, around, first, last, alone, known = (np.concatenate(x) for x in zip(*parsed))
                yield pd.DataFrame({
                    "anchor": anchor.view(np.int64), "around": around.view(np.int64),
                    "key": np.repeat(some["key"].to_numpy(), [len(p[0]) for p in parsed]),
                    "first": first.astype(np.int32), "last": last.astype(np.int32), "alone": alone, "known": known,
                })

    schema = "anchor long, around long, key long, first int, last int, alone boolean, known boolean"
    return docs.select("text", place.alias("key")).mapInPandas(rows, schema)


def _window_rows(packed: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Hashes of the single windows that ``edges`` (``key, first, last``) asks for."""
    half = length // 2

    def rows(batches):
        for batch in batches:
            for data, key, ranges in zip(batch["data"], batch["key"], batch["ranges"]):
                hashes = RollingHash(_unpacked(data))
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges])
                yield pd.DataFrame({
                    "head": hashes.of(starts, half).view(np.int64),
                    "tail": hashes.of(starts + half, length - half).view(np.int64),
                    "key": key, "first": starts.astype(np.int32),
                })

    # A document has fewer ranges than bytes.
    wanted = edges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return packed.join(wanted, "key").select("data", "key", "ranges").mapInPandas(
        rows, "head long, tail long, key long, first int"
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, first, last``: starts of repeated windows, as ranges that may overlap."""
    same_anchor, same_around = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    grouped = written(
        _trigger_rows(docs, length)
        .repartition("anchor")
        .withColumn("nth", F.row_number().over(same_around.orderBy("key", "first")))
        .withColumn("alike", F.count(F.lit(1)).over(same_around))
        .withColumn("least", F.min("around").over(same_anchor))
        .withColumn("most", F.max("around").over(same_anchor))
        .select(
            "key", "first", "last",
            F.expr("known or alike > 1").alias("repeats"),
            F.expr("least <> most and nth = 1 and not alone").alias("at_edge"),
        )
        .where("repeats or at_edge"),
        "repeated-triggers",
    )
    edges = grouped.where("at_edge").select("key", "first", "last")
    same_window = Window.partitionBy("head", "tail")
    windows = (
        _window_rows(_packed(docs), edges, length)
        .withColumn("alike", F.count(F.lit(1)).over(same_window))
        .where("alike > 1")
        .select("key", "first", F.col("first").alias("last"))
    )
    return grouped.where("repeats").select("key", "first", "last").union(windows)


def remove_spans(data: bytes, ranges, length: int) -> tuple[int, int, int, str]:
    """``n_bytes, n_removed, n_spans, kept_sha256`` after removing the windows that start in ``ranges``."""
    change = np.zeros(len(data) + 2, np.int64)
    for r in ranges if ranges is not None else ():
        change[r["first"]] += 1
        change[r["last"] + length] -= 1
    removed = np.cumsum(change)[: len(data)] > 0
    kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
    spans = np.count_nonzero(np.diff(np.concatenate([[False], removed]).astype(np.int8)) == 1)
    return len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every document.

    ``docs`` must be read from files.
    """
    spans = repeated_spans(docs, length).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(data: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = [remove_spans(_unpacked(d), r, length) for d, r in zip(data, ranges)]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _packed(docs).join(spans, "key", "left").select("doc_id", cut("data", "ranges").alias("cut")).select("doc_id", "cut.*")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once."""
    return remove_repeated_passages(documents(spark, data_dir))
