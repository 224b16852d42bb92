"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words that are all equal to the word one period before, has its smallest period, is
at least two periods long, and cannot be made longer on either side. They are found from the text's sorted
suffixes. Taking the longest common prefixes in descending order, union-find unites the suffixes that
share one. Each class keeps its positions in order. When a union makes two positions neighbours whose
distance is at most the prefix they share, a run with that distance as its period starts there, or
reaches further to the left. No position of the class lies between them, so the period is the smallest.

Texts without any repeat of half a run's least length are passed over after one sort. One text is handled
by one task; memory grows with its length times the logarithm of its longest repeat.

Nulls and odd rows: a null or empty text has no words and no runs. Repeated rows are treated alike. An empty table
gives an empty result. Other columns are never read. Words are separated by spaces and the control
characters from tab to carriage return.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


def has_repeat(words: np.ndarray, size: int) -> bool:
    """False only if no ``size`` consecutive words occur twice."""
    if len(words) <= size:
        return False
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        hashes = hashes * _MIX + words[i : len(words) - size + 1 + i].astype(np.uint64)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of their suffixes, and the prefix length each shares with the next one."""
    size, width = len(words), 1
    ranks = [words.astype(np.int64)]
    while True:
        behind = np.zeros(size, np.int64)
        behind[: max(size - width, 0)] = ranks[-1][width:] + 1
        keys = ranks[-1] * (size + 1) + behind
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        if steps[-1] == size - 1:
            break
        rank = np.empty(size, np.int64)
        rank[order] = steps
        ranks.append(rank)
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        # Equal ranks mean equal prefixes of 2 ** level words, none of them cut short by the end.
        inside = np.maximum(left, right) < size
        same = np.zeros(size - 1, bool)
        same[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
        left += same * (1 << level)
        right += same * (1 << level)
    return order, left - order[:-1]


def new_neighbours(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Put the positions of ``small`` into ``large``, and yield neighbours that came from different lists."""
    for i, place in enumerate(small):
        at = bisect_left(large, place)
        if at and not (i and large[at - 1] == small[i - 1]):
            yield large[at - 1], place
        if at < len(large) and not (i + 1 < len(small) and small[i + 1] < large[at]):
            yield place, large[at]
        large.insert(at, place)


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of at least ``shortest`` words, by start and period.

    ``words`` are numbers below the text's length.
    """
    least = (shortest + 1) // 2
    if not has_repeat(words, least):
        return []
    order, shared = sorted_suffixes(words)
    edges = np.nonzero(shared >= least)[0]
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    owner = list(range(len(words)))
    places = [[place] for place in order.tolist()]
    text, runs = words.tolist(), []

    def find(node: int) -> int:
        while owner[node] != node:
            owner[node] = node = owner[owner[node]]
        return node

    for edge, prefix in zip(edges.tolist(), shared[edges].tolist()):
        large, small = find(edge), find(edge + 1)
        if len(places[large]) < len(places[small]):
            large, small = small, large
        owner[small] = large
        for left, right in new_neighbours(places[large], places[small]):
            period = right - left
            if period <= prefix and period + prefix >= shortest and (not left or text[left - 1] != text[right - 1]):
                runs.append((left, period + prefix, period))
        places[small] = None
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_text(text: str | None, shortest: int = SHORTEST_RUN) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without those that any run repeats after its first period."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words)), shortest)
    if runs:
        repeats = np.zeros(len(words) + 1, np.int64)
        start, length, period = np.array(runs).T
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, start + length, -1)
        words = compress(words, np.cumsum(repeats) == 0)
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """``doc_id, runs, text``: the periodic runs of every text, and the text with each run cut to one period."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                runs, texts = zip(*(collapse_text(text, shortest) for text in rows.column("text").to_pylist()))
                flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"),
                    "runs": pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                        pa.StructArray.from_arrays([pa.array(column) for column in flat.T], fields=list(run)),
                    ),
                    "text": pa.array(texts, pa.string()),
                })

    schema = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def run_report(collapsed: DataFrame) -> DataFrame:
    """One row per text: its number of runs, the longest one, and digests of all runs and of the text that is left.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = "array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))"
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')"
    return collapsed.withColumn("longest", F.expr(longest)).selectExpr(
        "doc_id",
        "cast(size(runs) AS long) AS n_runs",
        "-longest.start AS start",
        "longest.length AS length",
        "-longest.period AS period",
        "1000 * longest.length div -longest.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )
