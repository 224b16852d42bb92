"""Find benchmark items inside training documents, copied or slightly changed.

Each item is compared with the windows of a document that are as long as the item, or with the whole
document if that is shorter. They match from a ``SIMILARITY`` of their counted five-word shingles
(shared occurrences over all occurrences).

Two filters spare most comparisons, and neither loses a match. A match misses so few of an item's
shingles that it holds one of the item's rarest few, so only windows around those are looked at. Their
shingles get a SimHash fingerprint. As a match differs in few shingles, it can turn only those bits of
the item's fingerprint that were decided by few votes; all others must agree.

Documents are read whole, one narrow pass per block of the benchmark; a block holds about
``BLOCK_BYTES`` of items, so what tasks hold in memory does not grow with the benchmark.

Words are lower-case runs between white space and ASCII punctuation. An item of fewer than five
words counts as one shingle. Nulls and odd rows: null or wordless texts and items match nothing.
Repeated documents and items each give rows of their own. Empty tables give an empty result. Other
columns are never read.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.tables import documents

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_BYTES = 4_000_000

_TO_SPACE = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
_BITS = np.arange(64, dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_TO_SPACE).split()


def shingles_of(words: list[bytes], width: int) -> list[bytes]:
    return list(map(b" ".join, zip(*(words[i:] for i in range(width)))))


def similarity(a: list[bytes], b: list[bytes]) -> float:
    """Shared shingle occurrences over all of them."""
    left, right = Counter(a), Counter(b)
    return (left & right).total() / max((left | right).total(), 1)


def window_votes(shingles: list[bytes], size: int) -> np.ndarray:
    """SimHash votes, a row of 64 sums, for each window of ``size`` shingles."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles))
    signs = ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0)])
    return sums[size:] - sums[:-size]


def fingerprints(votes: np.ndarray) -> np.ndarray:
    return ((votes > 0).astype(np.uint64) << _BITS).sum(axis=-1, dtype=np.uint64)


class BenchmarkIndex:
    """Shingles and fingerprints of some benchmark items."""

    def __init__(self, items: list[tuple]):
        self.items = []
        self.rare: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        split = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        widths = [min(SHINGLE_WORDS, len(words)) for _, words in split]
        shingled = [shingles_of(words, width) for (_, words), width in zip(split, widths)]
        uses = Counter(chain.from_iterable(map(set, shingled)))
        for (item_id, _), width, shingles in zip(split, widths, shingled):
            size = len(shingles)
            missed = size - int(SIMILARITY * size)  # at most, by a match
            for shingle in set(sorted(shingles, key=uses.__getitem__)[: missed + 1]):
                self.rare[width][shingle].append(len(self.items))
            # A match and the item have at most 2 * size shingles, and this many not in common.
            changes = int(2 * size * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6)
            votes = window_votes(shingles, size)[0]
            self.items.append((item_id, width, shingles, fingerprints(votes), fingerprints(np.abs(votes) - changes)))

    def matches(self, text: str | None) -> Iterator[tuple]:
        """``item_id, similarity, first_word, n_words`` of the window most like each item found."""
        words = words_of(text)
        for width, rare in self.rare.items():
            own = shingles_of(words, width)
            for i, starts in sorted(self._windows(own, rare).items()):
                item_id, _, shingles, fingerprint, firm = self.items[i]
                size, best = min(len(shingles), len(own)), (0.0, 0)
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    found = fingerprints(window_votes(own[run[0] : run[-1] + size], size))
                    for start in run[(found ^ fingerprint) & firm == 0].tolist():
                        alike = similarity(own[start : start + size], shingles)
                        if alike > best[0]:
                            best = (alike, start)
                if best[0] >= SIMILARITY:
                    yield item_id, *best, size + width - 1

    def _windows(self, own: list[bytes], rare: dict[bytes, list[int]]) -> dict[int, np.ndarray]:
        """Starts of the windows, by item, that hold one of the item's rarest shingles."""
        starts = defaultdict(set)
        for at, shingle in enumerate(own):
            if shingle in rare:
                for i in rare[shingle]:
                    size = min(len(self.items[i][2]), len(own))
                    starts[i].update(range(max(0, at - size + 1), min(at, len(own) - size) + 1))
        return {i: np.array(sorted(s)) for i, s in starts.items()}


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of about ``block_bytes``."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes)
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark item that a document holds.

    ``docs`` must be read from files. Returns ``doc_id, item_id, similarity, first_word, n_words,
    file, row``; ``file`` and ``row`` locate the document.
    """
    spark = docs.sparkSession
    located = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    types = {**dict(docs.dtypes), **dict(benchmark.dtypes)}
    schema = (
        f"doc_id {types['doc_id']}, item_id {types['item_id']}, similarity double, first_word long, n_words long, "
        "file string, row long"
    )
    found = spark.createDataFrame([], schema)
    columns = found.columns
    for items in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches, shared=shared):
            index = BenchmarkIndex(shared.value)
            for batch in batches:
                rows = [
                    (doc_id, *match, file, row)
                    for doc_id, text, file, row in batch.itertuples(index=False, name=None)
                    for match in index.matches(text)
                ]
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

        found = found.unionByName(located.mapInPandas(search, schema))
    return found


def run_benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item, its place and how alike they are."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contaminated_documents(documents(spark, data_dir), benchmark).drop("file", "row")
