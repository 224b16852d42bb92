"""Near-duplicate documents by SimHash, found with an index over fingerprint bytes.

A 64-bit fingerprint has eight positional bytes. Two fingerprints that differ in at most ``d`` bits
agree in at least ``8 - d`` of them, so the inverted index files each fingerprint under every
choice of ``8 - d`` positions with their bytes. Fingerprints that meet in a posting list have
reached that minimum count of shared bytes; their bit distance is then verified.

Only different fingerprints enter the index, so copies cost nothing there. A posting list leaves
``8 d`` bits free, which bounds its length, and yields links to the smallest member of each linked
set rather than all pairs.

Nulls and odd rows: a null text counts as empty, and all texts without words share fingerprint
zero. A null id never names a component unless no other id is in it. Repeated rows are documents of
their own. An empty table gives an empty result. Other columns of the input are never read.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.components import connected_components
from fermata.llm.tables import documents, written

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set where more than half of the 64-bit ``hashes`` set them."""
    if not len(hashes):
        return 0
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(set_bits.ravel() * 2 > len(hashes)).tobytes(), "big")


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the ASCII-lower-cased text over shingles of words, repeats included."""
    words = (text or "").encode().lower().split()
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    return majority_bits(hashes)


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def linked_sets(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to the smallest value that it reaches by steps of few differing bits.

    ``values`` are different fingerprints of one posting list. A short list compares all its
    members; a long one looks up the neighbours that each member could have in its free bits.
    """
    values = np.sort(values)
    free = np.bitwise_or.reduce(values ^ values[0])
    bits = [np.int64(1) << np.int64(i) for i in range(64) if int(free) >> i & 1]
    flips = [np.bitwise_or.reduce(np.array(c)) for d in range(1, max_distance + 1) for c in combinations(bits, d)]
    if len(values) <= len(flips):
        differing = (values[:, None] ^ values[None, :]).view(np.uint64)  # bits of a signed number count without its sign
        near = np.bitwise_count(differing) <= max_distance
        left, right = np.nonzero(np.triu(near, 1))
    else:
        found = []
        for flip in flips:
            at = np.minimum(np.searchsorted(values, values ^ flip), len(values) - 1)
            here = np.nonzero((values[at] == values ^ flip) & (at > np.arange(len(values))))[0]
            found.append((here, at[here]))
        left, right = (np.concatenate(x) for x in zip(*found))
    root = np.arange(len(values))
    while True:
        least = np.minimum(root[left], root[right])
        moved = root.copy()
        np.minimum.at(moved, left, least)
        np.minimum.at(moved, right, least)
        np.minimum.at(moved, root, moved)
        moved = moved[moved]
        if (moved == root).all():
            break
        root = moved
    apart = root != np.arange(len(values))
    return values[apart], values[root[apart]]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all different ``fingerprint`` values within ``max_distance``."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3: the index needs five shared bytes or more")
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_distance)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    postings = (
        fingerprints.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("positions", "mask"))
        .groupBy("positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def links(batches):
        for batch in batches:
            found = [linked_sets(np.asarray(m, np.int64), max_distance) for m in batch["members"]]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    return postings.mapInPandas(links, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Each document's fingerprint and component of near-duplicates.

    ``docs`` must be read from files. Returns ``doc_id, fingerprint, component_id, kept, file,
    row``: the component is named after its smallest id, whose row is the one to keep; ``file`` and
    ``row`` locate the document.
    """
    marked = written(
        docs.select(
            F.col(id_col).alias("doc_id"),
            fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row"))
    different = marked.groupBy("fingerprint").agg(first.alias("first"))
    roots = connected_components(fingerprint_links(different.select("fingerprint"), max_distance))
    grouped = different.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    leads = grouped.groupBy("root").agg(F.min("first").alias("lead"))
    component = written(grouped.join(leads, "root").select("fingerprint", "lead"), "components")
    kept = (F.col("file") == F.col("lead.file")) & (F.col("row") == F.col("lead.row"))
    return marked.join(component, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("lead.doc_id").alias("component_id"),
        kept.alias("kept"),
        "file",
        "row",
    )


def run_simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the near-duplicate component of each."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", "fingerprint", "component_id")
