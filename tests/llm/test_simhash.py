import random

import numpy as np
import xxhash

from fermata.llm.components import connected_components
from fermata.llm.simhash import fingerprint_links, linked_sets, near_duplicates, text_fingerprint


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components_by_pairs(values, max_distance=2):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def neighbours(seed, starts, steps):
    """Made-up fingerprints: chains of values that each flip up to three bits of an earlier one."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) - 2**63 for _ in range(starts)]
    for _ in range(steps):
        value = rng.choice(values) + 2**63
        for _ in range(rng.randint(1, 3)):
            value ^= 1 << rng.randrange(64)
        values.append(value - 2**63)
    return sorted(set(values))


def test_fingerprints():
    for text in (None, "", " \n", "One", "one two", "One  Two\tthree", "É é a b c a b c a b c", "x y z " * 5000):
        assert text_fingerprint(text) == slow_fingerprint(text)


def test_components_match_all_pairs(spark):
    values = neighbours(1, 40, 400)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == components_by_pairs(values)


def test_long_posting_list():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 2**16, 3000)) ^ np.int64(-(2**63))
    some = values[:400]
    for part in (values[:100], some):
        high, low = linked_sets(part, 2)
        got = {int(v): int(v) for v in part} | dict(zip(high.tolist(), low.tolist()))
        assert got == components_by_pairs(part.tolist())


def test_near_duplicates(docs):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(5, long), (3, long + " end"), (9, long.upper()), (1, "quite another text than that"), (2, None), (4, ""), (4, " "), (None, "x")]
    result = near_duplicates(docs(rows)).collect()
    assert len(result) == len(rows)
    component = {(r.doc_id, r.fingerprint): r.component_id for r in result}
    assert {c for (i, _), c in component.items() if i in (3, 5, 9)} == {3}
    assert {c for (i, _), c in component.items() if i in (2, 4)} == {2}
    assert sum(r.kept for r in result) == 4
    assert near_duplicates(docs([])).count() == 0
