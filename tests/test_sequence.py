"""Blocked sequence operators give the same answer whatever the block size or partitioning."""

from __future__ import annotations

import random

import pytest

from fermata.operators.sequence import carry_last_marker, dense_row_number, previous_in_sequence


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(11)
    ids = rng.sample(range(1, 5000), 400)
    data = [(i, "AB"[rng.randrange(2)], i if rng.random() < 0.1 else None) for i in ids]
    return spark.createDataFrame(data, "id long, g string, m long")


def brute(data):
    by_g = {}
    for i, g, m in sorted(data):
        by_g.setdefault(g, []).append((i, m))
    last, prev = {}, {}
    for g, seq in by_g.items():
        cur, before = None, None
        for i, m in seq:
            cur = m if m is not None else cur
            last[i] = cur
            prev[i] = before
            before = i
    rank = {i: k + 1 for k, i in enumerate(sorted(i for i, _, _ in data))}
    return last, prev, rank


@pytest.mark.parametrize("block,parts", [(1 << 20, 1), (7, 3), (64, 5), (1000, 2)])
def test_invariant_to_blocks_and_partitions(rows, block, parts):
    data = [tuple(r) for r in rows.collect()]
    last, prev, rank = brute(data)
    df = rows.repartition(parts)
    got_last = {r.id: r.out for r in carry_last_marker(df, ["g"], "id", "m", "out", block).collect()}
    got_prev = {r.id: r.prev_id for r in previous_in_sequence(df, ["g"], "id", [], block_size=block).collect()}
    got_rank = {r.id: r.row_no for r in dense_row_number(df, "id", "row_no", block).collect()}
    assert got_last == last
    assert got_prev == prev
    assert got_rank == rank
