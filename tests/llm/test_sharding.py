import zlib

from pyspark.sql import functions as F

from fermata.llm.sharding import assign_shards


def test_shards_are_level_and_slots_gapless(docs):
    rows = [(i, f"text {i}") for i in range(1000)] + [(None, "a"), (None, "b"), (7, "text 7"), (2000, None), (2001, "é" * 50_000)]
    result = assign_shards(docs(rows), 16).collect()
    assert len(result) == len(rows)
    slots = {s: sorted(r.slot for r in result if r.shard == s) for s in range(16)}
    assert {len(s) for s in slots.values()} == {62, 63}
    assert all(s == list(range(len(s))) for s in slots.values())
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in result}
    assert sizes[2000] == (1, 0) and sizes[2001] == (100_001, zlib.crc32(("é" * 50_000).encode()))


def test_small_tables(docs):
    assert assign_shards(docs([]), 4).count() == 0
    assert sorted(r.shard for r in assign_shards(docs([(1, "a"), (2, "b")]), 4).collect()) == [0, 1]


def test_adding_a_shard_moves_few_rows(docs):
    frame = docs([(i, "x") for i in range(4000)])
    before, after = (assign_shards(frame, n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    moved = before.join(after, "doc_id").where("s8 <> s9").count()
    assert moved < 0.45 * 4000  # a plain remainder would move eight ninths
