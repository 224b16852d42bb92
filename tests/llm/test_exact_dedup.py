import hashlib
import re

from pyspark.sql import functions as F

from fermata.llm.exact_dedup import exact_duplicates, sha256_hex

ROWS = [
    (1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, "a  b "), (5, "A b"), (6, None), (7, ""), (8, " \x0b\f\r"),
    (9, "a b"), (10, "long " * 30_000), (11, "long " * 30_000), (11, "long " * 30_000), (None, "ab"), (None, "z"),
]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        _, no_id, keep = min(groups[plain])
        out.append((doc_id, None if no_id else keep, len(groups[plain]), hashlib.sha256(plain.encode()).hexdigest()))
    return out


def rows_of(result):
    return [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in result.collect()]


def test_groups_and_choice(docs):
    result = exact_duplicates(docs(ROWS))
    assert sorted(rows_of(result), key=repr) == sorted(expected(ROWS), key=repr)
    kept = result.where("kept").groupBy("text_sha256").count().collect()
    assert {r["count"] for r in kept} == {1} and len(kept) == len({r[3] for r in expected(ROWS)})


def test_state_carries_over_between_micro_batches(docs):
    result = exact_duplicates(docs(ROWS), files_per_trigger=1)
    assert sorted(rows_of(result), key=repr) == sorted(expected(ROWS), key=repr)


def test_colliding_digests_do_not_merge_texts(docs):
    result = exact_duplicates(docs(ROWS), digest=lambda text: F.substring(sha256_hex(text), 1, 1))
    got = sorted(((a, b, c) for a, b, c, _ in rows_of(result)), key=repr)
    assert got == sorted(((a, b, c) for a, b, c, _ in expected(ROWS)), key=repr)


def test_empty_table(docs):
    assert exact_duplicates(docs([])).count() == 0
