import random

from fermata.llm.decontamination import (
    BenchmarkIndex, benchmark_blocks, contaminated_documents, shingles_of, similarity, words_of,
)


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_finds_copies_and_leaves_clean_documents(docs, table):
    item, short = words(40, 1), ["Tiny", "item."]
    changed = item[:20] + ["other"] + item[21:]
    filler = words(3000, 2)
    rows = [
        (1, " ".join(filler[:500] + item + filler[500:])), (2, " ".join(item).upper() + "!"), (3, " ".join(filler)),
        (4, "so a tiny, ITEM here"), (5, None), (6, ""), (7, " ".join(item[:20] + filler[:30])), (None, " ".join(item)),
        (8, " ".join(words(60_000, 3) + item)), (9, " ".join(changed)), (1, " ".join(item)),
    ]
    benchmark = table([(70, " ".join(item)), (71, " ".join(short)), (72, None), (73, " ")], "item_id long, text string")
    found = sorted(((r.doc_id or 0, r.item_id, r.first_word) for r in contaminated_documents(docs(rows), benchmark).collect()))
    assert found == [(0, 70, 0), (1, 70, 0), (1, 70, 500), (2, 70, 0), (4, 71, 2), (8, 70, 60_000)]
    assert contaminated_documents(docs([]), benchmark).count() == 0
    assert contaminated_documents(docs(rows), benchmark.limit(0)).count() == 0


def edits(own, rng):
    """Copies with one word changed anywhere, or with up to six words cut or changed at either end."""
    one = list(own)
    one[rng.choice([0, 1, -1, -2, rng.randrange(len(own))])] = "changed"
    yield one
    for n in range(1, 7):
        other = [f"changed{i}" for i in range(n)]
        yield from (own[n:], own[:-n], other + own[n:], own[:-n] + other)


def test_recall_against_all_windows():
    """Every edited copy that passes the similarity in some window is found, alone or amid other text."""
    rng = random.Random(4)
    items = [(i, " ".join(words(rng.randint(15, 60), i))) for i in range(40)]
    index, due = BenchmarkIndex(items), 0
    for i, text in items:
        own, want = text.split(), shingles_of(words_of(text), 5)
        for edited in edits(own, rng):
            for around in (0, 30):
                host = words(around, rng.random()) + edited + words(around, rng.random())
                length = min(len(own), len(host))
                alike = max(
                    similarity(shingles_of([w.encode() for w in host[s : s + length]], 5), want)
                    for s in range(len(host) - length + 1)
                )
                found = [match[1] for match in index.matches(" ".join(host)) if match[0] == i]
                assert found == [alike] * (alike >= 0.8)
                due += len(found)
    assert due > 500


def test_finds_copies_of_repetitive_items():
    """Repeated shingles count as often as they occur."""
    rng = random.Random(5)
    for _ in range(300):
        own = [rng.choice("ab") for _ in range(rng.randint(1, 30))]
        host = [rng.choice("ab") for _ in range(rng.randint(0, 9))] + own[rng.randint(0, 2) :]
        width, length = min(5, len(own)), min(len(own), len(host))
        want = shingles_of(words_of(" ".join(own)), width)
        alike = max(
            similarity(shingles_of([w.encode() for w in host[s : s + length]], width), want)
            for s in range(len(host) - length + 1)
        )
        found = [match[1] for match in BenchmarkIndex([(1, " ".join(own))]).matches(" ".join(host))]
        assert found == [alike] * (alike >= 0.8)


def test_blocks_cover_the_benchmark(table):
    benchmark = table([(i, "some words " + str(i)) for i in range(200)], "item_id long, text string")
    blocks = list(benchmark_blocks(benchmark, 300))
    assert len(blocks) > 5 and sorted(i for b in blocks for i, _ in b) == list(range(200))
