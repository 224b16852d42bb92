"""Periodic runs against a search over every period, and odd rows."""

from __future__ import annotations

import hashlib
import random

from fermata.llm.periodic_runs import collapse_runs, collapse_text, run_report


def every_run(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """All runs, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[d:] == run[:-d] for d in range(1, period))
            if end > start and len(run) >= max(shortest, 2 * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(7)
    for _ in range(1500):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randint(2, 6)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        shortest = rng.choice([2, 5, 12])
        runs, text = collapse_text(" ".join(words), shortest)
        assert runs == every_run(words, shortest)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert text == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_one_word_many_times_in_a_very_long_text():
    assert collapse_text("so " * 100_000) == ([(0, 100_000, 1)], "so")


def test_report_and_odd_rows(docs):
    line = "one two three four five six"
    # Made-up texts: a no-break space does not separate words, a tab does.
    rows = [(1, f"x {line}\t{line} {line} y"), (1, f"x {line}\t{line} {line} y"), (2, None), (3, ""), (4, "a b " * 12)]
    got = sorted(run_report(collapse_runs(docs(rows))).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    repeated = (1, 1, 1, 18, 6, 3000, digest("1,18,6\n"), digest(f"x {line} y"))
    nothing = (0, None, None, None, None, digest(""), digest(""))
    assert got == [repeated, repeated, (2, *nothing), (3, *nothing), (4, 1, 0, 12, 1, 12000, digest("0,12,1\n"), digest("a b"))]
    assert run_report(collapse_runs(docs([]))).count() == 0
