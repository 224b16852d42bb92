import hashlib
import random
from collections import Counter

import pytest

from fermata.llm.repeated_passages import remove_repeated_passages


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def made_up_texts(seed, length):
    """Random texts that share passages of about ``length`` bytes, with edits and monotonous stretches."""
    rng = random.Random(seed)

    def fresh(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [fresh(rng.randint(length - 3, 3 * length)) for _ in range(12)]
    texts = [None, "", "x", "ab" * 3 * length, "ab" * 3 * length + "b", "z" * (length + 1), "z" * length]
    for _ in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.5 else fresh(rng.randint(0, 2 * length)) for _ in range(5)]
        text = "".join(parts)
        if rng.random() < 0.5:
            at = rng.randrange(len(text) + 1)
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return texts + texts[20:30]


@pytest.mark.parametrize(("seed", "length"), [(1, 50), (2, 80), (3, 400)])
def test_matches_brute_force(docs, seed, length):
    texts = made_up_texts(seed, length)
    result = remove_repeated_passages(docs(list(enumerate(texts))), length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in result}
    assert got == dict(enumerate(expected(texts, length)))


def test_empty_table(docs):
    assert remove_repeated_passages(docs([])).count() == 0
