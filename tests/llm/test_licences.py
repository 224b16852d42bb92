"""Licence notices against a word-by-word search, and licence expressions."""

from __future__ import annotations

import random
import re

import pytest

from fermata.llm.licences import COMMON_NOTICES, evaluate, licence_report, scan_licences


@pytest.mark.parametrize("text, labels, free", [
    ("MIT", ["mit"], 0.9),
    ("GPL-2.0-only OR MIT", ["gpl-2.0-only", "mit"], 0.9),
    ("GPL-2.0-only AND MIT", ["gpl-2.0-only", "mit"], 0.3),
    ("MIT OR GPL-2.0-only AND AGPL-3.0", ["mit", "gpl-2.0-only", "agpl-3.0"], 0.9),
    ("(MIT OR GPL-2.0-only) AND AGPL-3.0 */", ["mit", "gpl-2.0-only", "agpl-3.0"], 0.2),
    ("GPL-2.0-only WITH Classpath-exception-2.0.", ["gpl-2.0-only", "classpath-exception-2.0"], 0.4),
    ("CC-BY-NC-4.0\nOR MIT", ["cc-by-nc-4.0"], 0.2),
])
def test_expressions(text, labels, free):
    _, found, value = evaluate(text)
    assert found == labels and value == pytest.approx(free)


@pytest.mark.parametrize("text", ["", "OR MIT", "MIT OR", "(MIT", "()", "\nMIT"])
def test_malformed_expressions(text):
    assert evaluate(text) is None


def test_common_notices_equal_a_search_word_by_word(docs):
    rng = random.Random(3)
    parts = [*"gnu general public license apache cc by mit CC-BY licensé".split(), "MIT\x00License", "GNU General Public License", "é1"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)]
    got = {r.doc_id: r for r in licence_report(scan_licences(docs(list(enumerate(texts))))).collect()}
    for i, text in enumerate(texts):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        found = [
            (start, label) for phrase, label in COMMON_NOTICES.items() for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in found]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(found))
        assert (got[i].first_word, got[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in found}))


def test_tags_and_odd_rows(docs):
    tagged = "# SPDX-License-Identifier: (Apache-2.0 OR GPL-3.0-only)\nUnder the Apache License.\n"
    rows = [(1, tagged), (1, tagged), (2, None), (3, ""), (4, "word " * 300_000 + "MIT license"), (5, "SPDX-License-Identifier:")]
    got = sorted((tuple(r) for r in licence_report(scan_licences(docs(rows))).collect()), key=lambda r: r[0])
    both = (1, 15, 1, 13, 13, "apache", "apache,apache-2.0,gpl-3.0-only", 0.9)
    none = (0, None, None, "", "", 0.0)
    assert got == [both, both, (2, 0, *none), (3, 0, *none), (4, 300_002, 1, 300_000, 300_000, "mit", "mit", 0.9), (5, 3, *none)]
    assert scan_licences(docs([])).count() == 0
