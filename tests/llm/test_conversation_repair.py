"""Conversation repair against every possible sequence of edits, and odd rows."""

from __future__ import annotations

import hashlib
import random
import re

from fermata.llm import conversation_repair
from fermata.llm.conversation_repair import cheapest_edits, judged_turns, repair_report, repaired_turns


def tried_edits(marks: str) -> tuple[int, str]:
    """The cheapest edits, of which the alphabetically first, among all that insert at most two turns in a row."""
    inserts = ["", "u", "a", "ua", "au", "uu", "aa"]
    partial = {"": (0, "")}
    for mark in [*marks, None]:
        grown = {}
        for roles, (cost, edits) in partial.items():
            for new in inserts:
                step = [("", "", 0)] if mark is None else [("D", "", 4)]
                if mark not in (None, "x"):
                    late = 3 * mark.isupper()
                    step += [("K", mark.lower(), late), ("R", "u", 3 + late), ("R", "a", 3 + late)]
                for edit, role, price in step:
                    said = roles + new + role
                    if not re.fullmatch("s?(ua)*u?", said):
                        continue
                    # Only how a conversation ends matters for what may follow.
                    key = said if len(said) < 2 else "ua"[: 2 - len(said.removeprefix("s")) % 2]
                    option = (cost + 3 * len(new) + price, edits + "I" * len(new) + edit)
                    grown[key] = min(grown.get(key, option), option)
        partial = grown
    return min(found for roles, found in partial.items() if roles in ("", "ua"))


def test_edits_equal_those_of_trying_all(monkeypatch):
    rng = random.Random(5)
    for part in (40, 3, 1):
        monkeypatch.setattr(conversation_repair, "PART", part)
        cheapest_edits.cache_clear()
        for _ in range(400):
            marks = "".join(rng.choices("suauaSUAxoO", k=rng.randint(0, 8)))
            assert cheapest_edits(marks) == tried_edits(marks), marks
    cheapest_edits.cache_clear()


def test_report(table):
    # Made-up chat turns. Conversation 1 is sound, 2 lacks an answer and repeats a turn, 3 has lost all its turns.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 4, "user", "Why?"), (2, 4, "user", "Why?"), (2, 7, "assistant", "Because"), (2, 8, "user", "\t"),
        (None, None, None, None), (None, 2, "user", "So?"),
    ]
    schema = "conv_id long, turn long, role string, text string"
    listed = table([(1,), (2,), (2,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(table(turns, schema), listed).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi!\nassistant:Hello. \n")),
        2: (2, 1, 1, 1, 1, 11, "KDKD", digest("user:Why?\nassistant:Because")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 1, 0, 0, 1, 7, "DKI", digest("user:So?\nassistant:")),
    }
    assert repair_report(table([], schema), table([], "conv_id long")).count() == 0


def test_a_long_conversation_keeps_its_texts(table):
    turns = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i != 1001]
    left = repaired_turns(judged_turns(table(turns, "conv_id long, turn long, role string, text string")))
    said = [(r.role, r.text) for r in left.orderBy("step").collect() if r.role]
    assert len(said) == 3000 and said[1001] == ("assistant", "") and said[2999] == ("assistant", "Turn 2999.")
