"""Repairs conversations whose turns are blank, repeated, cut short or in the wrong order.

A sound conversation may begin with a system turn, then user and assistant take turns, and the assistant
has the last word; one without turns is sound too. Each turn is kept, deleted or given to the other speaker,
and empty turns can be put in. Edits have costs, and the cheapest ones win, of equally cheap ones those whose
initials come first in the alphabet.

The edits are found by iterative-deepening A*: a depth-first search tries edits in the order of their initials
and stays within a bound, which grows to the least cost that could not be ruled out. What a place in the
conversation is known to cost at least is remembered, so failed states are not searched again. The first
complete repair is therefore the answer. Long conversations are searched in parts: backwards for what
the rest costs from each state, then forwards for the edits.

Turns of a conversation are read in order by one task, which keeps one letter of each. Texts stay in the
table and are joined to their edits. Nulls and odd rows: a null role or text counts as one space; null turn
numbers come first; turns with equal numbers are ordered by role and text. A null id is a conversation like any
other. Empty texts are blank, and an empty table gives an empty result. Other columns are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fermata.llm.tables import written

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATED_COST = 3

SPACES = r"\x20\x09-\x0D"
PART = 40
BATCH_ROWS = 10_000

START, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
END = (0, inf, inf, 0)


def possible_edits(mark: str, state: int, insert: bool) -> list[tuple[str, int, int, int]]:
    """``edit, cost, turns used, next state`` for a turn's mark, in alphabetical order; "" stands for the end.

    Marks are the initial of the role, a capital if the text is cut short, or "x" if the turn must go.
    """
    extra = TRUNCATED_COST if mark.isupper() else 0
    found = [("D", DELETE_COST, 1, state)] if mark else []
    if insert:
        found.append(("I", INSERT_COST, 0, DUE[state][1]))
    if mark not in ("", "x"):
        if after := SPOKEN.get((state, mark.lower())):
            found.append(("K", extra, 1, after))
        found.append(("R", REROLE_COST + extra, 1, DUE[state][1]))
    return found


def search(marks: str, state: int, rest: tuple, last: bool) -> tuple[int, str]:
    """Cost and initials of the cheapest edits from ``state`` on, where leaving in state ``s`` costs ``rest[s]``."""
    ahead = [min(rest)]
    for mark in reversed(marks):
        ahead.append(ahead[-1] + (DELETE_COST if mark == "x" else min(DELETE_COST, TRUNCATED_COST) * mark.isupper()))
    ahead.reverse()
    known: dict[tuple[int, int], float] = {}

    def walk(at: int, state: int, bound: float) -> str | float:
        """The edits from here on if they cost at most ``bound``, else what they cost at least."""
        least = known.get((at, state), ahead[at])
        if least > bound:
            return least
        ended = at == len(marks)
        if ended and rest[state] <= bound:
            return ""
        least = rest[state] if ended else inf
        for edit, cost, used, after in possible_edits(marks[at : at + 1], state, last or not ended):
            found = walk(at + used, after, bound - cost)
            if isinstance(found, str):
                return edit + found
            least = min(least, cost + found)
        known[at, state] = least
        return least

    bound = ahead[0]
    while not isinstance(found := walk(0, state, bound), str):
        bound = found
    return bound, found


def follow(marks: str, edits: str, state: int = START):
    """``edit, turn, role, state`` for each edit: the turn it uses, the role it gives, and the state it leads to."""
    at = 0
    for edit in edits:
        role = DUE[state][0] if edit in "IR" else None
        turn = None if edit == "I" else at
        if edit in "IR":
            state = DUE[state][1]
        elif edit == "K":
            state = SPOKEN[state, marks[at].lower()]
        at += edit != "I"
        yield edit, turn, role, state


@lru_cache(100_000)
def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation, given by the marks of its turns."""
    parts = [marks[i : i + PART] for i in range(0, len(marks), PART)] or [""]
    rests = [END]
    for part in reversed(parts[1:]):
        rests.append(tuple(search(part, state, rests[-1], len(rests) == 1)[0] for state in range(4)))
    total, state, edits = None, START, []
    for part in parts:
        rest = rests.pop()
        cost, found = search(part, state, rest, not rests)
        total = cost if total is None else total
        edits.append(found)
        for *_, state in follow(part, found, state):
            pass
    return total, "".join(edits)


def judged_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, role, text, follows, fault`` of every turn.

    ``place`` counts the turns from 0, ``follows`` is the role before, and ``fault`` is the turn's first fault or null.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank")
        .when(repeat, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated")
    )
    placed = said.withColumns({"place": F.row_number().over(order) - 1, "follows": F.lag("role").over(order)})
    return placed.withColumn("fault", fault)


def by_conversation(rows: DataFrame, order: str, work: Callable, schema: str) -> DataFrame:
    """Call ``work`` with the id and the ordered rows of each conversation; it yields tuples of ``schema``.

    ``rows`` start with the id. They pass through one by one, so a conversation need not fit in memory.
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *T.StructType.fromDDL(schema).names]
    types = [to_arrow_type(f.dataType) for f in T.StructType.fromDDL(schema)]

    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        turns = (t for b in chain([first], batches) for t in zip(*(c.to_pylist() for c in b.columns)))
        found = ((key, *row) for key, group in groupby(turns, itemgetter(0)) for row in work(group))
        while part := list(islice(found, BATCH_ROWS)):
            columns = [pa.array(c, t) for c, t in zip(zip(*part), [first.schema.field(0).type, *types])]
            yield pa.RecordBatch.from_arrays(columns, names)

    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", order)
        .mapInArrow(run, f"conv_id {id_type}, {schema}")
    )


def conversation_edits(judged: DataFrame) -> DataFrame:
    """``conv_id, step, edit, place, new_role``: the cheapest edits of every conversation, in order."""
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    mark = F.when(F.col("fault").isNull(), speaker).when(F.col("fault") == "truncated", F.upper(speaker)).otherwise("x")

    def edits(turns):
        marks = "".join(mark for _, _, mark in turns)
        for step, (edit, place, role, _) in enumerate(follow(marks, cheapest_edits(marks)[1])):
            yield step, edit, place, role

    marks = judged.select("conv_id", "place", mark.alias("mark"))
    return by_conversation(marks, "place", edits, "step int, edit string, place int, new_role string")


def repaired_turns(judged: DataFrame) -> DataFrame:
    """``conv_id, step, edit, cost, role, text``: every edit and the turn it leaves; deleted turns have a null role."""
    turns = judged.select(F.col("conv_id").alias("_id"), F.col("place").alias("_place"), "role", "text", "fault")
    cost = (
        F.when(F.col("edit") == "D", DELETE_COST)
        .when(F.col("edit") == "I", INSERT_COST)
        .otherwise(F.when(F.col("edit") == "R", REROLE_COST).otherwise(0)
                   + F.when(F.col("fault") == "truncated", TRUNCATED_COST).otherwise(0))
    )
    stays = F.col("edit") != "D"
    return (
        conversation_edits(judged)
        .join(turns, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("place") == F.col("_place")), "left")
        .select(
            "conv_id", "step", "edit", cost.alias("cost"),
            F.when(stays, F.coalesce("new_role", "role")).alias("role"),
            F.when(stays, F.coalesce("text", F.lit(""))).alias("text"),
        )
    )


def repair_report(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and their cost, and a digest of what they leave.

    Conversations of ``listed`` without turns have no faults and need no edits. ``gaps`` counts turn numbers
    missing between the first and the last one; ``illegal`` counts neighbours whose roles may not follow each other.
    """

    def digest(edits):
        audit, total, sha, joint = [], 0, hashlib.sha256(), b""
        for _, _, edit, cost, role, text in edits:
            audit.append(edit)
            total += cost
            if role is not None:
                sha.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        yield total, "".join(audit), sha.hexdigest()

    judged = written(judged_turns(turns), "judged-turns")
    pair = F.concat(F.substring("follows", 1, 1), F.substring("role", 1, 1))
    faults = judged.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    edits = by_conversation(repaired_turns(judged), "step", digest, "cost long, audit string, repaired_sha256 string")
    report = listed.select("conv_id").distinct()
    for part in (faults, edits):
        named = part.withColumnRenamed("conv_id", "_id")
        report = report.join(named, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in (*faults.columns[1:], "cost")]
    return report.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
