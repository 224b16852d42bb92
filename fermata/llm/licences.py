"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton over the words of a text finds notice phrases ("mit license") and identifier
tags ("SPDX-License-Identifier:") in one pass, whatever stands between the words. What follows a tag is a
licence expression; a shunting-yard parser splits it into identifiers and evaluates ``and``, ``or`` and
``with`` to how freely the text may be used: all parts of an ``and`` bind, an ``or`` leaves the choice,
and an exception added by ``with`` loosens its licence.

Words are runs of letters and digits, where A-Z count as a-z and every character beyond ASCII as a
letter. Nulls and odd rows: a null or empty text has no words and a score of 0. Repeated rows are
scanned alike. Malformed expressions and tags without one count for nothing. An empty table gives an
empty result. Other columns are never read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.tables import documents

COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = COMMON_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
TAGS = ("spdx license identifier", "license expression")

# How freely a text may be used, by the beginning of its licence identifier; the longest one counts.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.4, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.2, "cc-by-nd": 0.2,
}
UNKNOWN_FREEDOM = 0.1
EXCEPTION_GAIN = 0.1

_OPERATORS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t:]*([()]|[0-9A-Za-z](?:[0-9A-Za-z.:+-]*[0-9A-Za-z+])?)")
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

NOTICE = pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string(), "freedom": pa.float64()})
EXPRESSION = pa.struct(
    {"word": pa.int64(), "expression": pa.string(), "labels": pa.list_(pa.string()), "freedom": pa.float64()}
)
SCAN_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string, freedom: double>>, "
    "expressions array<struct<word: long, expression: string, labels: array<string>, freedom: double>>"
)


def freedom(identifier: str) -> float:
    known = [start for start in FREEDOM if identifier.startswith(start)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def _apply(operator: str, values: list[float]) -> None:
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append(min(left + EXCEPTION_GAIN, 1.0))
    else:
        values.append(min(left, right) if operator == "and" else max(left, right))


def evaluate(text: str, start: int = 0) -> tuple[str, list[str], float] | None:
    """The licence expression at ``start``, its identifiers, and how free it is; None if malformed.

    The expression ends at the first thing that cannot continue it.
    """
    labels, values, waiting, at, operand_due = [], [], [], start, True
    while match := _TOKEN.match(text, at):
        token = match[1].lower()
        if token == "(" and operand_due:
            waiting.append(token)
        elif token not in "()" and token not in _OPERATORS and operand_due:
            labels.append(token)
            values.append(freedom(token))
            operand_due = False
        elif token in _OPERATORS and not operand_due:
            while waiting and _OPERATORS.get(waiting[-1], 0) >= _OPERATORS[token]:
                _apply(waiting.pop(), values)
            waiting.append(token)
            operand_due = True
        elif token == ")" and not operand_due and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                _apply(operator, values)
        else:
            break
        at = match.end()
    if operand_due or "(" in waiting:
        return None
    while waiting:
        _apply(waiting.pop(), values)
    return text[start:at].strip(" \t:"), labels, values[0]


class LicenceScanner:
    """Finds notice phrases and licence expressions, each with the word where it starts."""

    def __init__(self, notices: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        for phrase in {*notices, *TAGS}:
            self.automaton.add_word(f" {phrase} ", (phrase, notices.get(phrase), phrase.count(" ") + 1))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> dict:
        text = text or ""
        words = text.encode().translate(_FOLD).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        notices, tags, done, spaces = [], [], 0, 0
        for end, (phrase, label, size) in self.automaton.iter(line):
            # Finds come in the order of their ends, so every space is counted once.
            spaces += line.count(" ", done, end + 1)
            done, word = end + 1, spaces - size - 1
            if label is not None:
                notices.append({"word": word, "phrase": phrase, "label": label, "freedom": freedom(label)})
            if phrase in TAGS:
                tags.append((word, word + size - 1))
        return {"n_words": len(words), "notices": notices, "expressions": list(_expressions(text, tags))}


def _expressions(text: str, tags: list[tuple[int, int]]) -> Iterator[dict]:
    """The expressions behind tags, which are given by their first and last word."""
    ends = [match.end() for match in _WORD.finditer(text)] if tags else []
    for first, last in tags:
        if found := evaluate(text, ends[last]):
            expression, labels, free = found
            yield {"word": first, "expression": expression, "labels": labels, "freedom": free}


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc_id, n_words, notices, expressions``: every notice phrase and licence expression, words counted from 0.

    ``notices`` maps phrases, in lower-case words with single spaces, to labels.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        scanner = LicenceScanner(notices)
        for batch in batches:
            found = [scanner.scan(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([f["n_words"] for f in found], pa.int64()),
                "notices": pa.array([f["notices"] for f in found], pa.list_(NOTICE)),
                "expressions": pa.array([f["expressions"] for f in found], pa.list_(EXPRESSION)),
            })

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {SCAN_SCHEMA}")


def licence_report(scanned: DataFrame) -> DataFrame:
    """One row per scanned text: how often and where common notices stand, the labels, and a score.

    The score tells how freely the text may be used under all licences that it names, from 0 to 1; it is
    0 where none is named. ``base_labels`` come from the common notices alone.
    """
    common = F.filter("notices", lambda n: n["phrase"].isin(*COMMON_NOTICES))
    listed = "array_join(array_sort(array_distinct({})), ',')"
    return scanned.withColumn("common", common).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(common) as long) AS n_base",
        "array_min(common.word) AS first_word",
        "array_max(common.word) AS last_word",
        f"{listed.format('common.label')} AS base_labels",
        f"{listed.format('concat(notices.label, flatten(expressions.labels))')} AS labels",
        "coalesce(array_min(concat(notices.freedom, expressions.freedom)), 0) AS score",
    )


def run_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return licence_report(scan_licences(documents(spark, data_dir)))
