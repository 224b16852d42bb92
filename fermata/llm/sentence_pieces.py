"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

A piece scores the logarithm of its share among the pieces that the model itself cuts texts into, counted over all
documents. The file of a BPE model has merge ranks instead, which cannot be added up.

A text's lattice has an edge for every vocabulary piece that matches at a place. A forward Viterbi
pass gives the best score up to each place; a backward A* search uses these scores as its exact
heuristic and so meets complete segmentations best first. A character without a piece becomes an
edge of its own, worse than any piece, and is written as byte pieces.

No piece goes on after a space that follows another character, so the lattice falls apart into
units, a word with the spaces before it. Units are searched once and remembered. The n best
segmentations of a text differ from the best one only in the ``n - 1`` units whose second choice costs
least.

Encoding loses nothing: decoding gives back every text exactly. Each segmentation is decoded again and
comes with the text its ids stand for, and whether that is the document's. Nulls and odd rows: a null or empty
text has no pieces. Repeated rows are encoded alike. Fewer segmentations than asked for come out
where a text has no more. An empty table gives an empty result. Other columns are never read.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from functools import lru_cache
from heapq import heappop, heappush, nlargest
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.tables import documents

N_BEST = 2
MODEL_NAME = "piece_bpe_32k.model"
REMEMBERED_UNITS = 400_000
UNITS_AT_ONCE = 10_000
LONG_UNIT = 40
FEW_UNITS = 100
UNITS_COUNTED_AT_ONCE = 200_000

NEVER = float("-inf")
_UNIT = re.compile(" +[^ ]*")


def _units(text: str) -> list[str]:
    """The units of a text, each without its first space; the text itself counts as following a space."""
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [unit[1:] for unit in _UNIT.findall(" " + text)]
    return text.split(" ")


class RememberedUnits:
    """Best segmentations of units, in flat arrays that take little memory for each unit."""

    def __init__(self):
        self.place_of: dict[str, int] = {}
        self.scores, self.gaps = np.empty(1024), np.empty(1024)
        self.starts, self.ids = np.zeros(1025, np.int64), np.empty(4096, np.int32)

    def add(self, names: list[str], sizes: np.ndarray, ids: np.ndarray, scores: np.ndarray, gaps: np.ndarray) -> None:
        begin, end = len(self.place_of), len(self.place_of) + len(names)
        ends = self.starts[begin] + np.cumsum(sizes)
        while end > len(self.scores):
            self.scores, self.gaps = (np.append(x, np.zeros_like(x)) for x in (self.scores, self.gaps))
            self.starts = np.append(self.starts, np.zeros(len(self.starts) - 1, np.int64))
        while ends[-1] > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        self.scores[begin:end], self.gaps[begin:end], self.starts[begin + 1 : end + 1] = scores, gaps, ends
        self.ids[self.starts[begin] : ends[-1]] = ids
        self.place_of.update(zip(names, range(begin, end)))

    def ids_of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of units one after another, and where each unit's begin and the last one's end."""
        starts = self.starts[units]
        ends = np.concatenate([[0], np.cumsum(self.starts[units + 1] - starts)])
        return self.ids[np.repeat(starts - ends[:-1], np.diff(ends)) + np.arange(ends[-1])], ends


class PieceTrie:
    """The pieces as a tree of characters, walked for many units at once."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        letters = sorted({node[-1] for node in nodes if node})
        self.letter = np.full(0x110000, -1, np.int32)
        self.letter[[ord(c) for c in letters if c in pieces]] = [i for i, c in enumerate(letters) if c in pieces]
        self.width = len(letters)
        place = {c: i for i, c in enumerate(letters)}
        steps = sorted((nodes[node[:-1]] * self.width + place[node[-1]], child) for node, child in nodes.items() if node)
        self.steps, self.children = np.array(steps, np.int64).T.copy()
        self.ids, self.scores = np.full(len(nodes), -1, np.int32), np.full(len(nodes), NEVER)
        for piece, (i, score) in pieces.items():
            self.ids[nodes[piece]], self.scores[nodes[piece]] = i, score

    def letters(self, units: list[str]) -> np.ndarray:
        """A row of letters for every unit; -1 after its end and for characters that are no piece."""
        size = max(map(len, units))
        return self.letter[np.array(units, f"U{size}").view(np.uint32).reshape(len(units), size)]

    def segment(self, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """``sizes, ids, scores, gaps`` of units whose characters all are pieces, as ``PieceLattice.unit`` gives them."""
        many, longest = letters.shape
        best, second = np.full((longest + 1, many), NEVER), np.full((longest + 1, many), NEVER)
        last, piece = np.zeros((longest + 1, many), np.int32), np.zeros((longest + 1, many), np.int32)
        best[0] = 0.0
        for start in range(longest):
            rows = np.nonzero(lengths > start)[0]
            node = np.zeros(len(rows), np.int64)
            for end in range(start + 1, longest + 1):
                letter = letters[rows, end - 1]
                step = node * self.width + letter
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                goes_on = (self.steps[at] == step) & (letter >= 0)
                rows, node = rows[goes_on], self.children[at[goes_on]]
                if not len(rows):
                    break
                is_piece = self.ids[node] >= 0
                into, score = rows[is_piece], self.scores[node[is_piece]]
                found, old = best[start, into] + score, best[end, into]
                better = found > old
                second[end, into] = np.where(
                    better, np.maximum(old, second[start, into] + score), np.maximum(second[end, into], found)
                )
                into = into[better]
                best[end, into], last[end, into] = found[better], start
                piece[end, into] = self.ids[node[is_piece][better]]
        rows, place, path = np.arange(many), lengths.copy(), []
        sizes = np.zeros(many, np.int64)
        while len(rows):
            path.append((rows, piece[place, rows]))
            sizes[rows] += 1
            place = last[place, rows]
            rows, place = rows[place > 0], place[place > 0]
        ends = np.cumsum(sizes)
        ids = np.empty(ends[-1], np.int32)
        for behind, (rows, found) in enumerate(path, 1):
            ids[ends[rows] - behind] = found
        units = np.arange(many)
        return sizes, ids, best[lengths, units], best[lengths, units] - second[lengths, units]


class PieceLattice:
    """Segmentations under one SentencePiece model with byte pieces.

    ``scores`` holds a score for every piece id; without them the model's own scores count.
    """

    def __init__(self, model: bytes, scores: np.ndarray | None = None):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.text_of = [processor.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.pieces, self.bytes = {}, [0] * 256
        for i in ids:
            if processor.is_byte(i):
                value = int(processor.id_to_piece(i)[3:5], 16)
                self.bytes[value], self.text_of[i] = i, bytes([value])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.pieces[processor.id_to_piece(i).replace("▁", " ")] = (i, processor.get_score(i) if scores is None else float(scores[i]))
        if any(re.search("[^ ] ", piece) for piece in self.pieces):
            raise ValueError("a piece of this model goes on after a space within it")
        self.texts = pa.array(self.text_of, pa.binary())
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        # Scores of pieces, and None for strings that only begin one.
        self.matches = {piece[:i]: None for piece in self.pieces for i in range(1, len(piece))}
        self.matches |= {piece: score for piece, (_, score) in self.pieces.items()}
        self.characters = {piece: score for piece, (_, score) in self.pieces.items() if len(piece) == 1}
        self.trie = PieceTrie(self.pieces)
        self.known = RememberedUnits()

    def _forward(self, unit: str) -> tuple[list[tuple[int, int, float]], list[float], list[int]]:
        """Edges ``start, end, score`` by start, the best score up to every place, and where its last edge starts."""
        size, match = len(unit), self.matches.get
        edges, scores, last = [], [0.0] + [-np.inf] * size, [0] * (size + 1)
        for start in range(size):
            before = scores[start]
            for end in range(start + 1, size + 1):
                score = match(unit[start:end], False)
                if score is None:
                    if end > start + 1 or unit[start] in self.pieces:
                        continue
                    score = self.unknown_score
                elif score is False:
                    if end > start + 1:
                        break
                    score = self.unknown_score
                edges.append((start, end, score))
                if before + score > scores[end]:
                    scores[end], last[end] = before + score, start
        return edges, scores, last

    def _ids(self, piece: str) -> tuple[int, ...]:
        return (self.pieces[piece][0],) if piece in self.pieces else tuple(self.bytes[b] for b in piece.encode())

    def unit(self, unit: str) -> tuple[tuple[int, ...], float, float]:
        """Best ids of a unit, their score, and what the second-best segmentation costs more."""
        size, match, single, unknown = len(unit), self.matches.get, self.characters.get, self.unknown_score
        scores, seconds, last = [NEVER] * (size + 1), [NEVER] * (size + 1), [0] * (size + 1)
        scores[0] = 0.0
        for start in range(size):
            before, second_before, end = scores[start], seconds[start], start + 1
            score = single(unit[start], unknown)
            while score is not False:
                if score is not None:
                    found = before + score
                    if found > scores[end]:
                        second, best = second_before + score, scores[end]
                        seconds[end] = best if best > second else second
                        scores[end], last[end] = found, start
                    elif found > seconds[end]:
                        seconds[end] = found
                if end == size:
                    break
                end += 1
                score = match(unit[start:end], False)
        ids, place = [], size
        while place:
            ids += self._ids(unit[last[place] : place])[::-1]
            place = last[place]
        return tuple(ids[::-1]), scores[size], scores[size] - seconds[size]

    def search(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a unit: backward A* over its lattice."""
        edges, scores, _ = self._forward(unit)
        into = defaultdict(list)
        for start, end, score in edges:
            into[end].append((start, score))
        turn, found = count(), []
        open_paths = [(-scores[-1], next(turn), len(unit), 0.0, ())]
        while open_paths and len(found) < n:
            _, _, place, behind, path = heappop(open_paths)
            if not place:
                found.append((behind, path))
            for start, score in into[place]:
                total = behind + score
                heappush(
                    open_paths,
                    (-(scores[start] + total), next(turn), start, total, self._ids(unit[start:place]) + path),
                )
        return found

    def remember(self, names: set[str]) -> None:
        """Segment the units that are not yet known: many short ones together, others one by one."""
        if len(self.known.place_of) > REMEMBERED_UNITS:
            self.known = RememberedUnits()
        new = sorted(names.difference(self.known.place_of), key=len)
        for part in range(0, len(new), UNITS_AT_ONCE):
            some = new[part : part + UNITS_AT_ONCE]
            short = [name for name in some if len(name) < LONG_UNIT] if len(some) >= FEW_UNITS else []
            single = some[len(short) :]
            if short:
                letters = self.trie.letters([" " + name for name in short])
                lengths = np.fromiter(map(len, short), np.int64) + 1
                plain = np.count_nonzero(letters >= 0, axis=1) == lengths
                single += [short[i] for i in np.nonzero(~plain)[0]]
                if plain.any():
                    found = self.trie.segment(letters[plain], lengths[plain])
                    self.known.add([short[i] for i in np.nonzero(plain)[0]], *found)
            if single:
                unit_ids, scores, gaps = zip(*(self.unit(" " + name) for name in single))
                ids = np.fromiter(chain.from_iterable(unit_ids), np.int32)
                self.known.add(single, np.array([len(i) for i in unit_ids]), ids, np.array(scores), np.array(gaps))

    def encode(self, text: str | None, n: int = 1) -> list[tuple[float, np.ndarray]]:
        """Score and ids of the ``n`` best segmentations of ``text``, best first."""
        return self.encode_all([text], n)[0]

    def encode_all(self, texts: list[str | None], n: int = 1) -> list[list[tuple[float, np.ndarray]]]:
        names = [_units(text) if text else [] for text in texts]
        self.remember(set().union(*names))
        return [self._encode(some, n) for some in names]

    def _encode(self, names: list[str], n: int) -> list[tuple[float, np.ndarray]]:
        if not names:
            return [(0.0, np.empty(0, np.int32))]
        units = np.fromiter(map(self.known.place_of.__getitem__, names), np.int64, len(names))
        ids, ends = self.known.ids_of(units)
        score = float(self.known.scores[units].sum())
        found = [(score, ids)]
        if n > 1:
            gaps = self.known.gaps[units]
            changed = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) > n - 1 else np.arange(len(gaps))
            mixes = [(0.0, ())]
            for at in sorted(changed.tolist()):
                choices = self.search(" " + names[at], n)
                mixes = nlargest(
                    n,
                    ((lost + s - choices[0][0], (*mix, (at, i))) for lost, mix in mixes for s, i in choices),
                    key=lambda x: x[0],
                )
            for lost, mix in mixes[1:]:
                parts, done = [], 0
                for at, new in mix:
                    parts += [ids[done : ends[at]], np.array(new, np.int32)]
                    done = ends[at + 1]
                found.append((score + lost, np.concatenate([*parts, ids[done:]])))
        return found

    def decode(self, ids) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).decode()[1:]

    def decode_all(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts of many lists of ids at once."""
        parts = pa.ListArray.from_arrays(ids.offsets, self.texts.take(ids.values))
        return pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)


@lru_cache(maxsize=1)
def lattice_of(model: bytes, scores: bytes | None = None) -> PieceLattice:
    """One lattice per Python worker, whose remembered units serve all its tasks."""
    return PieceLattice(model, None if scores is None else np.frombuffer(scores))


def count_pieces(processor: sentencepiece.SentencePieceProcessor, units: Counter[str]) -> np.ndarray:
    """How often each piece occurs in the model's own encoding of texts with these units.

    No piece goes on from one unit into the next, so each distinct unit is encoded once for all its occurrences.
    """
    counts = np.zeros(processor.get_piece_size(), np.int64)
    # The model adds the unit's first space, but not to an empty text.
    counts[processor.piece_to_id("▁")] = units.pop("", 0)
    encoded = processor.encode(list(units), num_threads=1)
    times = np.repeat(np.fromiter(units.values(), np.int64, len(units)), np.fromiter(map(len, encoded), np.int64, len(units)))
    np.add.at(counts, np.fromiter(chain.from_iterable(encoded), np.int64, len(times)), times)
    return counts


def piece_scores(docs: DataFrame, model: bytes) -> np.ndarray:
    """The logarithm of every piece's share in the model's own encoding of all documents.

    A piece that does not occur counts as half an occurrence.
    """

    def count(batches):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        counts, units = np.zeros(processor.get_piece_size(), np.int64), Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text := text.as_py():
                    units.update(_units(text))
                if len(units) > UNITS_COUNTED_AT_ONCE:
                    counts += count_pieces(processor, units)
                    units.clear()
        counts += count_pieces(processor, units)
        pieces = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_pydict({"piece": pa.array(pieces, pa.int32()), "times": counts[pieces]})

    found = docs.select("text").mapInArrow(count, "piece int, times long").groupBy("piece").agg(F.sum("times")).collect()
    counts = np.full(sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size(), 0.5)
    for piece, times in found:
        counts[piece] += times
    return np.log(counts / counts.sum())


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def encode_documents(docs: DataFrame, model_file: str | None = None, n: int = N_BEST) -> DataFrame:
    """``doc_id, choice, score, n_pieces, ids, text, same``: a row for each of a text's ``n`` best segmentations.

    ``choice`` counts from 1, the best. ``text`` is decoded from ``ids``; ``same`` tells whether it equals
    the document's, where null counts as empty. ``model_file`` is read by the driver and sent to the tasks.
    """
    model = _model(model_file or default_model())
    scores = piece_scores(docs, model).tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        lattice = lattice_of(model, scores)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                found = lattice.encode_all(rows.column("text").to_pylist(), n)
                counts = np.array([len(f) for f in found])
                flat = [x for f in found for x in f]
                sizes = np.array([len(ids) for _, ids in flat])
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                    pa.array(np.concatenate([ids for _, ids in flat]), pa.int32()),
                )
                source, texts = rows.take(pa.array(np.repeat(np.arange(len(found)), counts))), lattice.decode_all(ids)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": source.column("doc_id"),
                    "choice": pa.array(np.concatenate([np.arange(1, c + 1) for c in counts]), pa.int32()),
                    "score": pa.array([score for score, _ in flat], pa.float64()),
                    "n_pieces": pa.array(sizes, pa.int32()),
                    "ids": ids,
                    "text": texts,
                    "same": pc.equal(texts, pc.fill_null(source.column("text"), "")),
                })

    schema = f"doc_id {id_type}, choice int, score double, n_pieces int, ids array<int>, text string, same boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decoded(ids: Column, model_file: str | None = None) -> Column:
    """The text that the piece ids in a column stand for; null ids give null."""
    model = _model(model_file or default_model())

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(lattice_of(model).decode, na_action="ignore")

    return decode(ids)


def run_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document into SentencePiece pieces, and the text decoded from each."""
    return encode_documents(documents(spark, data_dir))
