import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fermata.llm.sentence_pieces import PieceLattice, decoded, default_model, encode_documents, piece_scores

TEXTS = [
    "a b", " a  b ▁c\n", "Zürich 𝄞 你好  ", " ", "   ", "x", "▁", "tab\tand\r\nlines", "word " * 20_000, "é" * 3000,
]


@pytest.fixture(scope="module")
def lattice():
    with open(default_model(), "rb") as file:
        return PieceLattice(file.read())


def all_scores(lattice, text):
    def paths(at):
        if at == len(text):
            yield 0.0
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in lattice.pieces:
                yield from (lattice.pieces[text[at:end]][1] + rest for rest in paths(end))
        if at < len(text) and text[at] not in lattice.pieces:
            yield from (lattice.unknown_score + rest for rest in paths(at + 1))

    return sorted(paths(0), reverse=True)


@pytest.mark.parametrize("text", ["the cat", "abcde fgh é", " in it", "aaaaaaa", "to  be\nor"])
def test_n_best_matches_all_segmentations(lattice, text):
    found = lattice.encode(text, 7)
    assert [score for score, _ in found] == all_scores(lattice, " " + text)[:7]
    assert len({tuple(ids.tolist()) for _, ids in found}) == len(found)


def test_units_cut_together_equal_units_cut_alone(lattice):
    rng = random.Random(3)
    names = {"".join(rng.choice("aeinrst.,é中\0") for _ in range(rng.randint(0, 60))) for _ in range(500)}
    lattice.remember(names)
    known = lattice.known
    for name in names:
        place = known.place_of[name]
        ids, score, gap = lattice.unit(" " + name)
        assert tuple(known.ids[known.starts[place] : known.starts[place + 1]]) == ids
        assert (known.scores[place], known.gaps[place]) == (score, gap)


def test_every_segmentation_decodes_to_its_text(lattice):
    rng = random.Random(2)
    made_up = ["".join(rng.choice("ab é▁\n中") for _ in range(rng.randint(1, 40))) for _ in range(200)]
    for text in TEXTS + made_up:
        assert all(lattice.decode(ids) == text for _, ids in lattice.encode(text, 3))


def test_scores_come_close_to_the_models_own_encoding(spark, data_dir):
    with open(default_model(), "rb") as file:
        model = file.read()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = [r.text for r in documents.where("doc_id % 3 = 0").collect() if r.text]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    scored, ranked = PieceLattice(model, piece_scores(documents.where("doc_id % 3 <> 0"), model)), PieceLattice(model)
    words = sorted({word for text in texts for word in text.split(" ") if word})
    own = [processor.encode(word) for word in words]
    agree = lambda lattice: sum(lattice.encode(w)[0][1].tolist() == ids for w, ids in zip(words, own)) / len(words)
    assert agree(scored) > 0.6 > agree(ranked)
    assert sum(len(scored.encode(t)[0][1]) for t in texts) <= 1.01 * sum(len(processor.encode(t)) for t in texts)


def test_pieces_are_counted_over_all_documents(docs):
    with open(default_model(), "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*TEXTS, None, "", "a ", *["the cat"] * 2_500, *["zebra  crossing"] * 700]
    want = np.full(processor.get_piece_size(), 0.5)
    for text in texts:
        np.add.at(want, processor.encode(text or ""), 1)
    assert np.allclose(piece_scores(docs([*enumerate(texts)]), model), np.log(want / want.sum()), rtol=1e-12)


def test_documents_round_trip(docs):
    rows = [*enumerate(TEXTS), (90, None), (91, ""), (None, "no id"), (1, "again")]
    encoded = encode_documents(docs(rows), n=2)
    back = encoded.withColumn("text", decoded(F.col("ids"))).where("choice = 1").collect()
    assert sorted((r.doc_id or -1, r.text) for r in back) == sorted((i or -1, t or "") for i, t in rows)
    assert all(r.n_pieces == len(r.ids) for r in back)
    assert encode_documents(docs([])).count() == 0


def test_segmentations_come_with_their_decoded_text(docs):
    rows = [*enumerate(TEXTS), (90, None), (91, "")]
    encoded = encode_documents(docs(rows), n=2).withColumn("again", decoded(F.col("ids"))).collect()
    assert {r.choice for r in encoded} == {1, 2} and {r.doc_id for r in encoded} == {i for i, _ in rows}
    assert all(r.same and r.text == r.again == (dict(rows)[r.doc_id] or "") for r in encoded)
