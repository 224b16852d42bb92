import random

import pytest
from pyspark.sql import functions as F

from fermata.llm.toxicity import (
    WordKinds,
    held_out,
    run_toxicity,
    score_toxicity,
    sieve_by_id,
    text_features,
    train_toxicity,
)

FILLER = "the plan was read again and every note about water trees roads stones clouds was kept".split()


def made_up_documents(n=600):
    """Invented texts; toxic ones hold words of an invented family of insults."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = [rng.choice(FILLER) for _ in range(rng.randint(5, 60))]
        if toxic := i % 5 == 0:
            words.insert(rng.randrange(len(words)), "grobbel" + rng.choice(["ig", "en", "oso", "ado"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(docs, table):
    rows = made_up_documents()
    labels = table([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    frame = docs([(i, text) for i, text, _ in rows] + [(900, None), (901, ""), (902, "word " * 50_000), (None, "x")])
    scored = score_toxicity(frame, train_toxicity(frame, labels, ~held_out()))
    truth = {i: t for i, _, t in rows}
    result = scored.select("doc.doc_id", "score", held_out("doc.doc_id").alias("held")).collect()
    assert len(result) == len(rows) + 4 and all(0 <= r.score <= 1 for r in result)
    assert all((r.score >= 0.3) == bool(truth[r.doc_id]) for r in result if r.held and r.doc_id in truth)


def test_all_labelled_documents_are_learnt_from(docs, table):
    """Insults of an invented family, which stand only in the documents whose ids have the highest hashes."""
    ids = [r.doc_id for r in docs([(i, "") for i in range(20_500)]).orderBy(F.xxhash64("doc_id")).select("doc_id").collect()]
    toxic = set(ids[-400:])
    frame = docs([(i, "grobbelig stones" if i in toxic else "clouds and stones") for i in ids])
    model = train_toxicity(frame, table([(i, int(i in toxic)) for i in ids], "doc_id long, toxic int"))
    assert model.base_rate == pytest.approx(400 / 20_500) and "grobbelig" in model.lexicon
    wrong = score_toxicity(frame, model).where((F.col("score") >= 0.3) != F.col("doc.text").startswith("grobbelig"))
    assert wrong.isEmpty()


@pytest.mark.parametrize("id_type", ["long", "int", "string"])
def test_sieve_keeps_labelled_documents_and_few_others(docs, table, id_type):
    frame = docs([(i, "a") for i in [*range(-3000, 3000), 6, None]])
    wanted = table([(i,) for i in range(-3000, 3000, 3)], "doc_id long").select(F.col("doc_id").cast(id_type))
    kept = [r.doc_id for r in sieve_by_id(frame, wanted).collect()]
    assert set(range(-3000, 3000, 3)) <= set(kept) and kept.count(6) == 2 and len(kept) < 2010


@pytest.mark.parametrize("toxic", [[], [0, 0, None], [1]])
def test_labels_of_one_class(docs, table, toxic):
    labels = table(list(enumerate(toxic)), "doc_id long, toxic int")
    frame = docs([(0, "a"), (1, "b")])
    expected = 1.0 if toxic == [1] else 0.0
    assert {r.score for r in score_toxicity(frame, train_toxicity(frame, labels)).collect()} == {expected}


def test_features_see_disguised_insults():
    kinds = WordKinds(frozenset())
    plain, hidden = (text_features(f"you are an {w}, friend", kinds) for w in ("idiot", "id1ot"))
    assert plain[0] > 0 and plain[4] == 1 and hidden[10] > 0 and hidden[9] > 0


def test_on_test_tables(spark, data_dir):
    result = run_toxicity(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    wrong = result.join(labels, "doc_id").where(F.col("held_out") & (F.col("predicted") != F.col("toxic"))).count()
    assert wrong <= 12  # of about 95 held-out rows
