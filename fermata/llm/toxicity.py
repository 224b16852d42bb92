"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of two lexicons, how close their words stand to second-person words,
and rates of capitals, shouting punctuation and obfuscated spelling. One lexicon is a short list of
insults; the other is learnt from the labelled documents and holds words and word beginnings that
toxic documents use far more often. Isotonic regression on labelled rows that the trees never saw
turns their output into a calibrated score.

The lexicon, the trees and the calibration are fitted on all labelled documents that may be learnt
from. Texts without a label are sieved out before the join with the labels, so they are not shuffled.
Every document is scored over its whole text in one narrow pass.

Nulls and odd rows: a null text counts as empty, and empty texts get a score like any other. Rows
with a null label or id are not learnt from. Repeated rows are scored alike. If the labels lack
either class, every score is the share of toxic rows among them (0 without labels). Columns of
the input keep their names and values.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.tables import documents, written

REJECT_FROM = 0.3
LEXICON_SIZE = 300
PREFIX_LENGTHS = (4, 5, 6)
TERMS_COUNTED_AT_ONCE = 200_000
SIEVE_BITS = 2**25
NEAR_WORDS = 5

INSULTS = frozenset(
    "idiot idiots idiotic stupid moron morons moronic loser losers pathetic worthless disgusting scum trash "
    "garbage clown dumb dumbass fool jerk ugly filthy vermin imbecile bastard bitch asshole crap shit fuck "
    "fucking retard retarded pig hate".split()
)
SECOND_PERSON = frozenset(
    "you your yours yourself you're u ur tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch "
    "euer tú ti tus usted ustedes vosotros vuestro eres".split()
)
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil", "*._-~'")
EDGES = ".,;:!?\"'()[]{}<>«»…-*_"
FEATURES = (
    "insults_per_word", "insults", "learnt_per_word", "learnt", "near_second_person", "second_person_per_word",
    "capitals", "shouting", "punctuation", "obfuscated_per_word", "obfuscated_hits", "words",
)
_ODD_INSIDE = re.compile(r"[^\W\d_][\d@$!|*._~-]+[^\W\d_]")
_OTHER, _INSULT, _LEARNT, _SECOND, _OBFUSCATED, _HIDDEN = 0, 1, 2, 4, 8, 16


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def terms(word: str) -> set[str]:
    """The word itself and its beginnings, marked as such."""
    return {word, *(f"{word[:n]}-" for n in PREFIX_LENGTHS if len(word) >= n)}


def word_kind(raw: str, lexicon: frozenset[str]) -> int:
    """Flags of one lower-case word with its punctuation."""
    word = raw.strip(EDGES)
    kind = _INSULT if word in INSULTS else _OTHER
    kind |= _SECOND if word in SECOND_PERSON else _OTHER
    kind |= _LEARNT if not lexicon.isdisjoint(terms(word)) else _OTHER
    if _ODD_INSIDE.search(word):
        plain = word.translate(LOOKALIKES)
        kind |= _OBFUSCATED | (_HIDDEN if plain in INSULTS or plain in lexicon else _OTHER)
    return kind


class WordKinds(dict):
    """Word flags worked out once per word; starts anew when it gets large."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon = lexicon

    def __missing__(self, raw: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[raw] = kind = word_kind(raw, self.lexicon)
        return kind


def text_features(text: str | None, kinds: WordKinds) -> list[float]:
    """The values of ``FEATURES`` for a whole text."""
    text = text or ""
    flags = np.fromiter(map(kinds.__getitem__, text.lower().split()), np.int64)
    letters = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    count = lambda flag: int(np.count_nonzero(flags & flag))
    words, size = max(len(flags), 1), max(len(text), 1)
    capitals = letters[65:91].sum()
    hits, second = (np.nonzero(flags & f)[0] for f in (_INSULT | _LEARNT | _HIDDEN, _SECOND))
    near = 0
    if len(hits) and len(second):
        after = np.searchsorted(second, hits)
        gaps = np.minimum(
            np.abs(second[np.minimum(after, len(second) - 1)] - hits), np.abs(hits - second[np.maximum(after - 1, 0)])
        )
        near = np.count_nonzero(gaps <= NEAR_WORDS)
    return [
        100 * count(_INSULT) / words, np.log1p(count(_INSULT)),
        100 * count(_LEARNT) / words, np.log1p(count(_LEARNT)),
        near / max(len(hits), 1), len(second) / words,
        capitals / max(capitals + letters[97:123].sum(), 1), (letters[33] + letters[63]) / size,
        (letters[33:48].sum() + letters[58:65].sum()) / size,
        count(_OBFUSCATED) / words, np.log1p(count(_HIDDEN)), np.log1p(len(flags)),
    ]


def features_column(text: Column, lexicon: frozenset[str]) -> Column:
    kinds = WordKinds(lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, kinds) for t in texts], index=texts.index, dtype=object)

    return features(text)


def count_terms(docs: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """``term, times``: how many documents hold each term; only those in ``among``, if given."""

    def count(batches):
        terms_of = lru_cache(200_000)(terms if among is None else lambda word: terms(word) & among)
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = {w.strip(EDGES) for w in (text or "").lower().split()} - {""}
                held.update(set().union(*map(terms_of, words)))
                if len(held) > TERMS_COUNTED_AT_ONCE:
                    yield pd.DataFrame(held.items(), columns=["term", "times"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["term", "times"])

    return docs.select("text").mapInPandas(count, "term string, times long").groupBy("term").agg(F.sum("times").alias("times"))


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Terms that toxic documents of ``labelled`` (``text, label``) hold far more often than others.

    A term has to occur in one in fifty toxic documents, three at least, and be twenty times as
    frequent among them. The highest ratios win; ties go to the commoner term, then by name.
    """
    sizes = {int(r.label): r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    # At most fifty times as many terms as a toxic document holds on average, however many documents there are.
    common = dict(count_terms(labelled.where("label = 1")).where(F.col("times") >= max(3, toxic / 50)).collect())
    elsewhere = dict(count_terms(labelled.where("label = 0"), frozenset(common)).collect())
    ratios = {
        term: (times + 0.5) / (toxic + 1) / ((elsewhere.get(term, 0) + 0.5) / (clean + 1)) for term, times in common.items()
    }
    typical = [term for term, ratio in ratios.items() if ratio >= 20]
    return frozenset(sorted(typical, key=lambda term: (-ratios[term], -common[term], term))[:LEXICON_SIZE])


def sieve_by_id(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` is not in ``wanted``; all others stay.

    The ids of ``wanted`` set bits by their hash, 64 to a row. However many ids there are, the table that
    every task gets has at most ``SIEVE_BITS / 64`` rows; more ids only let more other rows pass.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE_BITS))
    word, place = F.shiftright(bit, 6), (bit % 64).cast("int")
    # Equal ids of different types have different hashes.
    ids = wanted.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id"))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    sieve = ids.groupBy(word.alias("word")).agg(F.bit_or(flag).alias("bits"))
    return docs.join(F.broadcast(sieve), (word == sieve["word"]) & (F.getbit("bits", place) == 1), "left_semi")


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> ToxicityModel:
    """Fit lexicon, trees and calibration on all labelled documents.

    ``labels`` holds ``doc_id, toxic``; ``learn_from`` restricts which of its rows are learnt from.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable if learn_from is None else usable.where(learn_from)
    usable = usable.select("doc_id", F.col("toxic").cast("double").alias("label"))
    texts = sieve_by_id(docs.select("doc_id", "text"), usable)
    labelled = written(texts.join(usable, "doc_id"), "toxicity-labelled")
    rate, classes = labelled.agg(F.avg("label"), F.countDistinct("label")).first()
    if classes < 2:
        return ToxicityModel(frozenset(), None, None, rate or 0.0)
    lexicon = learn_lexicon(labelled)
    vectors = written(
        labelled.select(
            "label",
            (F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0).alias("calibrates"),
            features_column(F.col("text"), lexicon).alias("features"),
        ),
        "toxicity-features",
    ).withColumn("features", array_to_vector("features")).cache()
    held_back = vectors.where("calibrates")
    trees_from = vectors.where("not calibrates")
    if min(x.agg(F.countDistinct("label")).first()[0] for x in (held_back, trees_from)) < 2:
        held_back = trees_from = vectors
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=7).fit(trees_from)
    calibration = IsotonicRegression(featuresCol="margin").fit(_margins(trees, held_back))
    vectors.unpersist()
    return ToxicityModel(lexicon, trees, calibration, rate)


def _margins(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).withColumn("margin", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc, score``: every row of ``docs`` as a struct, with its score from 0 to 1."""
    whole = docs.select(F.struct("*").alias("doc"))
    if model.trees is None:
        return whole.withColumn("score", F.lit(model.base_rate))
    vectors = whole.withColumn("features", array_to_vector(features_column(F.col("doc.text"), model.lexicon)))
    calibrated = model.calibration.transform(_margins(model.trees, vectors))
    # Isotonic steps tie many rows; the trees' own output orders them within a step.
    return calibrated.select("doc", (0.98 * F.col("prediction") + 0.02 * F.col("margin")).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never sees the held-out quarter."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(docs, labels, ~held_out())
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"),
    )
