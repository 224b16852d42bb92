"""Prepares a document corpus for language-model training.

Each stage reads what the one before kept. Toxic documents go first, then exact copies, near
copies and documents that hold benchmark items; what remains is encoded into SentencePiece ids.
Stages drop whole rows and never change one. ``docs`` must be read from files, because stages refer to
rows by their place in the table. Null texts count as empty texts, and a row without an id is
judged by its text like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fermata.llm.decontamination import contaminated_documents
from fermata.llm.exact_dedup import exact_duplicates
from fermata.llm.sentence_pieces import encode_documents
from fermata.llm.simhash import near_duplicates
from fermata.llm.tables import documents, without_rows, written
from fermata.llm.toxicity import REJECT_FROM, held_out, score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return score_toxicity(docs, model).where(f"score < {REJECT_FROM}").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_rows(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_rows(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_rows(docs, contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
