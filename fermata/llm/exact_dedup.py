"""Exact deduplication of texts with keyed streaming state that never expires.

Documents pass as a stream of narrow rows: digest, stable id, text length and content locator (the
file and row that hold the text). The state store, kept on disk by RocksDB and checkpointed in the
shared folder, holds for every digest how many rows it had and which row stays. A digest seen more
than once is a hit; for hits the texts themselves are fetched by locator and compared byte by
byte, so that a digest collision never merges different texts.

Texts are equal when identical after deleting white space (space, tab to carriage return). Of
equal texts the one with the most code points stays, then the smallest id.

Nulls and odd rows: a null text counts as empty, and all empty texts are one group. A null id sorts
after every other id. Repeated rows are rows of their own: each comes out, at most one of them
kept. An empty table gives an empty result. Other columns of the input are never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.tables import documents, written
from fermata.sources.tables import shared_scratch

WHITE_SPACE = " \t\n\x0b\f\r"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def without_white_space(text: Column) -> Column:
    plain = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        plain = F.replace(plain, F.lit(char), F.lit(""))
    return plain


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    ``docs`` must be read from files, as the content locator is a row's place in its file. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256, file, row``; ``file`` and ``row`` locate the
    document.
    """
    located = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    arrivals = written(
        located.select(
            "doc_id", "file", "row",
            F.length(F.coalesce("text", F.lit(""))).alias("points"),
            digest(without_white_space(F.col("text"))).alias("digest"),
        ),
        "text-digests",
    )
    state = digest_state(arrivals, files_per_trigger)
    differing = written(_differing_texts(located, arrivals, state), "digest-collisions")
    if not differing.isEmpty():
        arrivals = arrivals.join(differing, ["file", "row"], "left").withColumn(
            "digest", F.coalesce("exact", "digest")
        ).drop("exact")
        state = arrivals.groupBy("digest").agg(*_state_columns())
    kept = (F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))
    return arrivals.join(state, "digest").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        kept.alias("kept"),
        F.substring("digest", 1, 64).alias("text_sha256"),
        "file",
        "row",
    )


def _state_columns() -> list[Column]:
    best = F.struct(
        (-F.col("points")).alias("shorter"),
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id", "file", "row",
    )
    return [F.count(F.lit(1)).alias("group_size"), F.min(best).alias("keep")]


def digest_state(arrivals: DataFrame, files_per_trigger: int = 1000) -> DataFrame:
    """The state of every digest after all ``arrivals`` (a Parquet table) have streamed by.

    Each micro-batch writes the states that it changed to a folder of its own, which a repeated
    batch overwrites; the newest state of a digest counts.
    """
    spark = arrivals.sparkSession
    root = shared_scratch(spark, "digest-state")
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Preallocated log files would take megabytes for each of many small state stores.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    source = arrivals.inputFiles()
    if not source:
        return arrivals.groupBy("digest").agg(*_state_columns())
    stream = (
        session.readStream.schema(arrivals.schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source[0].rpartition("/")[0])
    )

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/states/batch={batch}")

    query = (
        stream.groupBy("digest").agg(*_state_columns())
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(store)
        .start()
    )
    query.awaitTermination()
    newest = F.max_by(F.struct("group_size", "keep"), "batch").alias("state")
    return spark.read.parquet(f"{root}/states").groupBy("digest").agg(newest).select("digest", "state.*")


def _differing_texts(located: DataFrame, arrivals: DataFrame, state: DataFrame) -> DataFrame:
    """Rows whose digest covers texts that are not byte for byte the same, with an exact key.

    Only rows with a repeated digest fetch their text. A group is compared through its smallest and
    largest text, which each task works out for its own rows first.
    """
    hits = arrivals.join(state.where("group_size > 1").select("digest"), "digest", "left_semi")
    texts = located.join(hits.select("file", "row", "digest"), ["file", "row"]).select(
        "file", "row", "digest", without_white_space(F.col("text")).alias("plain")
    )
    unequal = (
        texts.groupBy("digest")
        .agg(F.min("plain").alias("least"), F.max("plain").alias("most"))
        .where("least <> most")
        .select("digest")
    )
    exact = F.concat_ws(":", "digest", F.base64(F.encode("plain", "UTF-8"))).alias("exact")
    return texts.join(unequal, "digest", "left_semi").select("file", "row", exact)


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, with the document of each group that stays."""
    return exact_duplicates(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
