"""Warehouse tables on Parquet directories: scan, append, partitioned append, overwrite.

Plain Parquet has no transactions, so the loaders in ``fermata.plans.incremental`` make appends
repeatable with an anti-join on id rather than relying on the sink.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fermata.functions.columns import utc_date


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables this run writes, under the cluster's checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir`` (a shared path on a cluster).
    Only a local-mode session without that setting gets a folder of its own; a cluster session
    without it is an error, because executors cannot share a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="fermata-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/fermata-{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Spark then knows the table's real size and broadcasts it in a join only while it is small.
    """
    path = shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table is present at ``path``. Only absence counts as missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    statuses = fs.listStatus(hpath)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in statuses)


def scan_if_exists(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame | None:
    """The table, or None when it does not exist. Other read errors propagate."""
    if not table_exists(spark, path):
        return None
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def with_sample_date(df: DataFrame, ts: str = "sample_ts", out: str = "sample_date") -> DataFrame:
    return df.withColumn(out, utc_date(ts))


def table_append_partitioned(
    df: DataFrame, path: str, ts: str = "sample_ts", partition: str = "sample_date"
) -> None:
    """Append to a table partitioned by the UTC date of ``ts``."""
    with_sample_date(df, ts, partition).write.mode("append").partitionBy(partition).parquet(path)


def table_append_clustered(
    df: DataFrame,
    path: str,
    ts: str = "sample_ts",
    cluster: str = "batch_number",
    partition: str = "sample_date",
) -> None:
    """As :func:`table_append_partitioned`, with each partition's rows sorted by ``cluster``.

    Range partitioning on (date, cluster) keeps one batch's rows in few files, and the sort
    within files gives tight row-group statistics for filters on the cluster column.
    """
    dated = with_sample_date(df, ts, partition)
    (
        dated.repartitionByRange(partition, cluster)
        .sortWithinPartitions(partition, cluster, "id")
        .write.mode("append")
        .partitionBy(partition)
        .parquet(path)
    )


def parquet_overwrite(df: DataFrame, path: str, files: int = 4, order: str | None = "id") -> None:
    """Replace a dataset with ``files`` files (range-partitioned on ``order`` when given)."""
    shaped = df.repartitionByRange(files, order) if order else df.repartition(files)
    shaped.write.mode("overwrite").parquet(path)


def date_range_predicate(
    lo: Column | None, hi: Column | None, ts: str = "sample_ts", partition: str = "sample_date"
) -> Column:
    """A sample-time range, both ends included, plus the partition-column bounds that prune."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(ts) >= lo) & (F.col(partition) >= utc_date(lo))
    if hi is not None:
        cond = cond & (F.col(ts) <= hi) & (F.col(partition) <= utc_date(hi))
    return cond


def version_numbers(spark: SparkSession, table: str) -> list[int]:
    """The complete versions of a versioned table, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("v")]
    return sorted(int(p.getName()[1:]) for p in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def write_version(spark: SparkSession, df: DataFrame, table: str, number: int | None = None) -> None:
    """Write ``df`` as a version of a table: the next one, or ``number``, which a repeated run overwrites.

    A version counts once Spark has committed it, which creates one file. Readers therefore see the
    old or the new version, never a mix and never nothing.
    """
    number = max(version_numbers(spark, table), default=0) + 1 if number is None else number
    df.write.mode("overwrite").parquet(f"{table}/v{number:012d}")


def read_version(spark: SparkSession, table: str, schema: str | T.StructType) -> DataFrame:
    """The newest complete version; no rows when there is none."""
    versions = version_numbers(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v{versions[-1]:012d}")
