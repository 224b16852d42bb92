"""Judge captures by the blocklist entries that were active when they were fetched.

Lists change: an entry is added one day and removed another. Its dated events become validity
intervals, and an as-of join holds each capture against the entries active at its fetch time. An
entry covers a domain and everything below it.

Different pairs of host and fetch time are judged once, whatever number of captures share them, so a
hot host spreads over its fetch times.

Nulls and odd rows: captures without address or fetch time are never blocked. Events without
pattern or time count for nothing; repeated events change nothing; of an addition and a removal at
the same time the removal holds. Repeated captures each get a row. Empty tables block nothing. Other
columns of the captures pass through, except those named like an added one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def host_of(url: Column) -> Column:
    """Lower-case host without port, user or closing dot; null if there is none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), F.lit(""))


def covering_domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(events: DataFrame) -> DataFrame:
    """``list, domain, valid_from, valid_to`` from events ``list, domain, action, listed_at``.

    ``action`` is ``add`` or ``remove``. An interval starts with an addition and ends before the next
    event of the entry; ``valid_to`` is null while it lasts.
    """
    entry = Window.partitionBy("list", "domain").orderBy("listed_at")
    return (
        events.where("domain is not null and listed_at is not null")
        .groupBy("list", F.lower("domain").alias("domain"), "listed_at")
        .agg(F.bool_and(F.col("action") == "add").alias("active"))
        .withColumn("valid_to", F.lead("listed_at").over(entry))
        .where("active")
        .select("list", "domain", F.col("listed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """``captures`` (with ``url, fetched_at``) plus ``host, blocked, blocked_by``.

    ``blocked_by`` names each list and domain that was active, as ``list:domain``, sorted.
    """
    named = captures.drop("host", "blocked", "blocked_by").withColumn("host", host_of(F.col("url")))
    moments = named.select("host", "fetched_at").where("host is not null and fetched_at is not null").distinct()
    at_fetch = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    verdicts = (
        moments.withColumn("domain", F.explode(covering_domains(F.col("host"))))
        .join(validity_intervals(events), "domain")
        .where(at_fetch)
        .groupBy("host", "fetched_at")
        .agg(F.array_sort(F.collect_set(F.concat_ws(":", "list", "domain"))).alias("blocked_by"))
    )
    return named.join(verdicts, ["host", "fetched_at"], "left").select(
        *(named[c] for c in named.columns), F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by"
    )
