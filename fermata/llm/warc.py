"""WARC archives: write pages, normalise monolithic gzip files, read records back by offset.

Crawlers often compress an archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a stream once, writes every record as a gzip member of its own and puts an
offset index beside the archive. Any record can then be read alone, and reading spreads over tasks.

Of records with equal payloads one is a response and the others revisit it: they keep their headers
and refer to the response instead of repeating the payload.

Files go to the shared scratch folder through Arrow's file systems, under names unique to the task
attempt. Tables written by Spark list the files of successful attempts only, so a lost executor
leaves at most unlisted files.

Nulls and odd rows: null html is an empty payload; null ids and addresses are left out of the
headers and come back as null. Repeated rows get records of their own. An empty table gives an
empty result. Other columns are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.tables import pages, written
from fermata.sources.tables import shared_scratch

ARCHIVE_BYTES = 128 << 20
COPY_BYTES = 1 << 20


def opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One uncompressed record; with ``refers_to`` a revisit, whose payload is left out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Page-ID": page_id,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To-Page": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Raw header block and its fields; empty at the end of the stream."""
    raw = line = stream.readline()
    while line.strip():
        raw += (line := stream.readline())
    fields = (x.split(":", 1) for x in raw.decode().splitlines()[1:] if ":" in x)
    return raw, {k.strip().lower(): v.strip() for k, v in fields}


def normalise(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str]]:
    """Rewrite a gzip stream with one member per record; yields ``offset, length, record_id``.

    Records pass in pieces, so a huge one takes no more memory than a small one.
    """
    at = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            head, fields = read_head(stream)
            if not head:
                return
            member = zlib.compressobj(6, wbits=31)
            size = target.write(member.compress(head))
            left = int(fields["content-length"]) + 4
            while left:
                piece = stream.read(min(left, COPY_BYTES))
                if not piece:
                    raise EOFError(f"the record at {at} ends early")
                size += target.write(member.compress(piece))
                left -= len(piece)
            size += target.write(member.flush())
            yield at, size, fields["warc-record-id"]
            at += size


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` to monolithic archives; returns their paths."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, root = opened(folder)
        system.create_dir(root)
        names, out, size = [], None, 0
        for batch in batches:
            for page_id, url, html, refers_to, revisits in batch.itertuples(index=False, name=None):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    out, size = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, filename="", mtime=0), 0
                record = warc_record(page_id, url, (html or "").encode(), refers_to if revisits else None, date)
                size += out.write(record)
                if size >= archive_bytes:
                    out.close()
                    file.close()
                    out = None
        if out is not None:
            out.close()
            file.close()
        if names:
            yield pd.DataFrame({"archive": [f"{folder}/{n}" for n in names]})

    columns = [F.col(c).cast("string").alias(c) for c in ("page_id", "url", "html", "refers_to")]
    return written(records.select(*columns, "revisits").mapInPandas(write, "archive string"), "warc-archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive and write its index beside it; returns ``archive, offset, length``."""

    def rewrite(batches):
        for batch in batches:
            for archive in batch["archive"]:
                system, source = opened(archive)
                target_system, root = opened(folder)
                target_system.create_dir(root)
                name = f"{uuid.uuid4().hex}.warc.gz"
                with (
                    system.open_input_stream(source, compression=None) as old,
                    target_system.open_output_stream(f"{root}/{name}", compression=None) as new,
                ):
                    index = pd.DataFrame(normalise(old, new), columns=["offset", "length", "record_id"])
                with target_system.open_output_stream(f"{root}/{name}.idx", compression=None) as sidecar:
                    sidecar.write(index.to_csv(sep=" ", index=False, header=False).encode())
                yield index.assign(archive=f"{folder}/{name}")[["archive", "offset", "length"]]

    spread = archives.repartition(max(archives.count(), 1))
    return written(spread.mapInPandas(rewrite, "archive string, offset long, length long"), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record by its offset; payload size and digest come from the archive."""

    def read(batches):
        for batch in batches:
            for archive, members in batch.groupby("archive", sort=False):
                system, path = opened(archive)
                rows = []
                with system.open_input_file(path) as file:
                    for offset, length in zip(members["offset"], members["length"]):
                        file.seek(offset)
                        record = gzip.decompress(file.read(length))
                        head, _, rest = record.partition(b"\r\n\r\n")
                        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                        size, digest = len(payload), payload_digest(payload)
                        if fields["WARC-Type"] == "revisit":
                            size = int(http.rpartition(b"Content-Length: ")[2])
                            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        elif fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append((
                            fields.get("WARC-Page-ID"), size, digest, fields["WARC-Type"], fields.get("WARC-Refers-To-Page")
                        ))
                yield pd.DataFrame(rows, columns=names, dtype=object)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return index.mapInPandas(read, schema)


def with_revisits(source: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to, revisits``: the largest page id of equal payloads is their response."""
    html = F.coalesce("html", F.lit(""))
    located = source.select(
        "page_id", "url", "html",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    digests = located.select(
        "page_id", "file", "row", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")
    ).where(F.col("size") >= min_bytes)
    latest = F.max(F.struct("page_id", "file", "row")).alias("latest")
    responses = digests.groupBy("digest").agg(latest, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = digests.join(responses, "digest").where(
        (F.col("file") != F.col("latest.file")) | (F.col("row") != F.col("latest.row"))
    ).select("file", "row", F.col("latest.page_id").alias("refers_to"), F.lit(True).alias("revisits"))
    return located.join(revisits, ["file", "row"], "left").select(
        "page_id", "url", "html", "refers_to", F.coalesce("revisits", F.lit(False)).alias("revisits")
    )


def archive_pages(source: DataFrame, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write all pages as WARC records, normalise the archives and read them back."""
    folder = shared_scratch(source.sparkSession, "warc")
    archives = write_archives(with_revisits(source, min_bytes), f"{folder}/monolithic", archive_bytes)
    records = read_records(normalise_archives(archives, f"{folder}/records"))
    id_type = source.schema["page_id"].dataType
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def run_warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from its WARC record."""
    return archive_pages(pages(spark, data_dir))
