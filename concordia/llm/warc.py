"""Web archives (WARC) written and read as streams of chunks.

A payload of any size travels as rows of record id and chunk number, so no task
holds a whole record: the writer compresses chunk after chunk into the archive,
and the reader returns chunks with the digest of all bytes up to their end. The
digest on a record's last chunk is that of the whole payload, and is checked
against the archive's own.

Of records with equal payloads one is stored as a response; the others are
revisits that refer to it. A null payload counts as empty. A record without an
id is stored and read back with a null id. An empty table gives no archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.components import saved
from concordia.session import new_work_path
from concordia.sources.tables import read_table

CHUNK_BYTES = 1 << 16
#: Payloads of fewer bytes are always stored, since a reference takes as much room.
MIN_REVISIT_BYTES = 0
RECORD_URI = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = (
    "record_id long, record_type string, refers_to long, chunk_no int, payload_bytes long, "
    "payload_digest string, last boolean"
)


def assign_types(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``record_type``, ``refers_to`` and the payload's size and SHA-1 to the records.

    ``records`` has ``record_id, uri, payload`` (binary). Among equal payloads
    of at least ``min_bytes`` bytes the largest id is the response. Only digests
    are grouped; the payloads are then moved once, by record id and digest, since an
id can occur with different payloads.
    """
    records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    records = records.withColumn("sha1", F.sha1("payload"))
    digests = records.select("record_id", F.octet_length("payload").alias("size"), "sha1")
    responses = digests.groupBy("sha1").agg(F.max("record_id").alias("response_id"))
    revisits = (
        digests.where(F.col("size") >= min_bytes)
        .join(responses, "sha1")
        .where(F.col("record_id") != F.col("response_id"))
        .select("record_id", "sha1", F.col("response_id").alias("refers_to"))
    )
    return records.join(revisits.distinct(), ["record_id", "sha1"], "left").select(
        "record_id",
        "uri",
        "payload",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.unhex("sha1").alias("sha1"),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each record's payload, in order; revisits have one empty chunk."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(body) - 1, F.lit(0)), F.lit(chunk_bytes))
    return (
        records.withColumn("payload", body)
        .select("*", F.posexplode(starts).alias("chunk_no", "_start"))
        .withColumn("data", F.expr(f"substring(payload, _start + 1, {chunk_bytes})"))
        .drop("payload", "_start")
    )


def _head(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    )
    stored = row["payload_bytes"] if row["record_type"] == "response" else 0
    digest = base64.b32encode(row["sha1"]).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <{RECORD_URI}{'' if row['record_id'] is None else row['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + stored}",
    ]
    if row["uri"]:
        lines.append("WARC-Target-URI: " + "".join(row["uri"].splitlines()))
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Refers-To: <{RECORD_URI}{row['refers_to']}>")
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Writes one ``.warc.gz`` file per partition into ``folder``; returns ``file, records``.

    A record's chunks must follow each other in one partition. Each record is a
    gzip member of its own. A task that is run again writes another file; only
    the files of the returned table, which is written too, count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        records, member = 0, None
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk_no"] == 0:
                        if member:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                        member = zlib.compressobj(level=1, wbits=31)
                        out.write(member.compress(_head(row, date)))
                        records += 1
                    out.write(member.compress(row["data"]))
            if member:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})

    return saved(chunks.mapInArrow(write, "file string, records long"), "archives")


def read_records(stream: gzip.GzipFile, chunk_bytes: int) -> Iterator[dict]:
    """The chunks of all records of one archive, as rows of CHUNK_SCHEMA and their ``data``."""
    while version := stream.readline():
        if not version.strip():
            continue
        head = _fields(stream)
        http_start = stream.tell()
        stream.readline()
        http = _fields(stream)
        left = int(head["content-length"]) - (stream.tell() - http_start)
        row = {
            "record_id": _id(head["warc-record-id"]),
            "record_type": head["warc-type"],
            "refers_to": _id(head.get("warc-refers-to", "<>")),
        }
        stated = head["warc-payload-digest"].removeprefix("sha1:")
        if row["record_type"] == "revisit":
            size = int(http["content-length"])
            yield row | _chunk(0, size, stated, True, b"")
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            if left and not data:
                raise EOFError(f"record {row['record_id']} is cut off")
            digest.update(data)
            done, left = done + len(data), left - len(data)
            so_far = base64.b32encode(digest.digest()).decode()
            if not left and so_far != stated:
                raise ValueError(f"record {row['record_id']} does not match its digest")
            yield row | _chunk(number, done, so_far, not left, data)
            number += 1
            if not left:
                break


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    fields = {}
    while line := stream.readline().decode().strip():
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _id(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(RECORD_URI)
    return int(number) if number else None


def _chunk(number: int, size: int, digest: str, last: bool, data: bytes) -> dict:
    return {
        "chunk_no": number, "payload_bytes": size, "payload_digest": digest, "last": last, "data": data
    }


def read_archives(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """The chunk table of the archives named in ``file``; each file is read by one task.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of
    the chunk. Without ``with_data`` payloads are read and checked, not returned.
    """
    schema = CHUNK_SCHEMA + (", data binary" if with_data else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, path = FileSystem.from_uri(uri)
                with store.open_input_stream(path, compression=None) as raw:
                    rows = []
                    for row in read_records(gzip.GzipFile(fileobj=raw), chunk_bytes):
                        if not with_data:
                            del row["data"]
                        rows.append(row)
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    kinds |= {"boolean": pa.bool_(), "binary": pa.binary()}
    arrow_schema = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))])
    files = archives.where(F.col("records") > 0).select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and returns each record's facts."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"),
        F.col("url").alias("uri"),
        F.encode("html", "UTF-8").alias("payload"),
    )
    archives = write_archives(chunk_records(assign_types(pages)), new_work_path(spark, "warc"))
    return (
        read_archives(archives, with_data=False)
        .where("last")
        .select(
            F.col("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
    )
