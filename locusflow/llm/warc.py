"""WARC archives in which equal payloads are stored once.

Pages with the same payload become one ``response`` record and ``revisit``
records that refer to it.  Only headers are shuffled to find them.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.files import open_folder
from locusflow.llm.tables import stored
from locusflow.session import job_dir

#: Smaller payloads are stored again each time: a reference would save nothing.
LEAST_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
#: Bytes of payload handed on at once by the reader.
PART_BYTES = 1 << 23


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``(page_id, payload_digest, refers_to)`` of the pages whose payload another page stores.

    Of pages with equal payloads the one with the largest ``page_id`` keeps it.
    """
    headers = pages.select(
        "page_id", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").alias("payload_bytes")
    ).where(F.col("payload_bytes") >= least_bytes)
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (
        headers.join(originals.where("n > 1").drop("n"), "payload_digest")
        .where("page_id <> refers_to")
        .select("page_id", "payload_digest", "refers_to")
        .distinct()
    )


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response header in front of its payload; revisits leave the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = " ".join((url or "").split()) or f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    block = http + payload if refers_to is None else http
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as compressed WARC files below ``folder``.

    A null page counts as empty; other columns are ignored.  Returns the files
    as ``(file, records)``.  Files are named by task attempt, and only those of
    attempts that succeeded are returned.
    """
    found = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    revisits = resolve_revisits(found, least_bytes)
    headed = found.withColumn("payload_digest", F.sha1("payload")).join(revisits, ["page_id", "payload_digest"], "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, records, out = TaskContext.get(), 0, None
        files, path = open_folder(folder)
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                out.write(gzip.compress(record(page_id, url, payload, digest, refers_to, date), 1, mtime=0))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    rows = headed.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return stored(rows.mapInArrow(write, "file string, records long"), "warc_files")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records of the archives listed in ``files``: ``RECORDS``.

    ``payload`` is null for revisits; their size and digest are those of the
    full payload, and ``refers_to`` is the page that has it.
    """
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        rows, size = [], 0
        source, path = open_folder(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with source.open_input_stream(f"{path}/{name}", compression=None) as packed, gzip.open(packed) as stream:
                for fields, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    rows.append({
                        "page_id": number(fields["warc-record-id"]), "url": fields["warc-target-uri"],
                        "record_type": fields["warc-type"], "payload_bytes": int(http.rpartition(b":")[2]),
                        "payload_digest": base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex(),
                        "refers_to": number(fields["warc-refers-to"]) if revisit else None,
                        "payload": None if revisit else payload,
                    })
                    size += len(payload)
                    if size > PART_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file").repartition(n, "file").mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as archives (to a new shared folder by default) and return the records read back."""
    folder = folder or job_dir(spark, "warc")
    return read_archives(write_archives(pages, folder), folder)
