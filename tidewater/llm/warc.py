"""Web archives: write pages as WARC records and read them back.

Each record is a gzip member of its own, so a reader can start at any record.
Pages with equal content are stored once; the others are short ``revisit``
records that refer to it. The reader goes through an archive from start to end,
inflating a piece at a time, takes each record by its stated length and checks
its digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.session import new_work_dir

#: Shorter payloads are stored again each time: a revisit record would save nothing.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": sha1(payload),
        "WARC-Block-Digest": sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as archives below ``folder``, a place that all executors reach.

    Returns the list of complete archives: ``path, records``. Of pages with
    equal content of ``REVISIT_BYTES`` or more, the one with the largest
    ``page_id`` is the response that the others refer to. A null ``html`` is an
    empty page. Every row has a record, also where rows repeat an id. A task that is repeated writes new files, and the list names
    those of the attempt that counted.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.where("page_id IS NOT NULL").where(F.octet_length(payload) >= REVISIT_BYTES)
    digests = stored(known.select("page_id", F.sha2(payload, 256).alias("digest")), "page-digests")
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    again = digests.join(stored(groups, "page-groups"), "digest").where("page_id < refers_to").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        out, name, size, done = None, "", 0, []
        for batch in batches:
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    done.append([f"{folder}/{name}", 0])
                record = _record(page, url, (html or "").encode(), refers_to, date)
                out.write(record)
                size += len(record)
                done[-1][1] += 1
        if out:
            out.close()
        paths, counts = zip(*done) if done else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], names=["path", "records"])

    digest = F.when(F.octet_length(payload) >= REVISIT_BYTES, F.sha2(payload, 256)).alias("digest")
    rows = pages.select("page_id", "url", "html", digest).join(again.select("page_id", "digest", "refers_to"), ["page_id", "digest"], "left")
    rows = rows.select("page_id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, in order.

    Raises ``ValueError`` where a record is cut short, has another length than
    it says or does not match its digest.
    """
    rest = stream.read(READ_BYTES)
    while rest:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data if member.eof else stream.read(READ_BYTES)
        rest = rest or stream.read(READ_BYTES)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers.get("Content-Length", -1))
        block = body[:length]
        if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
            raise ValueError(f"the length of {headers.get('WARC-Record-ID')} is wrong")
        if headers["WARC-Block-Digest"] != "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode():
            raise ValueError(f"the content of {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block


RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``path``; sizes and digests are those of the full page."""

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _file_system(path)
                rows = []
                with system.open_input_stream(name, compression=None) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                        kind = headers["WARC-Type"]
                        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
                            raise ValueError(f"the page in {headers['WARC-Record-ID']} is damaged")
                        rows.append((page(headers["WARC-Record-ID"]), size, digest.hex(), kind, page(headers.get("WARC-Refers-To")), headers.get("WARC-Target-URI")))
                        if len(rows) == 10_000:
                            yield _rows(rows)
                            rows = []
                yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        fields = [f.split() for f in RECORDS.split(", ")]
        values = zip(*rows) if rows else [[]] * len(fields)
        kinds = [pa.int64() if kind == "long" else pa.string() for _, kind in fields]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=[name for name, _ in fields])

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_work_dir(spark, "warc")))


PAGE_RECORDS_EXPECTED_SQL = """
WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload, strlen(coalesce(html, '')) AS payload_bytes FROM pages
), newest AS (
  SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload) ELSE page_id END AS response FROM payloads
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN response = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN response <> page_id THEN response END AS refers_to
FROM newest
"""
