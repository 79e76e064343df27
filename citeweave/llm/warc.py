"""WARC archives without repeated payloads.

Headers (page id and payload digest) are shuffled by digest to find the first page of
each payload. Pages then meet that answer by digest and are written with fresh
headers: the first as a response, the others as revisits that refer to it and hold no
payload. Each record is a gzip member of its own, as readers of archives expect.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import text_blocks
from citeweave.llm.shared_files import new_file, shared_file

MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit if it refers to another page."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one record per page; returns the manifest, saved as `folder`/manifest.

    Of pages with equal payloads of at least `least_bytes`, the one with the smallest id
    is the response. Null payloads count as empty. Rows that repeat the first page's id are
    responses too; pages without an id are responses unless a page with an id has their payload.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    keyed = rows.withColumn("digest", F.unhex(F.sha1("html"))).withColumn("size", F.octet_length("html"))
    first = (
        keyed.where(F.col("size") >= least_bytes).groupBy("digest", "size")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").select("digest", "first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches, "html")
        block = next(blocks, None)
        if block is None:
            return
        records = size = 0
        with new_file(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz") as (path, out):
            while block is not None:
                for row in block.to_pylist():
                    refers_to = None if row["first"] == row["page_id"] else row["first"]
                    record = warc_record(row["page_id"], row["url"], row["html"].encode(), refers_to, date)
                    out.write(record)
                    records, size = records + 1, size + len(record)
                block = next(blocks, None)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64()), pa.array([size], pa.int64())], ["archive", "n_records", "n_bytes"])

    decided = keyed.join(first, "digest", "left").select("page_id", "url", "html", "first")
    decided.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def archive_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of each record of an archive, one at a time."""
    with shared_file(path) as file:
        data = file.read(_READ_BYTES)
        while data:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(member.decompress(data))
                data = member.unused_data or file.read(_READ_BYTES)
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
            headers = {name.lower(): value for name, _, value in lines}
            yield headers, rest[:int(headers["content-length"])]


def _page(reference: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", reference or "")
    return int(found[1]) if found else None


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Raises ValueError if a response's payload doesn't have the digest of its header.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows = []
                for headers, block in archive_records(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if headers["warc-type"] == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{path}: damaged payload of {headers['warc-record-id']}")
                    size = int(re.search(rb"(?i)\r\nContent-Length: (\d+)", http)[1])
                    rows.append((_page(headers["warc-record-id"]), size, digest, headers["warc-type"], _page(headers.get("warc-refers-to"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    tasks = max(1, manifest.count())
    return manifest.select("archive").repartition(tasks).mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
