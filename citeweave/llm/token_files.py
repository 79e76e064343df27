"""Token ids as binary records, with an index for reading them in any order.

A record file frames each document:

    8 bytes   length of the data, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    data      document id (8 bytes), then its token ids (2 bytes each; 4 if the vocabulary needs them)
    4 bytes   masked CRC-32 of the data

The index file beside it holds, per record, its document id, position in the file and
number of ids as three 8-byte integers. The manifest has one row per pair of files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.batches import text_blocks
from citeweave.llm.components import map_texts
from citeweave.llm.shared_files import new_file, shared_file
from citeweave.llm.tokens import part_encoder

MANIFEST_SCHEMA = "part int, records string, positions string, n_records bigint, n_tokens bigint, width int"
_READ_BYTES = 4 << 20


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that checksums of data that hold checksums stay sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    """One record: the data between its length and checksums."""
    size = struct.pack("<Q", len(data))
    return b"".join((size, struct.pack("<I", masked_crc(size)), data, struct.pack("<I", masked_crc(data))))


def unframed(buffer: memoryview, at: int) -> tuple[memoryview, int] | None:
    """The data of the record at a position and where the next begins; None if the buffer ends before.

    Raises ValueError for a record whose checksums differ.
    """
    if at + 12 > len(buffer):
        return None
    size, crc = struct.unpack_from("<QI", buffer, at)
    if crc != masked_crc(buffer[at:at + 8]):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + size
    if end + 4 > len(buffer):
        return None
    data = buffer[at + 12:end]
    if struct.unpack_from("<I", buffer, end)[0] != masked_crc(data):
        raise ValueError(f"damaged record at byte {at}")
    return data, end + 4


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, wide: bool = False,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them in ascending id order; returns the manifest, saved as `folder`/manifest.

    Null and empty texts are written as their end id alone; null ids come first, as -1;
    repeated rows are written each time. `wide` takes 4 bytes per id, for vocabularies of over 65,536.
    """
    width = 4 if wide else 2

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, index, tokens, at = TaskContext.get().partitionId(), [], 0, 0
        blocks = text_blocks(batches, "text")
        first = next(blocks, None)
        if first is None:
            return
        with part_encoder(tokenizer) as encoder, new_file(folder, f"tokens-{part:06d}", ".records") as (records, out):
            for block in (b for bs in ([first], blocks) for b in bs):
                ids, ends = encoder.encode(block.column("text"))
                for doc, low, high in zip(block.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    record = framed(struct.pack("<q", doc) + np.append(ids[low:high], end_id).astype(f"<u{width}").tobytes())
                    out.write(record)
                    index.append((doc, at, high - low + 1))
                    at, tokens = at + len(record), tokens + high - low + 1
        with new_file(folder, f"tokens-{part:06d}", ".index") as (positions, out):
            out.write(np.array(index, "<i8").tobytes())
        row = {"part": part, "records": records, "positions": positions, "n_records": len(index), "n_tokens": tokens, "width": width}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("records", pa.string()), ("positions", pa.string()),
                                                           ("n_records", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]))

    ordered = (
        docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-1)).alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    map_texts(ordered, write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def records_of(path: str, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The document id and token ids of each record of a file, in order; the file is read in bounded steps."""
    with shared_file(path) as file:
        rest, size = b"", file.size()
        while file.tell() < size:
            buffer, at = memoryview(rest + file.read(max(_READ_BYTES, len(rest)))), 0
            while found := unframed(buffer, at):
                data, at = found
                yield struct.unpack_from("<q", data)[0], np.frombuffer(data[8:], f"<u{width}")
            rest = bytes(buffer[at:])
        if rest:
            raise ValueError(f"{path} ends within a record")


def records_at(records: str, positions: str, width: int, rows: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Single records by their row in the index, in any order, as a shuffling loader reads them."""
    with shared_file(positions) as file:
        table = np.frombuffer(file.read(), "<i8").reshape(-1, 3)
    with shared_file(records) as file:
        for row in rows:
            _, at, tokens = table[row].tolist()
            file.seek(at)
            data, _ = unframed(memoryview(file.read(16 + 8 + tokens * width)), 0)
            yield struct.unpack_from("<q", data)[0], np.frombuffer(data[8:], f"<u{width}")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per record, in terms of the whole corpus: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all earlier documents; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["before"], []
                for doc, ids in records_of(file["records"], file["width"]):
                    rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    tasks = max(1, manifest.count())
    return files.select("records", "width", "before").repartition(tasks).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
