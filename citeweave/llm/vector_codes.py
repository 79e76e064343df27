"""Compression of vectors to short codes: one codebook per part of the vector, searched by equal averages.

All arithmetic is on whole numbers, so codes, errors and codebooks are the same on every
run and every cluster. The nearest entry is found by component sums: the squared gap
of two sums, divided by the dimension, never exceeds the squared distance. So the
search goes outward from a part's own sum and ends once that bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from citeweave.llm.looked_up import looked_up
from citeweave.operators.components import saved

_BLOCK = 1 << 20  # components that a task works on at once
_LONGEST = (1 << 63) - 1


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part (one per row), its nearest entry and the squared distance; ties go to the lower index."""
    n, width = parts.shape
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums, sums = entries.sum(axis=1)[order], parts.sum(axis=1)
    above = np.searchsorted(entry_sums, sums)
    below = above - 1
    best, code = np.full(n, np.iinfo(np.int64).max), np.full(n, len(entries))
    rows = np.arange(n)
    far = np.iinfo(np.int64).max
    while len(rows):
        low, high = below[rows], above[rows]
        gap_low = np.where(low >= 0, sums[rows] - entry_sums[np.maximum(low, 0)], far)
        gap_high = np.where(high < len(entries), entry_sums[np.minimum(high, len(entries) - 1)] - sums[rows], far)
        gap = np.minimum(gap_low, gap_high)
        first = best[rows] == far
        open_ = (gap < far) & (first | (np.where(gap < far, gap, 0) ** 2 <= np.where(first, 0, best[rows]) * width))
        rows, down = rows[open_], (gap_low <= gap_high)[open_]
        entry = order[np.where(down, low[open_], high[open_])]
        below[rows] -= down
        above[rows] += ~down
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < code[rows]))
        best[rows[better]], code[rows[better]] = distance[better], entry[better]
    return code, best


def _whole_numbers(vectors: DataFrame, width: int, limit: int, scale: int) -> DataFrame:
    """(vec_id, label, vector): the scaled and floored components of vectors that have only finite ones."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _BLOCK // width)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                kept = np.isfinite(x).all(axis=1)
                numbers = np.clip(np.floor(x[kept] * scale), -limit, limit).astype("<i4")
                rows = batch.select(["vec_id", "label"]).filter(pa.array(kept))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([v.tobytes() for v in numbers], pa.binary())], ["vec_id", "label", "vector"])

    schema = StructType([vectors.schema["vec_id"], vectors.schema["label"], StructField("vector", BinaryType())])
    return vectors.where(F.size("vector") == width).mapInArrow(convert, schema)


def _numbers(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a column as (vector, part, component), with zeros after the last one where parts would differ in width."""
    x = np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, max(1, _BLOCK // width)):
            yield batch.slice(at, max(1, _BLOCK // width))


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """Each entry replaced by the floored mean of its nearest parts; unused ones stay."""
    parts, entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, size + 1), np.int64)
        for block in _blocks(batches, width):
            x = _numbers(block.column("vector"), parts)
            for p in range(parts):
                code, _ = nearest_entries(x[:, p], codebooks[p])
                np.add.at(totals[p, :, :size], code, x[:, p])
                totals[p, :, size] += np.bincount(code, minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    totals = np.zeros(parts * entries * (size + 1), np.int64)
    for row in vectors.select("vector").mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect():  # one row per number in the codebooks
        totals[row["place"]] = row["total"]
    totals = totals.reshape(parts, entries, size + 1)
    count = totals[:, :, size:]
    return np.where(count > 0, totals[:, :, :size] // np.maximum(count, 1), codebooks)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: vec_id, code, error, label_error and codebooks_sha256.

    Components are multiplied by `scale` and floored. Codebooks start from the vectors with the
    smallest ids and are refined in `rounds`. The code has two hex digits per part.
    `label_error` adds up the errors of all vectors with an equal label (nulls are equal);
    it is null if it doesn't fit a long. The digest covers all final codebooks.

    Vectors that are null or hold null or non-finite components are left out, and so are those of
    another length than most. If the length isn't a multiple of `parts`, zeros are added. Components are held
    to a range (for 8 by 8 components, 32,768 before scaling) within which all distances fit a long.
    Fewer ids than `entries` give smaller codebooks; of rows that repeat an id, the
    smallest vector starts an entry, and all get codes; a null id ranks last. Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where("vector is not null and size(vector) > 0")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    result = StructType([vectors.schema[vec_id], StructField("code", StringType()), StructField("error", LongType()), StructField("label_error", LongType()), StructField("codebooks_sha256", StringType())])
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    width = lengths["width"]
    kept = saved(_whole_numbers(rows, width, (1 << 30) // -(-width // parts), scale), "whole-numbers")
    ids = kept.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(entries)
    first = kept.join(F.broadcast(ids), kept["vec_id"].eqNullSafe(ids["vec_id"]), "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    seeds = [r["vector"] for r in first.orderBy(F.col("vec_id").asc_nulls_last()).collect()]  # at most `entries` rows
    if not seeds:
        return vectors.sparkSession.createDataFrame([], result)
    codebooks = _numbers(pa.array([bytes(s) for s in seeds], pa.binary()), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _next_codebooks(kept, codebooks, width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, width):
            x = _numbers(block.column("vector"), parts)
            found = [nearest_entries(x[:, p], codebooks[p]) for p in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), block.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    schema = StructType([kept.schema["vec_id"], kept.schema["label"], result["code"], result["error"]])
    coded = saved(kept.mapInArrow(encode, schema), "vector-codes")
    total = F.sum(F.col("error").cast("decimal(38,0)"))
    by_label = coded.groupBy("label").agg(F.when(total <= F.lit(_LONGEST).cast("decimal(38,0)"), total).cast("long").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return looked_up(coded, by_label, ["label"]).select(F.col("vec_id").alias(vec_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
