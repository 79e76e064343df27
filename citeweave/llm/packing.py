"""Best-fit packing of token sequences, planned on the histogram of their lengths.

1. Tasks encode whole texts and cut only documents longer than a sequence.
2. The number of pieces of each length (one row per length) goes to the driver. It
   enumerates patterns of up to three lengths that fill a sequence exactly, fits how
   often to repeat each by non-negative least squares, rounds down, and packs what
   is left by best fit. All of that works on counts, so its cost depends on the
   sequence length only.
3. Each piece gets a rank among those of its length, which says the place in the
   plan that it takes. Tasks look places up by binary search; no documents are
   grouped, so a very common length costs no more than a rare one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.batches import text_blocks
from citeweave.llm.components import map_texts
from citeweave.llm.tokens import part_encoder
from citeweave.sources.store import new_work_dir

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, task_rank bigint"
PLACED_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document of at most `size` ids; `end_id` closes each document.

    Only longer documents are cut: all pieces hold `size` ids, but for a shorter first
    one. `task` and `task_rank` number the pieces of one length within their task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        with part_encoder(tokenizer) as encoder:
            for block in text_blocks(batches, "text"):
                ids, at = encoder.encode(block.column("text"))
                rows = []
                for doc, low, high in zip(block.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                    own = np.append(ids[low:high], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(own) % size or size, len(own) + 1, size)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, piece, start, stop - start, zlib.crc32(own[start:stop].tobytes()), task, int(seen[stop - start])))
                        seen[stop - start] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"],
                )

    return map_texts(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")), encode, PIECE_SCHEMA)


def full_patterns(size: int) -> np.ndarray:
    """All ways to fill a sequence with one, two or three lengths, each ascending and padded with zeros in front."""
    first, second = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    third = size - first - second
    ok = (first <= second) & (second <= third) & ((first > 0) | (second > 0) | (third == size)) & ((first == 0) | (second > 0))
    return np.stack([first[ok], second[ok], third[ok]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose patterns come closest to the histogram in squares.

    Coordinate descent: each step takes the pattern that lowers the error most and
    solves for its count. It starts from zero, so few patterns are used.
    """
    left = histogram.astype(float).copy()
    left[0] = 0.0
    repeats = np.zeros(len(patterns))
    weight = np.zeros(len(patterns))
    for a in range(3):
        for b in range(3):
            weight += (patterns[:, a] == patterns[:, b]) & (patterns[:, a] > 0)
    for _ in range(3 * len(histogram)):
        step = np.maximum((left[patterns[:, 0]] + left[patterns[:, 1]] + left[patterns[:, 2]]) / weight, -repeats)
        best = int(np.argmax(step * step * weight))
        if abs(step[best]) < 0.5:
            break
        repeats[best] += step[best]
        np.subtract.at(left, patterns[best], step[best])
        left[0] = 0.0
    return repeats


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a sequence) and how many sequences follow each; all pieces are placed."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns, plan = full_patterns(size), []
    repeats = fit_repeats(patterns, left)
    for k in np.argsort(-repeats, kind="stable")[: int((repeats >= 1).sum())].tolist():
        lengths, needed = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        n = int(min(int(repeats[k]), (left[lengths] // needed).min()))
        if n:
            left[lengths] -= n * needed
            plan.append((tuple(int(x) for x in patterns[k] if x), n))
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, on counts: sequences that hold the same lengths are one group."""
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []

    def put(space: int, lengths: tuple[int, ...], n: int) -> None:
        if space not in groups:
            groups[space] = []
            insort(spaces, space)
        groups[space].append((lengths, n))

    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            k = bisect_left(spaces, length)
            if k == len(spaces):
                each = min(n, size // length)
                put(size - each * length, (length,) * each, n // each)
                n %= each
                continue
            space = spaces[k]
            lengths, there = groups[space].pop()
            if not groups[space]:
                del groups[space], spaces[k]
            taken = min(n, there)
            if taken < there:
                put(space, lengths, there - taken)
            put(space - length, (*lengths, length), taken)
            n -= taken
    return [group for space in spaces for group in groups[space]]


def _places(plan: list[tuple[tuple[int, ...], int]], size: int) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: the ranks that take each place of a pattern."""
    used, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rows.append((length, int(used[length]), sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most `size` ids, one row per piece.

    Null and empty texts are packed as their end id alone; repeated rows are packed
    each time; other columns are ignored; an empty table gives no rows. Within a
    sequence, offsets have no gaps.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer, size, end_id, doc_id, text).write.parquet(folder)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(folder)
    by_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    places = _places(plan_sequences(counts, size), size)
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            found = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1] if batch.num_rows else places[:0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = pieces.join(first_ranks, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_rank") + F.col("task_rank")).alias("rank"))
    return ranked.mapInArrow(place, PLACED_SCHEMA)
