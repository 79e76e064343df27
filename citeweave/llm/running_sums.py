"""Sums over all rows before each one, in a sorted table of any size.

The table is sorted across all tasks, each task adds up its own rows, and one row per
task tells what the tasks before it held. So no group is ever sorted or summed in
one task, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from citeweave.operators.components import saved

#: Sums are taken modulo this number: smaller ones are exact, and sums of hashes wrap around.
MODULUS = 1 << 62


def sums_before(starts: np.ndarray, values: np.ndarray, carried: np.uint64) -> np.ndarray:
    """For each row, the sum of the rows before it back to the last start; `carried` is added up to the first start."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values.view(np.uint64))))
    start = np.maximum.accumulate(np.where(starts, np.arange(len(values)), -1))
    return total[:-1] - np.where(start < 0, np.uint64(0) - carried, total[np.maximum(start, 0)])


def running_sums(rows: DataFrame, within: list[str], order: list[str | Column], columns: list[str]) -> DataFrame:
    """The rows with a column `before_<name>` per name: its sum over the earlier rows with equal `within` columns.

    `order` should tell rows of a group apart, as rows that it can't tell apart end up in
    one task. The summed columns are longs without nulls. An empty table gives no rows.
    """
    nulls = [F.col(c).isNull() for c in within]
    keyed = rows.withColumn("__group", F.xxhash64(*nulls, *within) if within else F.lit(0).cast("long"))
    added = [StructField(f"before_{c}", LongType()) for c in columns]
    schema = StructType([*keyed.schema.fields, *added, StructField("__task", IntegerType()), StructField("__at", LongType()), StructField("__opening", BooleanType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at, last, opening = TaskContext.get().partitionId(), 0, None, True
        carried = [np.uint64(0)] * len(columns)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            group = batch.column("__group").to_numpy()
            starts = np.concatenate(([last is not None and group[0] != last], group[1:] != group[:-1]))
            found = []
            for k, name in enumerate(columns):
                values = batch.column(name).to_numpy()
                before = sums_before(starts, values, carried[k])
                carried[k] = before[-1] + values[-1:].view(np.uint64)[0]
                found.append(pa.array((before & np.uint64(MODULUS - 1)).view(np.int64)))
            first = (np.cumsum(starts) == 0) & opening
            opening, last = bool(first[-1]), group[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *found, pa.array(np.full(n, task, np.int32)), pa.array(np.arange(at, at + n)), pa.array(first)], schema.names)
            at += n

    local = saved(keyed.orderBy(*[F.col(c).asc_nulls_first() for c in within], *order).mapInArrow(add, schema), "running-sums")
    after = [F.max_by(F.pmod(F.col(f"before_{c}") + F.pmod(c, F.lit(MODULUS)), F.lit(MODULUS)), "__at").alias(f"after_{c}") for c in columns]
    tasks = local.groupBy("__task").agg(
        F.min_by("__group", "__at").alias("first"), F.max_by("__group", "__at").alias("last"), F.bool_and("__opening").alias("one_group"), *after
    ).orderBy("__task").collect()  # one row per task
    carries, previous, left = [], None, [0] * len(columns)
    for t in tasks:
        carry = left if previous == t["first"] else [0] * len(columns)
        carries.append((t["__task"], *carry))
        left = [(t[f"after_{c}"] + (x if t["one_group"] else 0)) % MODULUS for c, x in zip(columns, carry, strict=True)]
        previous = t["last"]
    carried = rows.sparkSession.createDataFrame(carries, "__task int, " + ", ".join(f"__carried_{c} bigint" for c in columns))
    whole = [
        F.when(F.col("__opening"), F.pmod(F.col(f"before_{c}") + F.col(f"__carried_{c}"), F.lit(MODULUS))).otherwise(F.col(f"before_{c}")).alias(f"before_{c}")
        for c in columns
    ]
    return local.join(F.broadcast(carried), "__task").select(*rows.columns, *whole)
