"""Rows numbered or picked by a list of ids, and texts sent to Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeweave.operators.components import saved

_BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """`rows.mapInArrow` for rows with long texts: tasks get batches of a few MB instead of 10,000 rows of any size.

    Spark reads that bound from the session, so it is lowered there if it is larger.
    """
    conf = rows.sparkSession.conf
    if int(conf.get(_BATCH_SETTING, None) or _BATCH_BYTES + 1) > _BATCH_BYTES:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return rows.mapInArrow(function, schema)


#: The column that `with_row_numbers` adds.
ROW = "__row"


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """The rows with a number each, saved, so that rows with equal or missing ids can be told apart."""
    return saved(rows.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


#: An id table of at most so many rows (a few dozen MB in memory) goes to every task.
_BROADCAST_IDS = 1_000_000


def rows_with_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose key is in the one column of `ids`; a null finds nulls.

    Few ids are sent to the rows, so that wide rows aren't shuffled; many are joined.
    """
    ids = saved(ids.toDF("__wanted"), "wanted-ids")
    few = ids.count() <= _BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, rows[key].eqNullSafe(ids["__wanted"]), "left_semi")
