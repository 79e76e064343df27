"""Left joins to a table with one row per key, where any key may hold a large share of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.components import saved

_FEW = 200_000  # a table of so many narrow rows (some MB) goes to every task
_SHARES = 1000  # a key is heavy if it holds more than this part of the rows, so at most so many are


def _joined(rows: DataFrame, table: DataFrame, keys: list[str], how: str) -> DataFrame:
    other = table.toDF(*[f"__{c}" if c in keys else c for c in table.columns])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return rows.join(F.broadcast(other) if how.startswith("small ") else other, same, how.removeprefix("small ")).drop(*[f"__{k}" for k in keys])


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], few: int = _FEW) -> DataFrame:
    """The rows with the other columns of `table`, which has one row per key; nulls find nulls, and no match gives nulls.

    A small table is sent to the rows. Of a larger one, only the rows of heavy keys are,
    and the other rows are joined by key.
    """
    table = saved(table, "lookup-table")
    if table.count() <= few:
        return _joined(rows, table, keys, "small left")
    counts = saved(rows.groupBy(*keys).count(), "key-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    heavy = saved(counts.where(F.col("count") * _SHARES > total).select(*keys), "heavy-keys")
    of_heavy = _joined(table, heavy, keys, "small left_semi")
    often = _joined(_joined(rows, heavy, keys, "small left_semi"), of_heavy, keys, "small left")
    return often.unionByName(_joined(_joined(rows, heavy, keys, "small left_anti"), table, keys, "left"))
