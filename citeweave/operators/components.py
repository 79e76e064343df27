"""Connected components of a link table, and tables saved between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.sources.store import new_work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The table, written to the cluster's shared folder and read from there.

    Later steps start from its files, so a lost executor costs no more than the tasks it ran.
    """
    folder = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _is_empty(frame: DataFrame) -> bool:
    return not frame.limit(1).count()


def forest_roots(parents: DataFrame) -> DataFrame:
    """Point every node of a forest (node, root) at the top of its tree.

    A node has one row, whose root is smaller. Each step climbs three times as far as the one before.
    """
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        higher = parents.select("node", "root").join(up, "root", "left").join(up.toDF("above", "top"), "above", "left")
        parents = saved(higher.select("node", F.coalesce("top", "above", "root").alias("root"), F.col("top").isNotNull().alias("moved")), "component-roots")
        if _is_empty(parents.where("moved")):
            return parents.select("node", "root")


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for each node that is linked to a smaller one; root is the smallest node of its component.

    Each round hooks nodes to their smallest neighbour, contracts the trees that result and
    goes on with the links between different trees, which at least halves the trees that
    still have links. A node with very many links is only ever aggregated or joined.
    """
    left = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct(), "component-links")
    found = None
    while True:
        roots = forest_roots(left.groupBy("node").agg(F.min("root").alias("root")))
        if found is None:
            found = roots
        else:
            up = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            found = saved(found.join(up, "root", "left").select("node", F.coalesce("above", "root").alias("root")).unionByName(roots), "component-roots")
        low = roots.select(F.col("node").alias("root"), F.col("root").alias("low"))
        high = roots.select("node", F.col("root").alias("high"))
        ends = left.join(high, "node").join(low, "root", "left").select("high", F.coalesce("low", "root").alias("low"))
        left = saved(ends.where("high != low").select(F.greatest("high", "low").alias("node"), F.least("high", "low").alias("root")).distinct(), "component-links")
        if _is_empty(left):
            return found


def linked_holders(held: DataFrame, node: str, *key: str) -> DataFrame:
    """(node, root), as `component_roots`, where nodes that share a key are linked.

    All holders of a key are linked to the smallest one, so a key with very many holders costs one link each.
    """
    first = held.groupBy(*key).agg(F.min(node).alias("first"), F.max(node).alias("last")).where("first != last")
    return component_roots(held.join(first, list(key)), node, "first")
