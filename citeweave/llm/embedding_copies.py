"""Near-duplicate embeddings, found by searching a pruned neighbour graph.

Vectors are dealt to the shards of their nearest cluster centres, several each, so
that shards overlap. No two centres are within link range, so that a dense group stays
in few shards however large it is. Every shard builds a flat graph: robust pruning keeps, of a
vector's nearest neighbours, those that no kept one is much closer to. The adjacency
lists of a vector from all its shards are united. Then every vector searches the
graph, greedily from the shard's medoids and from itself, and goes on from all
vectors in range until none is new. Each link is checked by its cosine in double
precision and counted in one shard only. A sample of vectors is compared with all
others to audit the recall; if it is too low, the search repeats with more overlap,
and if the most overlap is not enough, all vectors are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.components import component_roots, saved

SHARD_ROWS = 2048
_MOST_SHARDS = 1024
_MOST_OVERLAP = 24
_MOST_AUDITED = 32768
_NEAR, _DEGREE, _FAR_LINKS, _STRETCH = 48, 24, 4, 1.2
_MEDOIDS, _BEAM = 8, 4


def unit_rows(data: list[bytes] | pd.Series) -> np.ndarray:
    """Vectors of length 1 in double precision, one per row."""
    x = np.frombuffer(b"".join(data), "<f8").reshape(len(data), -1) if len(data) else np.empty((0, 1))
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(rows: DataFrame) -> DataFrame:
    """(vec_id, vector as bytes) of the vectors that have a direction: no nulls, only finite components, not all zero."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
                if values.is_valid and len(values.values) and not values.values.null_count:
                    x = values.values.to_numpy(zero_copy_only=False).astype("<f8") + 0.0
                    if np.isfinite(x).all() and x.any():
                        ids.append(vec_id)
                        found.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["vec_id", "vector"])

    return rows.mapInArrow(convert, "vec_id bigint, vector binary")


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """Row numbers of each vector's kept neighbours, padded with its own; nearest first, then a few far ones."""
    n, near = len(x), min(_NEAR, len(x) - 1)
    graph = np.tile(np.arange(n)[:, None], (1, _DEGREE + _FAR_LINKS))
    if near < 1:
        return graph
    graph[:, _DEGREE:] = np.random.default_rng(n).integers(0, n, (n, _FAR_LINKS))
    for low in range(0, n, 256):
        own = np.arange(low, min(low + 256, n))
        similar = x[own] @ x.T
        similar[np.arange(len(own)), own] = -2
        best = np.argpartition(-similar, near - 1, axis=1)[:, :near]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(similar, best, 1), axis=1, kind="stable"), 1)
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(similar, best, 1)))
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("bid,bjd->bij", x[best], x[best], optimize=True)))
        alive, kept = np.ones(best.shape, bool), np.zeros(len(own), int)
        for k in range(near):
            rows = np.flatnonzero(alive[:, k] & (kept < _DEGREE))
            graph[own[rows], kept[rows]] = best[rows, k]
            kept[rows] += 1
            alive[rows, k + 1:] &= _STRETCH * between[rows, k, k + 1:] > distance[rows, k + 1:]
    return graph


def medoids(x: np.ndarray) -> np.ndarray:
    """The vector nearest to the mean, and those nearest to the means of a few parts."""
    parts = (x @ x[np.linspace(0, len(x) - 1, min(_MEDOIDS, len(x))).astype(int)].T).argmax(axis=1)
    centres = [x.mean(axis=0), *(x[parts == k].mean(axis=0) for k in np.unique(parts))]
    return np.unique([int((x @ c).argmax()) for c in centres])


def in_range(x: np.ndarray, graph: list[np.ndarray], entries: np.ndarray, row: int, least: float) -> np.ndarray:
    """Rows whose cosine with x[row] is at least `least`, itself left out: greedy search that widens in range."""
    seen = np.zeros(len(x), bool)
    seen[row] = True
    found, best = [], -2.0
    new = np.concatenate([entries, graph[row]])
    while True:
        new = np.unique(new[~seen[new]])
        if not len(new):
            break
        seen[new] = True
        cosine = x[new] @ x[row]
        inside = cosine >= least
        found.append(new[inside])
        if inside.any():
            onward = new[inside]
        elif cosine.max() > best and not any(map(len, found)):
            onward = new[np.argsort(-cosine)[:_BEAM]]
        else:
            break
        best = max(best, float(cosine.max()))
        new = np.concatenate([graph[k] for k in onward])
    return np.concatenate(found) if found else np.empty(0, np.int64)


def spread_rows(x: np.ndarray, most: int, least: float) -> list[int]:
    """Up to `most` row numbers, in order, leaving out rows whose cosine with an earlier one is at least `least`."""
    free, found = np.ones(len(x), bool), []
    for row in range(len(x)):
        if free[row] and len(found) < most:
            found.append(row)
            free &= x @ x[row] < least
    return found


def _dealt(classes: DataFrame, shards: int, overlap: int, least: float) -> DataFrame:
    """Each vector with the shards it belongs to; a shard that is too large becomes tiles that meet in pairs."""
    sample = unit_rows(classes.orderBy(F.xxhash64("id")).limit(4 * shards).toArrow().column("vector").to_pylist())  # at most 4 * _MOST_SHARDS vectors
    centres = sample[spread_rows(sample, shards, least)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unit_rows(batch.column("vector").to_pylist())
            nearest = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :overlap] if len(x) else np.empty((0, 1), int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.sort(nearest, axis=1).astype(np.int32)), pa.list_(pa.int32()))],
                                             ["id", "copies", "vector", "shards"])

    dealt = saved(classes.select("id", "copies", "vector").mapInArrow(deal, "id bigint, copies bigint, vector binary, shards array<int>"), "dealt-vectors")
    each = dealt.select("*", F.explode("shards").alias("shard"))
    tiles = each.groupBy("shard").count().select("shard", F.ceil(F.col("count") / (2 * SHARD_ROWS)).cast("int").alias("tiles"))  # at most _MOST_SHARDS rows
    tiled = each.join(F.broadcast(tiles), "shard").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    meeting = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return tiled.withColumn("other", meeting).select(
        "id", "copies", "vector", "shards", "shard", "tile", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))


_GROUP = ["shard", "tile_a", "tile_b"]
_FOUND = "id bigint, links bigint, others bigint, root bigint"


def _build(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("id", ignore_index=True)
    ids, graph = group["id"].to_numpy(), pruned_graph(unit_rows(group["vector"]))
    return pd.DataFrame({"id": ids, "near": list(ids[graph])})


def _search(least: float):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        ids, x = group["id"].to_numpy(), unit_rows(group["vector"])
        copies, tile = group["copies"].to_numpy(), group["tile"].to_numpy()
        shards, shard = np.stack(group["shards"].to_numpy()), int(group["shard"].iloc[0])
        apart = group["tile_a"].iloc[0] != group["tile_b"].iloc[0]
        graph = []
        for near in group["near"]:
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            graph.append(np.unique(at[ids[at] == near]))
        entries, links, others, root = medoids(x), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), ids.copy()
        earlier = np.where(shards < shard, shards, -1)
        for row in range(len(ids)):
            found = in_range(x, graph, entries, row, least)
            if len(found):
                root[row] = min(root[row], ids[found].min())
                met = ((earlier[found][:, :, None] == earlier[row][None, None, :]) & (earlier[row] >= 0)).any(axis=(1, 2))
                counted = ~met & ((tile[found] != tile[row]) if apart else True)
                links[row], others[row] = copies[found[counted]].sum(), counted.sum()
        return pd.DataFrame({"id": ids, "links": links, "others": others, "root": root})

    return search


def _links(classes: DataFrame, rows: int, least: float, overlap: int) -> DataFrame:
    """(id, links, others, root) per vector and shard: links counted there, the distinct vectors they lead to, and the smallest id linked there."""
    shards = max(1, min(_MOST_SHARDS, -(-rows * overlap // SHARD_ROWS)))
    dealt = saved(_dealt(classes, shards, overlap, least), "shards")
    lists = dealt.groupBy(*_GROUP).applyInPandas(_build, "id bigint, near array<bigint>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return dealt.join(saved(united, "adjacency"), "id").groupBy(*_GROUP).applyInPandas(_search(least), _FOUND)


def _compare(least: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, copies, tile, x = group["id"].to_numpy(), group["copies"].to_numpy(), group["tile"].to_numpy(), unit_rows(group["vector"])
        apart = group["tile_a"].iloc[0] != group["tile_b"].iloc[0]
        links, others, root = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), ids.copy()
        for low in range(0, len(ids), 256):
            own = np.arange(low, min(low + 256, len(ids)))
            near = (x[own] @ x.T >= least) & (tile[own, None] != tile if apart else own[:, None] != np.arange(len(ids)))
            links[own], others[own] = near @ copies, near.sum(axis=1)
            root[own] = np.where(near, ids, ids[own, None]).min(axis=1)
        return pd.DataFrame({"id": ids, "links": links, "others": others, "root": root})

    return compare


def _all_links(classes: DataFrame, least: float) -> DataFrame:
    """As _links, but none is missed: all vectors are in one shard, whose tiles are compared in full."""
    return _dealt(classes, 1, 1, least).groupBy(*_GROUP).applyInPandas(_compare(least), _FOUND)


def audited_recall(classes: DataFrame, counted: DataFrame, least: float, enough: int = 128, queries: int = 2048) -> float:
    """The mean share of a vector's links that were found, over a sample that is compared with every vector.

    Only links between distinct vectors count, each once, and only vectors that have some.
    The sample grows until it holds `enough` of those, or _MOST_AUDITED vectors.
    """
    while True:
        asked = counted.orderBy(F.xxhash64("id", F.lit("audit"))).limit(queries).join(classes, "id").select("vector", "others").toArrow()
        x = unit_rows(asked.column("vector").to_pylist())

        def compare(batches: Iterator[pa.RecordBatch], x: np.ndarray = x) -> Iterator[pa.RecordBatch]:
            near = np.zeros(len(x), np.int64)
            for batch in batches:
                vectors = batch.column("vector").to_pylist()
                for low in range(0, len(vectors), 256):
                    near += (unit_rows(vectors[low:low + 256]) @ x.T >= least).sum(axis=0)
            at = np.flatnonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(near[at])], ["asked", "near"])

        true = np.zeros(len(x), np.int64)
        if asked.num_rows:
            sums = classes.select("vector").mapInArrow(compare, "asked bigint, near bigint").groupBy("asked").agg(F.sum("near").alias("near")).toArrow()
            true[sums.column("asked").to_numpy()] = sums.column("near").to_numpy() - 1  # a vector is near itself
        linked = true > 0
        if linked.sum() >= enough or asked.num_rows < queries or queries >= _MOST_AUDITED:
            return float((asked.column("others").to_numpy()[linked] / true[linked]).mean()) if linked.any() else 1.0
        queries *= 4


def near_copies(vectors: DataFrame, least: float = 0.9, overlap: int = 3, least_recall: float = 0.97,
                vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their cosine is at least `least`. `component_id` is the smallest id
    reachable by links, itself included; the vector that bears it is kept. Vectors that are
    null, zero, or hold null or non-finite components link with nothing. All vectors must have
    one length. Equal vectors are searched once and counted each. Rows without an id are left
    out, as they can't be named. Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector")).where("vec_id is not null")
    usable = saved(_usable(rows), "usable-vectors")
    classes = saved(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    total = classes.count()
    while True:
        in_full = overlap > _MOST_OVERLAP
        found = saved(_all_links(classes, least) if in_full else _links(classes, total, least, overlap), "vector-links")
        counted = saved(found.groupBy("id").agg(F.sum("links").alias("links"), F.sum("others").alias("others")).join(classes.select("id", "copies"), "id")
                        .select("id", "others", (F.col("links") + F.col("copies") - 1).alias("n_links")), "link-counts")
        if in_full or audited_recall(classes, counted, least) >= least_recall:
            break
        overlap *= 2
    roots = component_roots(found.where("id != root"), "id", "root").withColumnRenamed("node", "id")
    named = classes.select("vector", "id").join(counted, "id").join(roots, "id", "left").select("vector", "n_links", F.coalesce("root", "id").alias("component_id"))
    answered = usable.join(named, "vector").select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(answered.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
