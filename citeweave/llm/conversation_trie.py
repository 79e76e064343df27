"""A prefix trie of conversations, measured by the Euler-tour technique.

Conversations that begin alike share work when a model reads them, as a prefix needs to be read
once only. Each distinct sequence of first turns is a node of the trie.

1. Nodes. A prefix is named by the sum of a hash of each of its turns and their places, so
   all prefixes of a conversation of any length come from running sums.
2. Tour. Each node has an arc on which a walk around the trie enters it and one on which
   the walk leaves it, and every arc knows the next. Children are visited by conversation id.
3. List ranking. The arcs are sorted in two orders in which neighbours of the tour mostly
   lie together, and joined into runs. The runs then find the end of the tour by jumps that
   triple in length.
4. A subtree's leaves and savings are the difference of the sums at its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from citeweave.llm.looked_up import looked_up
from citeweave.llm.running_sums import MODULUS, running_sums, sums_before
from citeweave.operators.components import saved

_WORD = r"[^\x20\x09-\x0D]+"
_CHUNK = 10_000  # ids that are joined to one text before they are sent to the task that hashes them


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: conv, depth, words of the last turn, and the names (x, y) of the prefix and (from_x, from_y) of the one before."""
    numbered = running_sums(turns.withColumn("one", F.lit(1).cast("long")), ["conv"], [F.col("turn").asc_nulls_first(), "role", "a", "b"], ["one"])
    depth = F.col("before_one") + 1
    hashed = numbered.select(
        "conv", depth.alias("depth"), "words",
        F.pmod(F.xxhash64(depth, "a", "b"), F.lit(MODULUS)).alias("x"), F.pmod(F.xxhash64(depth, "b", "a"), F.lit(MODULUS)).alias("y"))
    placed = running_sums(hashed, ["conv"], ["depth"], ["x", "y"])
    return placed.select(
        "conv", "depth", "words", F.pmod(F.col("before_x") + F.col("x"), F.lit(MODULUS)).alias("x"), F.pmod(F.col("before_y") + F.col("y"), F.lit(MODULUS)).alias("y"),
        F.col("before_x").alias("from_x"), F.col("before_y").alias("from_y"))


def _digests(ends: DataFrame) -> DataFrame:
    """Per node (x, y), the SHA-256 of the ids of its conversations, ascending and joined by commas.

    Ids are joined to longer texts first. A node's texts are hashed in order as they come
    in, since this hash can't be taken in parts; they are never held together.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y, conv = (batch.column(c).to_numpy() for c in ("x", "y", "conv"))
            new = np.concatenate(([True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])))
            cuts = [*np.flatnonzero(new | (np.arange(len(x)) % _CHUNK == 0)).tolist(), len(x)]
            texts = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(pa.array(v[cuts[:-1]]) for v in (x, y, conv)), pa.array(texts, pa.string())], ["x", "y", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (x, y) != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = (x, y), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digest_batch(done)
        if state:
            yield _digest_batch([(*node, state.hexdigest())])

    chunks = ends.select("x", "y", "conv").orderBy("x", "y", "conv").mapInArrow(join_ids, "x bigint, y bigint, first bigint, ids string")
    return chunks.repartition("x", "y").sortWithinPartitions("x", "y", "first").mapInArrow(digest, "x bigint, y bigint, ends_sha256 string")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["x", "y", "ends_sha256"])


def _nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node with its number, its parent's, its first child's and its next sibling's; the root is number 0."""
    prefixes = _prefixes(turns)
    none = F.lit(None).cast("long")
    root = conversations.select(F.col("id").alias("conv"), *[F.lit(0).cast("long").alias(c) for c in ("depth", "words", "x", "y")], none.alias("from_x"), none.alias("from_y"))
    every = prefixes.unionByName(root)
    grouped = every.groupBy("depth", "x", "y").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("words", "from_x", "from_y")])
    ends = every.groupBy("conv").agg(F.max_by("x", "depth").alias("x"), F.max_by("y", "depth").alias("y"))
    one = F.lit(1).cast("long").alias("one")
    named = running_sums(grouped.join(_digests(ends), ["x", "y"], "left").select("*", one), [], ["conv", "depth"], ["one"]).withColumnRenamed("before_one", "number").drop("one")
    parents = named.select(F.col("x").alias("from_x"), F.col("y").alias("from_y"), F.col("number").alias("parent"), F.col("conv").alias("parent_conv"))
    nodes = saved(looked_up(named, parents, ["from_x", "from_y"]).drop("x", "y", "from_x", "from_y"), "trie-nodes")
    siblings = running_sums(nodes.where("depth > 0").select("parent", "number", one), ["parent"], ["number"], ["one"]).withColumnRenamed("before_one", "place")
    families = siblings.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"), F.min("number").alias("first_child")).withColumnRenamed("parent", "number")
    following = siblings.select("parent", (F.col("place") - 1).alias("place"), F.col("number").alias("next_sibling"))
    after = siblings.join(following, ["parent", "place"]).select("number", "next_sibling")
    return saved(nodes.join(families, "number", "left").join(after, "number", "left"), "trie-nodes")


def _arcs(nodes: DataFrame) -> DataFrame:
    """Two arcs per node: 2 * number enters it, the next number leaves it.

    The last arc points to a negative number that no other arc has, so that arcs at the end don't meet in
    one task. Leaves and savings count on the arc that enters. `near` and `then` are the two orders
    in which neighbours of the tour lie together: along the nodes of one conversation,
    and around them with what branches off.
    """
    zero = F.lit(0).cast("long")
    enter = F.struct(
        (F.col("number") * 2).alias("arc"), F.coalesce(F.col("first_child") * 2, F.col("number") * 2 + 1).alias("next"),
        F.when(F.col("first_child").isNull(), 1).otherwise(0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.array("conv", zero, "depth").alias("near"), F.array(F.coalesce("parent_conv", "conv"), 1 - F.col("depth"), zero, "conv").alias("then"))
    leave = F.struct(
        (F.col("number") * 2 + 1).alias("arc"), F.coalesce(F.col("next_sibling") * 2, F.col("parent") * 2 + 1, -2 - 2 * F.col("number")).alias("next"),
        zero.alias("leaves"), zero.alias("saved"),
        F.array("conv", zero + 1, -F.col("depth")).alias("near"), F.array("conv", -F.col("depth"), zero + 1, "conv").alias("then"))
    return nodes.select(F.inline(F.array(enter, leave)))


def _in_runs(arcs: DataFrame, order: str) -> DataFrame:
    """The arcs in the given order, with the first arc of the run that each belongs to, its place there and the sums before it."""
    longs = ("run", "place", "before_leaves", "before_saved")
    schema = StructType([*arcs.schema.fields, *[StructField(c, LongType()) for c in longs]])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        awaited, run, carried = None, -1, [np.uint64(0)] * 3
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            arc, following = batch.column("arc").to_numpy(), batch.column("next").to_numpy()
            starts = np.concatenate(([awaited is None or arc[0] != awaited], arc[1:] != following[:-1]))
            values = [np.ones(n, np.int64), batch.column("leaves").to_numpy(), batch.column("saved").to_numpy()]
            sums = [sums_before(starts, v, c) for v, c in zip(values, carried, strict=True)]
            carried = [s[-1] + v[-1:].view(np.uint64)[0] for s, v in zip(sums, values, strict=True)]
            at = np.maximum.accumulate(np.where(starts, np.arange(n), -1))
            runs = np.where(at < 0, run, arc[np.maximum(at, 0)])
            awaited, run = following[-1], runs[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs), *(pa.array(s.view(np.int64)) for s in sums)], schema.names)

    return saved(arcs.orderBy(order).mapInArrow(chain, schema), "tour-runs")


def _jumped(arcs: DataFrame, known: DataFrame) -> DataFrame:
    """The arcs, each pointing as far ahead as the arc that it pointed to, with the sums up to there."""
    far = arcs.join(known.select(F.col("arc").alias("next"), F.col("next").alias("far"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved")), "next", "left")
    to = F.coalesce("far", "next")
    return far.select("arc", F.when(to < 0, -1 - F.col("arc")).otherwise(to).alias("next"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")])


def _sums_to_end(arcs: DataFrame, orders: list[str]) -> DataFrame:
    """(arc, leaves, saved): the sums over the tour from each arc to the end."""
    if orders:
        order, *others = orders
        placed = _in_runs(arcs, order)
        runs = placed.groupBy("run").agg(
            F.max_by("next", "place").alias("next"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), *[F.min_by(o, "place").alias(o) for o in others])
        found = _sums_to_end(saved(runs.withColumnRenamed("run", "arc"), "tour-runs"), others)
        told = looked_up(placed.select("arc", "run", "before_leaves", "before_saved"), found.withColumnRenamed("arc", "run"), ["run"])
        return told.select("arc", (F.col("leaves") - F.col("before_leaves")).alias("leaves"), (F.col("saved") - F.col("before_saved")).alias("saved"))
    while arcs.where("next >= 0").limit(1).count():
        arcs = saved(_jumped(_jumped(arcs, arcs), arcs), "tour-jumps")
    return arcs.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one on.

    - conv_id, depth: the smallest conversation that begins so, and the number of turns
    - parent_conv_id: the conv_id of the sequence without its last turn (root: null)
    - n_convs, n_children, n_leaves: conversations that begin so, longer sequences by one turn, and sequences below that nothing continues
    - saved_tokens: words that needn't be read again below and here, as all but one of the conversations reuse them
    - ends_sha256: a digest of the ids of the conversations that end here

    Turns are ordered by `turn` (null first), then by role and a hash of the text. Null roles and texts count as
    empty; repeated rows are turns of their own. `conversations` names all conversations in its column
    `conv_id`, those without turns included; without it they are those that have turns. Rows without a conversation id are left out.
    Other columns are ignored; without conversations there are no rows.
    """
    ids = (turns if conversations is None else conversations).select(F.col(conv_id).cast("long").alias("id")).where("id is not null").distinct()
    if not ids.limit(1).count():
        return turns.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    said, who = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), who.alias("role"), F.regexp_count(said, F.lit(_WORD)).cast("long").alias("words"),
        F.xxhash64(F.lit(1), who, said).alias("a"), F.xxhash64(F.lit(2), said, who).alias("b"))
    nodes = _nodes(rows, ids)
    at_arcs = _sums_to_end(_arcs(nodes), ["near", "then"])
    enters = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    below = at_arcs.groupBy(F.floor(F.col("arc") / 2).alias("number")).agg(F.sum(F.col("leaves") * enters).alias("n_leaves"), F.sum(F.col("saved") * enters).alias("saved_tokens"))
    return nodes.join(below, "number").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
