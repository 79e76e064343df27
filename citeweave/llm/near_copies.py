"""Join of documents whose word n-gram sets are similar, by a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join avoids comparing all pairs:

1. Sketch. All shingles are put in one order: common ones last, the others by hash.
   Two linked sets differ in few shingles, so each has one of the other's shingles
   among its first ones. How many first ones are enough follows from the set's size
   (the prefix bound); for large sets a few dozen are, because the order is random:
   less than one link in 10^11 would share under `_LEAST_SHARED` of them.
2. Groups. Each set joins the group of the set with the smallest id that shares most of its
   sketch, and is compared with that set. So thousands of copies cost one comparison each.
   The few sets of a group that are not linked with most others yet are compared with all of it.
3. Matrix. The sketch shingles of a group's members, taken together, are the group's
   row. A set of another group can only link to a member if it has enough shingles in that
   row. Only groups that pass are opened, and their members compared.

Sets that only share a template can end up in one large group. So such a group is first parted by shingles that
are rare within it: linked sets have one of these in common, and sets that have none in common aren't compared.
Large parts are compared in blocks, and a set reports one link per component and block.

Equal sets are one set throughout. All comparisons are of whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import SHINGLE_WORDS, mix, shingle_sets, signed, text_blocks
from citeweave.llm.components import ROW, map_texts, rows_with_ids, with_row_numbers
from citeweave.operators.components import component_roots, forest_roots, linked_holders, saved

_CERTAINTY = 40.0  # minus the logarithm of the chance that a link shares no sketch shingle
_LEAST_SHARED = 5
_COMMON = 4  # times that a shingle must be seen in one run of _RUN shingles to be a candidate for the common ones
_RUN = 4_000_000
_BLOCK = 64  # sets that are compared with as many others at once
_COMPARED_AT_ONCE = 4096  # members of a group that is compared without parting it, which takes a dozen more jobs
_SAMPLE = 512  # shingles of a set that are looked at to part a group
_MOST_COMMON = 1 << 18  # the order of the others is by hash alone; this affects speed, not results


def _common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and how many documents have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            values = np.concatenate(sets)
            sets.clear()
            values.sort()
            often = values[:len(values) - _COMMON + 1][values[:len(values) - _COMMON + 1] == values[_COMMON - 1:]] if len(values) >= _COMMON else values[:0]
            values, counts = np.unique(often, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(signed(values)), pa.array(counts + _COMMON - 1)], ["shingle", "n"])

        sets, size = [], 0
        for block in text_blocks(batches, "text"):
            for found in shingle_sets(block.column("text"), words):
                sets.append(found)
                size += len(found)
            if size >= _RUN:
                yield flush()
                size = 0
        if sets:
            yield flush()

    seen = map_texts(docs.select("text"), count, "shingle bigint, n bigint")
    top = seen.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(_MOST_COMMON).toArrow()
    shingles = top.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top.column("n").to_numpy()[order]


def sketch(found: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """The first shingles of a set in the common order, and whether they are as many as the prefix bound asks for."""
    n = len(found)
    needed = n - -(-percent * n // 100) + 1
    at = np.searchsorted(common, found)
    at[at == len(common)] = 0
    often = common[at] == found if len(common) else np.zeros(n, bool)
    rare = found[~often]
    differing = (100 - percent) / percent * n / max(1, len(rare))  # at most this share of the rare ones differs
    if differing < 1:
        enough = int(np.ceil(_CERTAINTY / -np.log(differing)))
        if enough < needed and enough <= len(rare):
            return rare[:enough], False
    others = found[often][np.lexsort((found[often], counts[at[often]]))] if often.any() else found[:0]
    return np.concatenate([rare, others])[:needed], True


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    common, counts = _common_shingles(docs, words)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            sizes, digests, tokens, whole = [], [], [], []
            for found in shingle_sets(block.column("text"), words):
                first, exact = sketch(found, common, counts, percent) if len(found) else (found, True)
                sizes.append(len(found))
                digests.append(np.array([found.sum(dtype=np.uint64), mix(found ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)]).tobytes())
                tokens.append(signed(first))
                whole.append(exact)
            ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(whole)],
                ["doc_id", "size", "digest", "tokens", "whole"])

    return map_texts(docs, make, "doc_id bigint, size bigint, digest binary, tokens array<bigint>, whole boolean")


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow the similarity."""
    def side(name):
        return sets.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("tokens").alias(f"tokens_{name}"), F.col("whole").alias(f"whole_{name}"))

    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        .where(shared >= F.when(F.col("whole_a") | F.col("whole_b"), 1).otherwise(_LEAST_SHARED))
        .select("a", "b")
    )


def _shingles_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the whole shingle sets of some documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(block.column("text"), words)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, pa.binary())], ["id", "shingles"])

    return saved(map_texts(rows_with_ids(docs, "doc_id", ids), read, "id bigint, shingles binary"), "shingle-sets")


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _shingles_of(docs, pairs.select(F.explode(F.array("a", "b"))).distinct(), words)
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
    return map_texts(joined.select("a", "b", "one", "other"), compare, "a bigint, b bigint")


def _block_links(block: list[dict], others: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """For each set of a block, the first of the others that it links with in each component."""
    mine, theirs = ([np.frombuffer(x["shingles"], np.uint64) for x in b] for b in (block, others))
    pool = np.concatenate(theirs)
    owner = np.repeat(np.arange(len(theirs)), [len(t) for t in theirs])
    order = np.argsort(pool, kind="stable")
    pool, owner, sizes = pool[order], owner[order], np.array([len(t) for t in theirs])
    component = np.array([x["component"] for x in others])
    for x, found in zip(block, mine, strict=True):
        low, high = np.searchsorted(pool, found), np.searchsorted(pool, found, side="right")
        n = high - low
        at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(sizes))
        linked = np.flatnonzero(100 * common >= percent * (len(found) + sizes - common))
        for k in linked[np.unique(component[linked], return_index=True)[1]]:
            if others[k]["component"] != x["component"]:
                yield x["id"], others[k]["id"]


def rare_shingles_needed(size: int, percent: int) -> int:
    """How many of a set's sampled shingles, rarest first, hold one that is among as many of any linked set.

    Sets that are sampled whole share at least `percent` of each (the prefix bound). A larger set shares as much of its
    sample in expectation, and less than the bound used here with a chance below 1 in 10^12.
    """
    shared = -(-percent * size // 100)
    if 100 * size > percent * _SAMPLE:  # so large that a linked set may be too large to be sampled whole
        share = percent / 100
        below = np.arange(1, int(share * _SAMPLE)) / _SAMPLE
        distance = below * np.log(below / share) + (1 - below) * np.log((1 - below) / max(1 - share, 1e-9))
        shared = min(shared, int((distance * _SAMPLE > 28).sum()))
    return min(size, _SAMPLE) - shared + 1


def _parted(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, group, part): the parts of each group between which there are no links; sets without a possible link are left out.

    Parts are numbered by hashes. Should two have the same one, they are compared needlessly.
    """
    large = rows.groupBy("group").count().select("group", (F.col("count") > _COMPARED_AT_ONCE).alias("large"))
    rows = saved(rows.join(large, "group"), "rows-to-part")
    small = rows.where("not large").select("id", "group", F.col("group").alias("part"))
    if not rows.where("large").limit(1).count():
        return small

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column("shingles")]
            needed = [rare_shingles_needed(len(f), percent) for f in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "group"]).columns, pa.array(needed, pa.int32()), pa.array([signed(np.sort(f)[:_SAMPLE]) for f in found], pa.list_(pa.int64()))],
                ["id", "group", "needed", "shingles"])

    sampled = map_texts(rows.where("large").join(sets, "id").select("id", "group", "shingles"), sample, "id bigint, group bigint, needed int, shingles array<bigint>")
    held = saved(sampled.select(F.xxhash64("group", "id").alias("node"), "id", "group", "needed", F.explode("shingles").alias("shingle")), "sampled-shingles")
    often = held.groupBy("group", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = held.join(often, ["group", "shingle"], "left").groupBy("node", "id", "group", "needed").agg(
        F.count_if(F.col("n").isNull()).alias("own"), F.array_sort(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "shingle")))).alias("shared"))  # at most _SAMPLE
    first = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.col("needed") - F.col("own")).cast("int"))
    rare = saved(shared.select("node", "id", "group", F.explode(first).alias("x")).select("node", "id", "group", "x.shingle"), "rare-shingles")
    roots = linked_holders(rare, "node", "group", "shingle")
    parted = rare.select("node", "id", "group").distinct().join(roots, "node", "left").select("id", "group", F.coalesce("root", "node").alias("part"))
    return small.unionByName(parted)


def _links_into(passed: DataFrame, members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) of sets with members of groups; `passed` has (id, component, group), `members` as well."""
    wanted = members.join(passed.select("group").distinct(), "group", "left_semi")
    sets = _shingles_of(docs, passed.select("id").union(wanted.select("id")).distinct(), words)
    parts = saved(_parted(passed.select("id", "group").union(wanted.select("id", "group")).distinct(), sets, percent), "parts")
    passed, wanted = (rows.join(parts, ["id", "group"]).select("id", "component", F.col("part").alias("group")) for rows in (passed, wanted))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        numbered = rows.join(rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks")), "group")
        numbered = numbered.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        return numbered.join(sets, "id").groupBy("group", "block").agg(F.collect_list(F.struct("id", "component", "shingles")).alias(name))  # about _BLOCK sets each

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                links = list(_block_links(batch.column("one")[k].as_py(), batch.column("other")[k].as_py(), percent))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    meeting = blocks(passed, "one").drop("block").join(blocks(wanted, "other").drop("block"), "group")
    return map_texts(meeting.select("one", "other"), compare, "a bigint, b bigint")


def _members(sets: DataFrame, groups: DataFrame, components: DataFrame) -> DataFrame:
    """Each set with its group, the number of members of that group, and the component it is linked into so far."""
    sizes = groups.groupBy("root").count().select(F.col("root").alias("group"), (F.col("count") + 1).alias("members"))
    member = (
        sets.select("id", "whole")
        .join(groups.select(F.col("node").alias("id"), F.col("root").alias("group")), "id", "left")
        .join(components.select(F.col("node").alias("id"), F.col("root").alias("component")), "id", "left")
        .select("id", "whole", F.coalesce("group", "id").alias("group"), F.coalesce("component", "id").alias("component"))
    )
    return saved(member.join(sizes, "group", "left").select("id", "whole", "group", "component", F.coalesce("members", F.lit(1)).alias("members")), "members")


def near_copy_groups(docs: DataFrame, percent: int = 80, words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id reachable by links, itself included).

    Words are lower-cased (A-Z) runs without ASCII white space. A text of fewer than `words`
    words is one shingle; null texts and texts without words have none and link with
    nothing. Rows that repeat an id with the same text share one component; rows without an
    id are left out, as they can't be named. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    sketches = saved(_sketches(docs, words, percent), "sketches")
    equal = saved(sketches.where("size > 0").groupBy("digest", "size").agg(F.min("doc_id").alias("id")), "equal-sets")
    sets = saved(sketches.join(equal.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").where("size > 0")
                 .select(F.col("doc_id").alias("id"), "size", "tokens", "whole").dropDuplicates(["id"]), "distinct-sets")
    postings = sets.select("id", F.explode("tokens").alias("token"))

    # Groups: each set and the smallest id that shares most of its sketch.
    first = saved(postings.groupBy("token").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("token", "b"), "first-sets")
    shared = postings.join(first, "token").where("id != b").groupBy("id", "b").count()
    nearest = shared.groupBy("id").agg(F.max(F.struct("count", (-F.col("b")).alias("b"))).alias("best")).select(F.col("id").alias("a"), (-F.col("best.b")).alias("b"))
    nearest = saved(_plausible(nearest, sets, percent), "pairs")
    links = saved(_linked(nearest, docs, words, percent), "links")
    member = _members(sets, forest_roots(nearest.toDF("node", "root")), forest_roots(links.toDF("node", "root")))  # b is one smaller id
    found = [links]
    parts = member.groupBy("group", "members", "component").count()
    main = parts.where("members > 2").groupBy("group").agg(F.max(F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    apart = saved(member.join(main.where("parts > 1"), "group").where("component != main.component").select("id", "component", "group"), "apart")
    if apart.limit(1).count():
        found.append(_links_into(apart, member.select("id", "component", "group"), docs, words, percent))

    # Matrix: the sketch shingles of each group; sets of smaller groups look for the rows that they could link into.
    entries = saved(postings.join(first.select("token"), "token", "left_semi").join(member, "id"), "matrix-entries")
    matrix = entries.groupBy("token", "group", "members").agg(F.max("whole").alias("any_whole"))
    several = saved(matrix.groupBy("token").count().where("count > 1").select("token"), "open-tokens")
    rows = matrix.join(several, "token", "left_semi").select("token", F.col("group").alias("other"), F.col("members").alias("others"), "any_whole")
    passed = saved(
        entries.join(several, "token", "left_semi").join(rows, "token")
        .where("others > members or (others = members and other < group)")
        .groupBy("id", "component", "other", "others").agg(F.count(F.lit(1)).alias("hits"), F.max(F.col("whole") | F.col("any_whole")).alias("exact"))
        .where(F.col("exact") | (F.col("hits") >= _LEAST_SHARED))
        .select("id", "component", F.col("other").alias("group"), "others"), "passed-groups")
    opened = passed.where(F.col("others") <= _BLOCK).select(F.col("id").alias("a"), "group").join(member.select("group", F.col("id").alias("b")), "group")
    more = saved(_plausible(opened.select("a", "b"), sets, percent), "pairs")
    if more.limit(1).count():
        found.append(_linked(more, docs, words, percent))
    large = passed.where(F.col("others") > _BLOCK).select("id", "component", "group")
    if large.limit(1).count():
        found.append(_links_into(large, member.select("id", "component", "group"), docs, words, percent))
    groups = component_roots(reduce(DataFrame.unionByName, found), "a", "b")
    named = equal.join(groups.withColumnRenamed("node", "id"), "id", "left").select("digest", "size", F.coalesce("root", "id").alias("component_id"))
    return sketches.select("doc_id", "size", "digest").join(named.withColumnRenamed("size", "__size"), "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that have the smallest id of their component.

    One row of each component stays, also where ids are repeated or null; a null id ranks last.
    """
    rows = with_row_numbers(docs)
    groups = near_copy_groups(rows, percent, doc_id=ROW, text=text).select(F.col("doc_id").alias("row"), "component_id")
    named = groups.join(rows.select(F.col(ROW).alias("row"), F.col(doc_id).alias("id")), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"))
    return rows_with_ids(rows, ROW, first.select("first.row")).drop(ROW)
