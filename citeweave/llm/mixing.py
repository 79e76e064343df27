"""Mixture of sources to target weights, by weighted sampling without replacement.

Each source gets a target in words. As often as the target covers the whole source, all of its
documents are taken. The rest of the target is drawn: each document gets an
exponential key scaled by its quality, so that good ones tend to come first, and
documents are taken in the order of their keys until the words are used up. Keys depend
on ids only, so every run takes the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import text_blocks
from citeweave.llm.components import map_texts
from citeweave.llm.looked_up import looked_up
from citeweave.llm.quality import GRAMS_PER_WORD, QualityModel, word_grams
from citeweave.llm.running_sums import running_sums
from citeweave.operators.components import saved

_LEAST_QUALITY = 1e-6


def sized_documents(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, size, quality): the number of words of each whole text and its quality score; a null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            grams, at = word_grams(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("source"), pa.array(np.diff(at) // GRAMS_PER_WORD), pa.array(model.score_grams(grams, at))], ["doc_id", "source", "size", "quality"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    return map_texts(rows, measure, "doc_id bigint, source string, size bigint, quality double")


def alternating_weights(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """(source, weight): the sources in the order of their names, null last, weighted in turn by the given numbers."""
    names = docs.select("source").distinct().select("source", F.col("source").isNull().alias("unnamed"), F.lit(1).cast("long").alias("one"))
    placed = running_sums(names, [], ["unnamed", "source"], ["one"])
    return placed.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.col("before_one") % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most_repeats: int = 3) -> DataFrame:
    """(source, source_size, target): all words shared among the sources by weight.

    No target exceeds `most_repeats` times its source's size; what a source can't use is
    shared by weight among the others. A source without a weight, or with one of 0 or less, gets nothing.
    """
    sources = saved(looked_up(sizes, weights, ["source"]).select(
        "source", "source_size", F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0).alias("weight"),
        F.when(F.col("weight") > 0, F.col("source_size") * most_repeats).otherwise(0).alias("most")), "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each round fills at least one more source
        limited = F.col("most") <= F.col("weight") * level
        row = sources.agg(F.count_if(limited).alias("full"), F.sum(F.when(limited, F.col("most")).otherwise(0)).alias("used"), F.sum(F.when(~limited, F.col("weight")).otherwise(0.0)).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - row["used"]) / row["open"]
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document: doc_id, source, size, source_size, target and taken.

    `docs` has doc_id, source, size (words) and quality; `weights` has one row per source. A document is
    taken `taken / size` times: whole ones first, and then at most one document of
    each source in part, so that each source reaches its target to the word.
    Documents of null, zero or negative quality are drawn last. Repeated rows are documents
    of their own, and ties are broken by id and size; a null source is a source; a null size counts as 0.
    Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.nanvl(F.col("quality"), F.lit(0.0)).alias("quality"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(chance) / F.greatest(F.coalesce("quality", F.lit(0.0)), F.lit(_LEAST_QUALITY))
    drawn = running_sums(docs.select("doc_id", "source", "size", key.alias("key")), ["source"], ["key", "doc_id", "size"], ["size"])
    found = looked_up(drawn, targets, ["source"])
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - times * F.col("source_size")).cast("long")
    part = F.least(F.greatest(rest - F.col("before_size"), F.lit(0)), F.col("size"))
    return found.select("doc_id", "source", "size", "source_size", "target", (times * F.col("size") + part).cast("long").alias("taken"))
