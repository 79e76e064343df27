"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all that its predecessor kept and
returns the documents that go on; the last one returns the packed pieces.

Null, empty and letterless texts go by the language stage at the latest. Of rows that repeat an id
or a text, or differ little, one stays, also where ids are null. Further columns go along up to the last stage,
whatever their names, and nulls in them don't matter. Empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.llm import exact_copies, language, near_copies, packing, quality
from citeweave.llm.tokens import tokenizer_file
from citeweave.operators.components import saved


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.of_good_quality(docs, quality.train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones are in, such as junk."""
    return language.with_known_language(docs, language.train_language_model(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of equal documents."""
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of similar documents."""
    return near_copies.one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), size=1024, end_id=2)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is saved and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
