"""The operators over the tables of a folder: functions of (spark, tables_dir).

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality), pages (page_id, url,
html) and embeddings (vec_id, embedding). Tokenizer files lie in the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import (
    bpe_tree, embedding_copies, exact_copies, language, mixing, near_copies, packing, quality, token_files, url_filter, vector_codes, warc,
)
from citeweave.llm.samples import learnable
from citeweave.llm.tokens import tokenizer_file
from citeweave.operators.components import saved
from citeweave.sources.store import new_work_dir

#: Verdicts for sites; the longest that fits an address decides.
SITE_RULES = [
    url_filter.site_rule("allow", "org", "/"),
    url_filter.site_rule("block", "example.org", "/es/"),
    url_filter.site_rule("block", "example.org", "/en/1"),
    url_filter.site_rule("allow", "com", "/fr/"),
    url_filter.site_rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, for training without padding."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), size=1024, end_id=2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), SITE_RULES, url_filter.host_word_rules())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; held_out marks those the model never learned from."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, language.train_language_model(docs))
    return found.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the groups of documents that share at least 80 % of their five-word shingles."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives that hold each payload once, and list what the archives say."""
    return warc.read_archives(warc.write_archives(_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives")))


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, and give digests of both for comparing corpora."""
    return bpe_tree.encoded_texts(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=False)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files, and list what the files hold."""
    written = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), new_work_dir(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(written)


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the groups of embeddings with a cosine of at least 0.9."""
    return embedding_copies.near_copies(_table(spark, tables_dir, "embeddings"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the documents that are equal but for white space, and the one of each group to keep."""
    return exact_copies.copy_groups(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; held_out marks those the model never learned from."""
    docs = _table(spark, tables_dir, "documents")
    found = quality.quality_scores(docs, quality.train_quality_model(docs, _table(spark, tables_dir, "labels")))
    return found.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "score", "predicted")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to codes of eight bytes, with the error that this costs per vector and label."""
    return vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose how many words a training mix takes of each document, so that every source gets its share."""
    docs = _table(spark, tables_dir, "documents")
    sized = saved(mixing.sized_documents(docs, quality.train_quality_model(docs, _table(spark, tables_dir, "labels"))), "sized-documents")
    return mixing.mix_sources(sized, mixing.alternating_weights(sized))
