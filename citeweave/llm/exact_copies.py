"""Exact de-duplication: texts grouped by a 128-bit content hash, with their bytes compared.

Texts are equal when they are identical without ASCII white space. The groups
are aggregated on the hash together with the text itself, so equality is decided
on bytes, and a copy that a task meets again never leaves that task. Documents
then find their group by the hash alone; only if two different texts ever share
a hash does the text take part in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.components import ROW, rows_with_ids, with_row_numbers
from citeweave.operators.components import saved

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its group of equal texts and whether it stays.

    Of equal texts, the one with the most code points in its original form stays,
    then the smallest id (a null id ranks last). Null, empty and blank texts are
    equal to each other. Rows that repeat an id with an equal text share one
    decision. Other columns are ignored; an empty table gives no rows.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    plain = normalized(F.col(text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), plain.alias("plain"), F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("size"))
    hashed = rows.withColumn("hash", F.unhex(F.md5("plain")))
    groups = (
        hashed.groupBy("hash", "plain")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("size")).alias("size"), F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("first"))
        .select("hash", "group_size", F.col("first.doc_id").alias("keep_id"), F.sha2("plain", 256).alias("text_sha256"))
    )
    groups = saved(groups, "copy-groups")
    shared = groups.groupBy("hash").count().where("count > 1").limit(1).count()
    if shared:  # two texts with one hash: tell them apart by a second digest of their bytes
        keyed = hashed.select("doc_id", "hash", F.sha2("plain", 256).alias("text_sha256"))
        found = keyed.join(groups, ["hash", "text_sha256"])
    else:
        found = hashed.select("doc_id", "hash").join(groups, "hash")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns: one row of each group, also where ids are repeated or null."""
    rows, plain = with_row_numbers(docs), normalized(F.col(text))
    size = F.char_length(F.coalesce(F.col(text), F.lit("")))
    order = F.struct((-size).alias("size"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), F.col(ROW).alias("row"))
    first = rows.select(F.md5(plain).alias("hash"), plain.alias("plain"), order.alias("order")).groupBy("hash", "plain").agg(F.min("order").alias("first"))
    return rows_with_ids(rows, ROW, first.select("first.row")).drop(ROW)
