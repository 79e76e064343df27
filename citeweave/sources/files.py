"""Readers for uploaded files and the upload dispatcher.

Publication CSV files and enrichment JSON documents are read with explicit
schemas (never inferred: an inferred JSON map would become one column per DOI)
and turned into the same row shapes as the upload tables, so every operator
works on files and tables alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLICATION_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("publication_year", T.IntegerType()),
        T.StructField("issue", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("chapter", T.StringType()),
        T.StructField("publication_venue", T.StringType()),
        T.StructField("venue_type", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("event", T.StringType()),
    ]
)

AUTHOR = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("given", T.StringType()),
        T.StructField("orcid", T.StringType()),
    ]
)
ENRICHMENT_SCHEMA = T.StructType(
    [
        T.StructField("authors", T.MapType(T.StringType(), T.ArrayType(AUTHOR))),
        T.StructField("venues_id", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("references", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField(
            "publishers",
            T.MapType(
                T.StringType(),
                T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]),
            ),
        ),
    ]
)

def read_publications_csv(spark: SparkSession, path: str, upload_id: int, multiline: bool = False) -> DataFrame:
    """Typed scan of a publication CSV with header; rows shaped like the pub_records table.

    Doubled quotes are escapes, the header is checked against the schema by
    name, and a malformed line fails the read instead of silently becoming NULL.
    multiLine (quoted line breaks) is opt-in because it stops file splitting.
    row_no grows with the position in the file (it is not consecutive across
    file splits), which is all the upsert needs: a later line wins.
    """
    df = (
        spark.read.schema(PUBLICATION_CSV_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .csv(path)
    )
    return df.select(
        F.lit(upload_id).cast("bigint").alias("upload_id"),
        (F.monotonically_increasing_id() + 1).alias("row_no"),
        *PUBLICATION_CSV_SCHEMA.fieldNames(),
        F.current_timestamp().alias("modified_at"),
    )


def read_enrichment_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per enrichment document (a whole JSON object per file)."""
    return spark.read.schema(ENRICHMENT_SCHEMA).option("multiLine", True).json(path)


def enrichment_sections(docs: DataFrame, upload_id: int) -> dict[str, DataFrame]:
    """The four sections of enrichment documents as upload-table rows.

    One document is one row in one task; exploding its maps first and working
    on the exploded rows spreads the rest of the job over the cluster.
    """
    uid = F.lit(upload_id).cast("bigint").alias("upload_id")
    authors = docs.select(uid, F.explode("authors").alias("doi", "authors")).withColumn(
        "received_at", F.current_timestamp()
    )
    venues = docs.select(uid, F.explode("venues_id").alias("doi", "venue_ids"))
    refs = docs.select(uid, F.explode("references").alias("doi", "cited_dois"))
    pubs = docs.select(uid, F.explode("publishers").alias("map_key", "p")).select(
        "upload_id", "map_key", F.col("p.id").alias("id"), F.col("p.name").alias("name")
    )
    return {
        "author_lists": authors,
        "venue_id_lists": venues,
        "reference_lists": refs,
        "publisher_entries": pubs,
    }


def upload_dispatch(upload_log: DataFrame) -> DataFrame:
    """Format of each upload by the text after its path's last dot, case-insensitive.

    csv and json load as relational uploads; a graph export ending in parquet
    loads as triples; anything else (or a path without a dot) is rejected.
    Earlier dots, as in '.v2.json' or '.csv.bak', do not matter.
    """
    suffix = F.when(
        F.col("path").contains("."), F.lower(F.substring_index(F.col("path"), ".", -1))
    )
    sfx = F.col("suffix")
    fmt = F.when(sfx == "csv", F.lit("csv")).when(sfx == "json", F.lit("json")).when(
        (sfx == "parquet") & (F.col("source") == "graph"), F.lit("parquet")
    )
    return (
        upload_log.select("upload_id", "source", suffix.alias("suffix"))
        .withColumn("format", fmt)
        .withColumn("accepted", F.col("format").isNotNull())
    )


def accepted_uploads(upload_log: DataFrame) -> DataFrame:
    return upload_dispatch(upload_log).where("accepted").select("upload_id", "format")


def rejected_uploads(upload_log: DataFrame) -> DataFrame:
    return upload_dispatch(upload_log).where(~F.col("accepted"))
