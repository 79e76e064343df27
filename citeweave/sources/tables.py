"""Scans of the raw upload tables.

Uploads arrive as Parquet tables, one per kind of upload section:

    pub_records        one row per publication CSV line
    author_lists       one row per DOI of an enrichment document's authors section
    venue_id_lists     one row per DOI of its venues_id section
    reference_lists    one row per citing DOI of its references section
    publisher_entries  one row per entry of its publishers section
    graph_triples      a graph-store export of a second catalog
    upload_log         one row per received file

Scans are lazy; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOAD_TABLES = (
    "pub_records",
    "author_lists",
    "venue_id_lists",
    "reference_lists",
    "publisher_entries",
    "graph_triples",
    "upload_log",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Uploads:
    """The raw upload tables of one folder, as lazy DataFrames."""

    pub_records: DataFrame
    author_lists: DataFrame
    venue_id_lists: DataFrame
    reference_lists: DataFrame
    publisher_entries: DataFrame
    graph_triples: DataFrame
    upload_log: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Uploads":
        return cls(**{n: read_table(spark, tables_dir, n) for n in UPLOAD_TABLES})

    def only(self, upload_ids) -> "Uploads":
        """Rows of the listed uploads only (a short list of upload ids, such as one batch)."""
        ids = [int(i) for i in upload_ids]

        def keep(df: DataFrame | None) -> DataFrame | None:
            return None if df is None else df.where(F.col("upload_id").isin(ids))

        return Uploads(
            pub_records=keep(self.pub_records),
            author_lists=keep(self.author_lists),
            venue_id_lists=keep(self.venue_id_lists),
            reference_lists=keep(self.reference_lists),
            publisher_entries=keep(self.publisher_entries),
            graph_triples=self.graph_triples,
            upload_log=self.upload_log,
        )

    def restrict(self, upload_ids: DataFrame) -> "Uploads":
        """Keep only rows of the given uploads (a DataFrame with column upload_id)."""
        ids = upload_ids.select("upload_id")

        def keep(df: DataFrame) -> DataFrame:
            return df.join(ids, "upload_id", "left_semi")

        return Uploads(
            pub_records=keep(self.pub_records),
            author_lists=keep(self.author_lists),
            venue_id_lists=keep(self.venue_id_lists),
            reference_lists=keep(self.reference_lists),
            publisher_entries=keep(self.publisher_entries),
            graph_triples=self.graph_triples,
            upload_log=self.upload_log,
        )
