"""Profiling jobs over publication lines, the catalog and author mentions: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.operators import profile, uploads, views
from citeweave.plans.catalog_jobs import catalog_from_tables
from citeweave.sources.store import ensure_checkpoint_dir, new_work_dir
from citeweave.sources.tables import Uploads

# Columns of the publication lines that the input profiles cover.
LINE_PROFILE_COLUMNS = ["title", "type", "publication_year", "issue", "volume", "chapter",
                        "publication_venue", "venue_type", "publisher", "event", "id"]
LINE_TEXT_COLUMNS = ["title", "type", "issue", "volume", "chapter", "publication_venue", "venue_type",
                     "publisher", "event"]
LINE_NUMERIC_COLUMNS = ["publication_year"]
LARGE_TEXT_COLUMNS = ["id", "title", "publication_venue", "publisher", "event"]
# Catalog columns whose values the frequency reports cover.
CATALOG_VALUE_COLUMNS = ["type", "venue_type", "publisher_id", "publication_year"]
CATALOG_DISTINCT_COLUMNS = ["type", "venue_type", "publisher_id", "issue", "volume", "chapter"]
AUTHOR_FIELDS = ["family", "given", "orcid"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.typed_lines(Uploads.read(spark, tables_dir).pub_records)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_profile(_lines(spark, tables_dir), LINE_PROFILE_COLUMNS)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_columns(_lines(spark, tables_dir), LINE_TEXT_COLUMNS, LINE_NUMERIC_COLUMNS)


def year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_stats(catalog_from_tables(spark, tables_dir).publications, "publication_year")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_values(catalog_from_tables(spark, tables_dir).publications, CATALOG_DISTINCT_COLUMNS)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(catalog_from_tables(spark, tables_dir).publications, CATALOG_VALUE_COLUMNS)


def top_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return profile.top_values(value_counts(spark, tables_dir), k)


def counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    pubs = catalog_from_tables(spark, tables_dir).publications
    return profile.counts_by_label(pubs, "publication_year", "type")


def papers_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = views.distinct_persons(catalog_from_tables(spark, tables_dir))
    return people.select("person_key", "orcid", "given_name", "family_name", F.col("publications").alias("papers"))


def top_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k people with most papers, ties to the lowest key; the limit runs before the ranking window."""
    top = papers_per_author(spark, tables_dir).orderBy(F.desc("papers"), F.asc("person_key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("papers"), F.asc("person_key")))
    return top.select(rank.cast("int").alias("rank"), "person_key", "orcid", "given_name", "family_name", "papers")


def papers_per_author_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """How many people have how many papers. The papers per person are saved once, as the bins need their range first."""
    ensure_checkpoint_dir(spark)
    return profile.equal_width_histogram(papers_per_author(spark, tables_dir).select("papers").checkpoint(), "papers", bins)


def authors_per_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many publications have k authors, for each k (0 for none)."""
    cat = catalog_from_tables(spark, tables_dir)
    per_doi = cat.authorships.groupBy("doi").agg(F.count(F.lit(1)).alias("k"))
    ks = cat.publications.select("doi").join(per_doi, "doi", "left").select(
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("authors")
    )
    return ks.groupBy("authors").agg(F.count(F.lit(1)).alias("publications"))


def author_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    mentions = uploads.flatten_authors(Uploads.read(spark, tables_dir).author_lists)
    return profile.blank_profile(mentions, AUTHOR_FIELDS)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct(_lines(spark, tables_dir), LARGE_TEXT_COLUMNS)


def approx_year_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = uploads.valid_lines(_lines(spark, tables_dir))
    q = profile.approx_quantiles(valid, "publication_year", [0.25, 0.5, 0.75])
    return q.select(*[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def profile_by_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the columns of the publication lines fill up with each upload.

    The profile of every upload is saved. The newest upload is profiled from its own lines and
    added to the saved ones, as each further upload would be; earlier lines aren't read again.
    """
    lines, folder = _lines(spark, tables_dir), new_work_dir(spark, "upload-profiles")
    newest = lines.agg(F.max("upload_id")).first()[0]
    for part in (F.col("upload_id") < F.lit(newest), F.col("upload_id") == F.lit(newest)):
        profile.upload_profiles(lines.where(part), LARGE_TEXT_COLUMNS).write.mode("append").parquet(folder)
    saved = spark.read.schema(profile.upload_profiles(lines, LARGE_TEXT_COLUMNS).schema).parquet(folder)
    return profile.profiles_so_far(saved)
