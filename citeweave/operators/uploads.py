"""Typed scan, validation and flattening of raw uploads (before any upsert).

Verbatim repeats share their line key ((upload_id, row_no) for CSV lines,
(upload_id, doi) for enrichment rows), so de-duplicating on the key is enough.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import blank_to_null, infer_type, normalize_label, trim_to_null
from citeweave.sources.tables import Uploads

TEXT_COLUMNS = ("id", "title", "type", "publication_venue", "venue_type", "publisher", "event")
LABEL_COLUMNS = ("issue", "volume", "chapter")
LINE_COLUMNS = (
    "upload_id",
    "row_no",
    "id",
    "title",
    "type",
    "publication_year",
    "issue",
    "volume",
    "chapter",
    "publication_venue",
    "venue_type",
    "publisher",
    "event",
)

MIN_YEAR = 1900
MAX_YEAR = 2100

MISSING_ID = "missing_id"
BAD_YEAR = "bad_year"


def typed_lines(pub_records: DataFrame, distinct: bool = True) -> DataFrame:
    """Publication lines with blanks as NULL and '.0' labels normalized.

    With distinct=False the verbatim repeats are kept; callers that aggregate
    per DOI anyway skip the extra shuffle that de-duplication costs.
    """
    exprs = []
    for name in LINE_COLUMNS:
        if name in TEXT_COLUMNS:
            exprs.append(blank_to_null(name).alias(name))
        elif name in LABEL_COLUMNS:
            exprs.append(normalize_label(name).alias(name))
        else:
            exprs.append(F.col(name))
    lines = pub_records.select(*exprs)
    return lines.dropDuplicates(["upload_id", "row_no"]) if distinct else lines


def line_problem(id_col: Column, year_col: Column) -> Column:
    """Why a line cannot load, or NULL when it can (a missing id wins over a bad year)."""
    return F.when(id_col.isNull(), F.lit(MISSING_ID)).when(
        year_col.isNull() | ~year_col.between(MIN_YEAR, MAX_YEAR), F.lit(BAD_YEAR)
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Typed lines that can load."""
    return lines.where(line_problem(F.col("id"), F.col("publication_year")).isNull())


def quarantine(pub_records: DataFrame) -> DataFrame:
    """One row per distinct line that fails validation: upload_id, row_no, raw id, reason."""
    reason = line_problem(blank_to_null("id"), F.col("publication_year"))
    return (
        pub_records.select("upload_id", "row_no", "id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["upload_id", "row_no"])
    )


def normalized_labels(pub_records: DataFrame) -> DataFrame:
    """Issue and volume labels of each distinct line, cleaned to text."""
    return typed_lines(pub_records).select("upload_id", "row_no", "issue", "volume")


def inferred_types(pub_records: DataFrame) -> DataFrame:
    """Type of each distinct line, inferred from its labels when missing."""
    lines = typed_lines(pub_records)
    return lines.select(
        "upload_id",
        "row_no",
        infer_type("type", "issue", "volume", "chapter").alias("type"),
        F.col("type").isNull().alias("inferred"),
    )


def flatten_authors(author_lists: DataFrame) -> DataFrame:
    """One row per listed author with its 1-based list position, values unchanged."""
    rows = author_lists.select("upload_id", "doi", "authors").dropDuplicates(["upload_id", "doi"])
    return rows.select(
        "upload_id", "doi", F.posexplode("authors").alias("pos0", "a")
    ).select(
        "upload_id",
        "doi",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("a.family").alias("family"),
        F.col("a.given").alias("given"),
        F.col("a.orcid").alias("orcid"),
    )


def flatten_venue_ids(venue_id_lists: DataFrame) -> DataFrame:
    """One row per distinct non-NULL listed venue id, unchanged."""
    rows = venue_id_lists.select("upload_id", "doi", "venue_ids").dropDuplicates(["upload_id", "doi"])
    return (
        rows.select("upload_id", "doi", F.explode("venue_ids").alias("venue_id"))
        .where(F.col("venue_id").isNotNull())
        .distinct()
    )


def flatten_references(reference_lists: DataFrame) -> DataFrame:
    """One row per distinct non-NULL cited DOI of each reference list, unchanged."""
    rows = reference_lists.select("upload_id", "doi", "cited_dois").dropDuplicates(["upload_id", "doi"])
    return (
        rows.select(
            "upload_id",
            F.col("doi").alias("citing_doi"),
            F.explode("cited_dois").alias("cited_doi"),
        )
        .where(F.col("cited_doi").isNotNull())
        .distinct()
    )


def effective_publisher_id(id_col="id", map_key="map_key") -> Column:
    """The trimmed inner id when not blank, else the trimmed map key."""
    return F.coalesce(trim_to_null(id_col), F.regexp_replace(F.col(map_key), r"^\s+|\s+$", ""))


def flatten_publishers(publisher_entries: DataFrame) -> DataFrame:
    """One row per publisher entry with its effective id; the name unchanged."""
    return publisher_entries.select(
        "upload_id", "map_key", effective_publisher_id().alias("publisher_id"), "name"
    )


def cited_by(received: Uploads, dois: list[str]) -> DataFrame:
    """The DOIs in any reference list that was ever sent for some publications."""
    lists = received.reference_lists.where(F.col("doi").isin(dois))
    return lists.select(F.explode("cited_dois").alias("raw")).select(trim_to_null("raw").alias("doi")).where("doi is not null").distinct()


def uploads_about(received: Uploads, dois: list[str]) -> Uploads:
    """The upload rows that the full records of a few publications depend on.

    Besides their own rows these are the lines of what they cite, which tell whether it is loaded,
    and the author lists that name one of their authors, since people go by one name throughout the catalog.
    """
    own = F.col("doi").isin(dois)
    people = received.author_lists.where(own).select(F.explode("authors.orcid").alias("orcid")).select(trim_to_null("orcid").alias("orcid"))
    orcids = [r.orcid for r in people.where("orcid is not null").distinct().collect()]  # the authors of a few publications
    known = F.coalesce(F.exists("authors", lambda a: trim_to_null(a["orcid"]).isin(orcids)), F.lit(False))
    together = received.author_lists.where(own | known).select("doi").distinct()
    needed = together.union(cited_by(received, dois)).distinct()
    lines = received.pub_records
    others = lines.where(~F.col("id").isin(dois)).join(needed.withColumnRenamed("doi", "id"), "id", "left_semi").select(*lines.columns)
    return replace(
        received, pub_records=lines.where(F.col("id").isin(dois)).unionByName(others),
        author_lists=received.author_lists.join(together, "doi", "left_semi").select(*received.author_lists.columns),
        venue_id_lists=received.venue_id_lists.where(own), reference_lists=received.reference_lists.where(own))
