"""The catalog: five normalized tables keyed by natural ids, built by upserting uploads.

    publications (doi, title, type, publication_year, issue, volume, chapter,
                  venue_title, venue_type, publisher_id, event)          key doi
    authorships  (doi, person_key, orcid, given_name, family_name)       key doi, person_key
    venue_ids    (doi, venue_id)                                         key doi, venue_id
    citations    (citing_doi, cited_doi, resolved)                       key citing_doi, cited_doi
    publishers   (publisher_id, name)                                    key publisher_id

Upsert rule: per key the greatest upload wins (for CSV lines then the greatest
row number). A NULL enrichment list means "section missing" and never replaces
an earlier list; an empty list does and means "none". Because the winner is a
maximum, loading uploads in any order, or twice, yields the same tables.

Links are resolved at query time, so CSV and JSON uploads can come in any order:
authorships and venue ids are kept for loaded DOIs, citations keep every edge
and mark it resolved when both ends are loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.keys import person_key
from citeweave.functions.text import blank_to_null, infer_type, trim_to_null
from citeweave.operators.uploads import effective_publisher_id, typed_lines, valid_lines
from citeweave.sources.tables import Uploads

PUBLICATION_COLUMNS = (
    "doi",
    "title",
    "type",
    "publication_year",
    "issue",
    "volume",
    "chapter",
    "venue_title",
    "venue_type",
    "publisher_id",
    "event",
)
AUTHORSHIP_COLUMNS = ("doi", "person_key", "orcid", "given_name", "family_name")
VENUE_ID_COLUMNS = ("doi", "venue_id")
CITATION_COLUMNS = ("citing_doi", "cited_doi", "resolved")
PUBLISHER_COLUMNS = ("publisher_id", "name")

TABLE_KEYS = {
    "publications": ("doi",),
    "authorships": ("doi", "person_key"),
    "venue_ids": ("doi", "venue_id"),
    "citations": ("citing_doi", "cited_doi"),
    "publishers": ("publisher_id",),
}
TABLE_NAMES = tuple(TABLE_KEYS)


@dataclass(frozen=True)
class Catalog:
    """The five tables. `loaded_edges`, where given, has (citing_doi, cited_doi) of all loaded citing
    publications before the cited ones are looked up, so that counts need not look each edge up.
    `all_edges`, where given, has those of `citations` before either end is looked up."""

    publications: DataFrame
    authorships: DataFrame
    venue_ids: DataFrame
    citations: DataFrame
    publishers: DataFrame
    loaded_edges: DataFrame | None = None
    all_edges: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in TABLE_NAMES}

    def resolved_citations(self) -> DataFrame:
        """Edges whose both ends are loaded publications."""
        return self.citations.where("resolved").select("citing_doi", "cited_doi")


def current_publications(pub_records: DataFrame) -> DataFrame:
    """One current record per DOI: the valid line with the greatest (upload_id, row_no).

    Aggregating the max of a struct whose first fields are the ordering keys keeps
    the whole winning line; verbatim repeats are identical, so no prior
    de-duplication shuffle is needed.
    """
    lines = valid_lines(typed_lines(pub_records, distinct=False))
    payload = [c for c in lines.columns if c not in ("upload_id", "row_no", "id")]
    best = lines.groupBy(F.col("id").alias("doi")).agg(
        F.max(F.struct("upload_id", "row_no", *payload)).alias("w")
    )

    def w(c: str):
        return F.col("w." + c)

    return best.select(
        "doi",
        w("title").alias("title"),
        infer_type(w("type"), w("issue"), w("volume"), w("chapter")).alias("type"),
        w("publication_year").alias("publication_year"),
        w("issue").alias("issue"),
        w("volume").alias("volume"),
        w("chapter").alias("chapter"),
        w("publication_venue").alias("venue_title"),
        w("venue_type").alias("venue_type"),
        w("publisher").alias("publisher_id"),
        w("event").alias("event"),
    )


def current_lists(df: DataFrame, list_col: str) -> DataFrame:
    """Per DOI, the list of the greatest upload whose list is not NULL."""
    return (
        df.where(F.col(list_col).isNotNull())
        .groupBy("doi")
        .agg(F.max_by(list_col, "upload_id").alias(list_col))
    )


def loaded_dois(publications: DataFrame) -> DataFrame:
    return publications.select("doi")


def current_authorships(author_lists: DataFrame, publications: DataFrame | None) -> DataFrame:
    """Authorships of the current author lists, one row per (doi, person_key).

    Names and ORCIDs are trimmed and blank becomes NULL. Within a list a repeated
    person keeps the greatest (family_name, given_name), NULL lowest. With
    `publications` given, only loaded DOIs are kept.
    """
    lists = current_lists(author_lists, "authors")
    if publications is not None:
        lists = lists.join(loaded_dois(publications), "doi", "left_semi")
    mentions = lists.select("doi", F.explode("authors").alias("a")).select(
        "doi",
        trim_to_null("a.orcid").alias("orcid"),
        trim_to_null("a.given").alias("given_name"),
        trim_to_null("a.family").alias("family_name"),
    )
    mentions = mentions.withColumn(
        "person_key", person_key("orcid", "doi", "family_name", "given_name")
    )
    return (
        mentions.groupBy("doi", "person_key")
        .agg(F.max("orcid").alias("orcid"), F.max(F.struct("family_name", "given_name")).alias("n"))
        .select("doi", "person_key", "orcid", "n.given_name", "n.family_name")
    )


def current_venue_ids(venue_id_lists: DataFrame, publications: DataFrame | None) -> DataFrame:
    """Distinct (doi, venue_id) pairs of the current venue id lists, trimmed."""
    lists = current_lists(venue_id_lists, "venue_ids")
    if publications is not None:
        lists = lists.join(loaded_dois(publications), "doi", "left_semi")
    return (
        lists.select("doi", F.explode("venue_ids").alias("raw"))
        .select("doi", trim_to_null("raw").alias("venue_id"))
        .where(F.col("venue_id").isNotNull())
        .distinct()
    )


def current_edges(reference_lists: DataFrame, publications: DataFrame) -> DataFrame:
    """Distinct (citing_doi, cited_doi, citing_loaded) of the current reference lists.

    The citing side is checked against the loaded DOIs before the explode (one row per list).
    """
    lists = current_lists(reference_lists, "cited_dois")
    citing = publications.select(F.col("doi").alias("_citing"))
    lists = lists.join(citing, F.col("doi") == F.col("_citing"), "left").select(
        F.col("doi").alias("citing_doi"),
        "cited_dois",
        F.col("_citing").isNotNull().alias("citing_loaded"),
    )
    return (
        lists.select("citing_doi", "citing_loaded", F.explode("cited_dois").alias("raw"))
        .select("citing_doi", "citing_loaded", trim_to_null("raw").alias("cited_doi"))
        .where(F.col("cited_doi").isNotNull())
        .dropDuplicates(["citing_doi", "cited_doi"])
    )


def current_citations(edges: DataFrame, publications: DataFrame) -> DataFrame:
    """All edges, dangling ones included; those whose both ends are loaded are resolved.

    A heavily cited DOI is a hot key of this join. Jobs that only count use
    `Catalog.loaded_edges`, which are aggregated before any join.
    """
    cited = publications.select(F.col("doi").alias("_cited"))
    return edges.join(cited, F.col("cited_doi") == F.col("_cited"), "left").select(
        "citing_doi",
        "cited_doi",
        (F.col("citing_loaded") & F.col("_cited").isNotNull()).alias("resolved"),
    )


def current_publishers(publisher_entries: DataFrame) -> DataFrame:
    """One name per publisher id: from its greatest upload, then the greatest name."""
    entries = publisher_entries.select(
        "upload_id",
        effective_publisher_id().alias("publisher_id"),
        blank_to_null("name").alias("name"),
    )
    return (
        entries.groupBy("publisher_id")
        .agg(F.max(F.struct("upload_id", "name")).alias("w"))
        .select("publisher_id", F.col("w.name").alias("name"))
    )


def build_catalog(uploads: Uploads, materialize=()) -> Catalog:
    """The catalog of all given uploads, as a lazy plan.

    Every link table is filtered by the set of loaded DOIs, and people's names
    are gathered over all their authorships, so a query that nests records
    refers to the publications and authorships tables many times; Spark cannot
    reuse those branches because each prunes different columns. The tables
    named in `materialize` (True means just "publications") are computed once
    and saved as reliable checkpoints in the session's checkpoint folder, which
    survive lost executors; every branch then reads the saved table instead of
    recomputing it from the upload rows.
    """
    wanted = {"publications"} if materialize is True else set(materialize or ())
    pubs = current_publications(uploads.pub_records)
    if wanted:
        from citeweave.sources.store import ensure_checkpoint_dir

        ensure_checkpoint_dir(pubs.sparkSession)
    if "publications" in wanted:
        pubs = pubs.checkpoint()
    edges = current_edges(uploads.reference_lists, pubs)
    loaded_edges = edges.where("citing_loaded").select("citing_doi", "cited_doi")
    all_edges = edges.select("citing_doi", "cited_doi")
    cat = Catalog(
        publications=pubs,
        authorships=current_authorships(uploads.author_lists, pubs),
        venue_ids=current_venue_ids(uploads.venue_id_lists, pubs),
        citations=current_citations(edges, pubs),
        publishers=current_publishers(uploads.publisher_entries),
        loaded_edges=loaded_edges,
        all_edges=all_edges,
    )
    later = [n for n in TABLE_NAMES if n in wanted and n != "publications"]
    if not later:
        return cat
    tables = cat.tables()
    for n in later:
        tables[n] = tables[n].checkpoint()
    return Catalog(**tables, loaded_edges=loaded_edges, all_edges=all_edges)
