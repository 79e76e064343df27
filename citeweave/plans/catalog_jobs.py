"""Jobs over the relational catalog: (spark, tables_dir) -> DataFrame.

Each job reads the raw upload tables of `tables_dir`, derives the catalog
and returns the requested view. Tables that are read many times, and the
catalog tables themselves, are written while the job is built.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.text import BOOK_CHAPTER, JOURNAL_ARTICLE, PROCEEDINGS_PAPER
from citeweave.operators import citations as cit
from citeweave.operators import identity, impact, lookups, relations, uploads, views
from citeweave.operators.catalog import Catalog, build_catalog
from citeweave.operators.search import search_titles as titles_fitting
from citeweave.sources.store import new_work_dir, read_version, write_version
from citeweave.sources.tables import Uploads

# Arguments of the demo lookups (a heavily used journal, publisher and DOI of the catalog).
DEMO_YEAR = 2019
DEMO_ORCID = "0000-0100-0000-0019"
DEMO_NAME = "ito"
DEMO_VENUE_ID = "issn:2950-0010"
DEMO_VENUE_TITLE = "Open Letters in Scholarly Data"
DEMO_VOLUME = "30"
DEMO_ISSUE = "3"
DEMO_PUBLISHER = "crossref:7"
DEMO_EVENT = "web"
DEMO_DOI = "doi:10.1000/j.000000000"
DEMO_ROOTS = (
    "doi:10.8919/c.000000001",
    "doi:10.8838/p.000000002",
    "doi:10.8757/x.000000003",
    "doi:10.8676/j.000000004",
    "doi:10.8595/c.000000005",
)
DEMO_PUBLISHER_DOIS = (DEMO_DOI,) + DEMO_ROOTS
DEMO_SEARCHES = ("open citation data", "Knowledge graph quality", "reproducible metadata archive")
DEMO_CLOSURE_ROOTS = ("doi:10.1000/j.000000000", "doi:10.8919/c.000000001", "doi:10.8757/x.000000003")


# Catalog tables a job computes once and reads many times (see `build_catalog`).
NESTING = ("publications", "authorships")
LINKING = ("publications",)


def catalog_from_tables(spark: SparkSession, tables_dir: str, materialize=LINKING) -> Catalog:
    """The catalog derived from the upload tables of a folder.

    Jobs that read one catalog table once pass materialize=(); jobs that nest
    records with their authors pass NESTING.
    """
    return build_catalog(Uploads.read(spark, tables_dir), materialize)


def _catalog_about(spark: SparkSession, tables_dir: str, dois: list[str]) -> Catalog:
    """A catalog that holds all that the records of a few publications need; other upload rows are filtered out first."""
    return build_catalog(uploads.uploads_about(Uploads.read(spark, tables_dir), dois), NESTING)


def dois_frame(spark: SparkSession, dois) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dois], "doi string")


# ---------------------------------------------------------------- upsert and scan


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written as a committed version and read from it; publications are partitioned by year."""
    spark = table.sparkSession
    by_year = {name: "publication_year"} if name == "publications" else None
    version = write_version(spark, new_work_dir(spark, name), {name: table}, by_year)
    return read_version(spark, version, [name])[name].select(*table.columns)


def catalog_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(catalog_from_tables(spark, tables_dir, materialize=()).publications, "publications")


def catalog_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(catalog_from_tables(spark, tables_dir, materialize=()).authorships, "authorships")


def catalog_venue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(catalog_from_tables(spark, tables_dir, materialize=()).venue_ids, "venue_ids")


def catalog_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(catalog_from_tables(spark, tables_dir, materialize=()).citations, "citations")


def catalog_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(catalog_from_tables(spark, tables_dir, materialize=()).publishers, "publishers")


def typed_publication_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.typed_lines(Uploads.read(spark, tables_dir).pub_records)


def quarantine_publication_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(uploads.quarantine(Uploads.read(spark, tables_dir).pub_records), "quarantine")


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.normalized_labels(Uploads.read(spark, tables_dir).pub_records)


def infer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.inferred_types(Uploads.read(spark, tables_dir).pub_records)


def flatten_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.flatten_authors(Uploads.read(spark, tables_dir).author_lists)


def flatten_venue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.flatten_venue_ids(Uploads.read(spark, tables_dir).venue_id_lists)


def flatten_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.flatten_references(Uploads.read(spark, tables_dir).reference_lists)


def flatten_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.flatten_publishers(Uploads.read(spark, tables_dir).publisher_entries)


# ---------------------------------------------------------------- entities and views


def distinct_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.distinct_persons(catalog_from_tables(spark, tables_dir))


def derive_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.derive_venues(catalog_from_tables(spark, tables_dir))


def nested_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.nested_venues(catalog_from_tables(spark, tables_dir))


def venue_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.venue_publishers(catalog_from_tables(spark, tables_dir))


def venue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.venue_rows(catalog_from_tables(spark, tables_dir))


def link_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.link_authors(catalog_from_tables(spark, tables_dir, NESTING))


def link_venue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.link_venue_ids(catalog_from_tables(spark, tables_dir))


def resolved_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_from_tables(spark, tables_dir).resolved_citations()


def pending_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    up = Uploads.read(spark, tables_dir)
    return views.pending_links(build_catalog(up), up.author_lists, up.venue_id_lists)


def nested_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.nested_publications(catalog_from_tables(spark, tables_dir, NESTING))


def publication_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.publication_rows(catalog_from_tables(spark, tables_dir))


def entity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.entity_keys(catalog_from_tables(spark, tables_dir))


def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.entity_counts(catalog_from_tables(spark, tables_dir))


def journal_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.publications_of_type(catalog_from_tables(spark, tables_dir, materialize=()), JOURNAL_ARTICLE)


def book_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.publications_of_type(catalog_from_tables(spark, tables_dir, materialize=()), BOOK_CHAPTER)


def proceedings_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.publications_of_type(catalog_from_tables(spark, tables_dir, materialize=()), PROCEEDINGS_PAPER)


def union_subtypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog_from_tables(spark, tables_dir)
    return views.union_subtypes(
        *[(t, views.publications_of_type(cat, t)) for t in (JOURNAL_ARTICLE, BOOK_CHAPTER, PROCEEDINGS_PAPER)]
    )


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.fill_missing(catalog_from_tables(spark, tables_dir, materialize=()).publications)


# ---------------------------------------------------------------- lookups


def publications_in_year(spark: SparkSession, tables_dir: str, year: int = DEMO_YEAR) -> DataFrame:
    return lookups.publications_in_year(catalog_from_tables(spark, tables_dir, NESTING), year)


def publications_by_author_id(spark: SparkSession, tables_dir: str, orcid: str = DEMO_ORCID) -> DataFrame:
    return lookups.publications_by_author_id(catalog_from_tables(spark, tables_dir, NESTING), orcid)


def publications_by_author_name(spark: SparkSession, tables_dir: str, text: str = DEMO_NAME) -> DataFrame:
    return lookups.publications_by_author_name(catalog_from_tables(spark, tables_dir, NESTING), text)


def publications_in_venue(spark: SparkSession, tables_dir: str, venue_id: str = DEMO_VENUE_ID) -> DataFrame:
    return lookups.publications_in_venue(catalog_from_tables(spark, tables_dir, NESTING), venue_id)


def articles_in_journal(spark: SparkSession, tables_dir: str, venue_id: str = DEMO_VENUE_ID) -> DataFrame:
    return lookups.articles_in_journal(catalog_from_tables(spark, tables_dir, NESTING), venue_id)


def articles_in_volume(
    spark: SparkSession, tables_dir: str, volume: str = DEMO_VOLUME, venue_id: str = DEMO_VENUE_ID
) -> DataFrame:
    return lookups.articles_in_volume(catalog_from_tables(spark, tables_dir, NESTING), volume, venue_id)


def articles_in_issue(
    spark: SparkSession,
    tables_dir: str,
    issue: str = DEMO_ISSUE,
    volume: str = DEMO_VOLUME,
    venue_id: str = DEMO_VENUE_ID,
) -> DataFrame:
    return lookups.articles_in_issue(catalog_from_tables(spark, tables_dir, NESTING), issue, volume, venue_id)


def venues_by_publisher(spark: SparkSession, tables_dir: str, publisher_id: str = DEMO_PUBLISHER) -> DataFrame:
    return lookups.venues_by_publisher(catalog_from_tables(spark, tables_dir), publisher_id)


def proceedings_by_event(spark: SparkSession, tables_dir: str, text: str = DEMO_EVENT) -> DataFrame:
    return lookups.proceedings_by_event(catalog_from_tables(spark, tables_dir), text)


def publication_authors(spark: SparkSession, tables_dir: str, doi: str = DEMO_DOI) -> DataFrame:
    return lookups.publication_authors(_catalog_about(spark, tables_dir, [doi]), doi)


def distinct_publishers(spark: SparkSession, tables_dir: str, dois=DEMO_PUBLISHER_DOIS) -> DataFrame:
    """Publishers of the given DOIs. A record depends on its own DOI's lines only, so no others are read."""
    received = Uploads.read(spark, tables_dir)
    lines = received.pub_records.where(F.col("id").isin(list(dois)))
    return lookups.distinct_publishers(build_catalog(replace(received, pub_records=lines)), dois_frame(spark, dois))


def publication_by_doi(spark: SparkSession, tables_dir: str, doi: str = DEMO_DOI) -> DataFrame:
    return lookups.publication_by_doi(_catalog_about(spark, tables_dir, [doi]), doi)


def filter_equals(
    spark: SparkSession, tables_dir: str, publisher_id: str = DEMO_PUBLISHER, type: str = JOURNAL_ARTICLE
) -> DataFrame:
    pubs = catalog_from_tables(spark, tables_dir, materialize=()).publications
    return lookups.filter_equals(pubs, publisher_id=publisher_id, type=type)


# ---------------------------------------------------------------- citations


def citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cit.citation_counts(catalog_from_tables(spark, tables_dir))


def most_cited_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cit.most_cited_publication(catalog_from_tables(spark, tables_dir, NESTING))


def most_cited_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cit.most_cited_venue(catalog_from_tables(spark, tables_dir))


def most_cited_who_and_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cit.most_cited_who_and_where(catalog_from_tables(spark, tables_dir, NESTING))


def cited_publications(spark: SparkSession, tables_dir: str, roots=DEMO_ROOTS) -> DataFrame:
    """The records of what some publications cite. What they cite is bounded by their reference lists."""
    cited = [r.doi for r in uploads.cited_by(Uploads.read(spark, tables_dir), list(roots)).collect()]
    return cit.cited_publications(_catalog_about(spark, tables_dir, [*roots, *cited]), dois_frame(spark, roots))


def citation_closure(spark: SparkSession, tables_dir: str, roots=DEMO_ROOTS, max_depth: int = 2) -> DataFrame:
    edges = catalog_from_tables(spark, tables_dir).resolved_citations()
    return cit.citation_closure(spark, edges, dois_frame(spark, roots), max_depth)


def citation_closure_unbounded(spark: SparkSession, tables_dir: str, roots=DEMO_CLOSURE_ROOTS) -> DataFrame:
    edges = catalog_from_tables(spark, tables_dir).resolved_citations()
    return cit.citation_closure(spark, edges, dois_frame(spark, roots))


def recursive_publication_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full record of every publication, with `cited` naming the records nested in it.

    `cited` is the sorted array of the loaded publications it cites, each of which has its
    own row here. Records can so be nested to any depth, also around cycles, while each
    is stored once.
    """
    cat = catalog_from_tables(spark, tables_dir, NESTING)
    cited = cat.resolved_citations().groupBy(F.col("citing_doi").alias("doi")).agg(F.sort_array(F.collect_set("cited_doi")).alias("cited"))
    return views.nested_publications(cat).join(cited, "doi", "left").select(
        *views.NESTED_COLUMNS, F.coalesce("cited", F.array().cast("array<string>")).alias("cited"))


def reached_publication_records(spark: SparkSession, tables_dir: str, roots=DEMO_CLOSURE_ROOTS) -> DataFrame:
    """The records of the roots and of all they cite, directly or not, until nothing new is found.

    One row per root and reached publication with its depth, 0 for the root itself. A
    record is stored once per root instead of within each record that cites it.
    """
    cat = catalog_from_tables(spark, tables_dir, NESTING)
    start = cat.publications.join(dois_frame(spark, roots), "doi", "left_semi").select(F.col("doi").alias("root_doi"), "doi", F.lit(0).alias("depth"))
    cited = cit.citation_closure(spark, cat.resolved_citations(), dois_frame(spark, roots))
    reached = start.unionByName(cited)
    records = views.nested_publications(cat, reached.select("doi").distinct())
    return reached.join(records, "doi").select("root_doi", "depth", *views.NESTED_COLUMNS)


def venue_citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cit.venue_citation_counts(catalog_from_tables(spark, tables_dir))


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cit.dangling_references(catalog_from_tables(spark, tables_dir))


def citation_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cit.citation_counts_by_year(catalog_from_tables(spark, tables_dir))


def publication_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which publications matter most, if a citation from an influential work counts more."""
    return impact.publication_rank(catalog_from_tables(spark, tables_dir))


def author_citation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers, citations and h-index of every author."""
    return impact.author_citation_impact(catalog_from_tables(spark, tables_dir, NESTING))


def journal_impact_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the recent articles of each journal were cited in each year."""
    return impact.journal_impact_factor(catalog_from_tables(spark, tables_dir))


def citation_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and how closely each publication influences others, through any number of citations."""
    return impact.citation_influence(catalog_from_tables(spark, tables_dir))


def publications_by_venue_title(
    spark: SparkSession, tables_dir: str, title: str = DEMO_VENUE_TITLE, publisher_id: str = DEMO_PUBLISHER
) -> DataFrame:
    """Full records of one venue's publications, also where no venue id is recorded."""
    return lookups.publications_by_venue_title(catalog_from_tables(spark, tables_dir, NESTING), title, publisher_id)


# ---------------------------------------------------------------- identity and relations


def resolved_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who wrote what, with authors without an ORCID recognized by their name and co-authors."""
    return identity.resolved_people(catalog_from_tables(spark, tables_dir))


def resolved_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The venues, with records that share an ISSN or ISBN merged."""
    return identity.resolved_venues(catalog_from_tables(spark, tables_dir))


def coauthor_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who publishes with whom, how often and since when."""
    cat = catalog_from_tables(spark, tables_dir)
    return relations.coauthor_network(identity.resolved_people(cat), cat.publications)


def related_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to read next: for every publication, those that are most often cited together with it."""
    return relations.related_publications(catalog_from_tables(spark, tables_dir))


def search_titles(spark: SparkSession, tables_dir: str, texts=DEMO_SEARCHES) -> DataFrame:
    """The publications whose titles fit a few search texts best."""
    return titles_fitting(catalog_from_tables(spark, tables_dir, materialize=()).publications, list(texts))
