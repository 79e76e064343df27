"""Jobs over the graph form and over both sources federated: (spark, tables_dir) -> DataFrame.

The relational source is the catalog derived from the upload tables; the graph
source is the catalog read back from `graph_triples`, a second store's export.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import citations as cit
from citeweave.operators import lookups
from citeweave.operators.graph_store import sync_graph
from citeweave.operators.identity import duplicate_works as works_under_several_dois
from citeweave.operators.lookups import rows_named_like
from citeweave.operators import graph
from citeweave.operators.catalog import Catalog, build_catalog
from citeweave.operators.federation import all_authorships, authors_of, conflicts, federate, records_only, source_links, source_union
from citeweave.operators.views import NESTED_COLUMNS, nested_publications, selected_keys
from citeweave.plans.catalog_jobs import (
    DEMO_EVENT, DEMO_ISSUE, DEMO_NAME, DEMO_ORCID, DEMO_PUBLISHER, DEMO_VENUE_ID, DEMO_YEAR, LINKING, NESTING, catalog_from_tables,
    dois_frame,
)
from citeweave.sources.store import (
    new_work_dir,
    ntriples_lines,
    read_triples,
    write_ntriples,
    write_triples,
)
from citeweave.sources.tables import Uploads, read_table


def triples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_triples")


def graph_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    return graph.catalog_from_triples(triples_table(spark, tables_dir), materialize=True)


def sources(spark: SparkSession, tables_dir: str) -> list[Catalog]:
    """The ranked sources: 1 the relational catalog, 2 the graph catalog."""
    return [catalog_from_tables(spark, tables_dir, NESTING), graph_catalog(spark, tables_dir)]


# ---------------------------------------------------------------- graph reading


def graph_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_publications(triples_table(spark, tables_dir))


def graph_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_authorships(triples_table(spark, tables_dir))


def graph_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_citations(triples_table(spark, tables_dir))


def graph_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_venues(triples_table(spark, tables_dir))


# ---------------------------------------------------------------- writing triples


def to_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the relational catalog to triples, save them partitioned by predicate and read them back."""
    path = new_work_dir(spark, "triples")
    write_triples(graph.to_triples(catalog_from_tables(spark, tables_dir)), path)
    return read_triples(spark, path)


def export_ntriples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the graph export as N-Triples text files and return the written lines."""
    path = new_work_dir(spark, "ntriples")
    write_ntriples(ntriples_lines(triples_table(spark, tables_dir)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def graph_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the graph as it was before the newest CSV upload and the newest document, bring it up to date, and return the changes."""
    uploads = Uploads.read(spark, tables_dir)
    sections = {n: getattr(uploads, n) for n in ("author_lists", "venue_id_lists", "reference_lists", "publisher_entries")}
    last_document = reduce(DataFrame.unionByName, [t.select("upload_id") for t in sections.values()]).agg(F.max("upload_id")).first()[0]
    last_lines = uploads.pub_records.agg(F.max("upload_id")).first()[0]
    earlier = {n: t.where(F.col("upload_id") != last_document) for n, t in sections.items()}
    earlier["pub_records"] = uploads.pub_records.where(F.col("upload_id") != last_lines)
    root = new_work_dir(spark, "graph")
    sync_graph(spark, root, graph.to_triples(build_catalog(replace(uploads, **earlier), LINKING)))
    return sync_graph(spark, root, graph.to_triples(build_catalog(uploads, LINKING)))


def triples_roundtrip_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs whose record differs after mapping the catalog to triples and reading it back."""
    cat = catalog_from_tables(spark, tables_dir, NESTING)
    expected = nested_publications(cat).select(*NESTED_COLUMNS)
    path = new_work_dir(spark, "triples")
    write_triples(graph.to_triples(cat), path)
    back = nested_publications(graph.catalog_from_triples(read_triples(spark, path), materialize=True)).select(*NESTED_COLUMNS)
    fields = [c for c in NESTED_COLUMNS if c != "doi"]
    a = expected.select("doi", F.struct(*fields).alias("a"))
    b = back.select("doi", F.struct(*fields).alias("b"))
    j = a.join(b, "doi", "full")
    side = (
        F.when(F.col("b").isNull(), F.lit("catalog"))
        .when(F.col("a").isNull(), F.lit("graph"))
        .otherwise(F.lit("both"))
    )
    return j.where(~F.col("a").eqNullSafe(F.col("b"))).select("doi", side.alias("side"))


# ---------------------------------------------------------------- federation


FEDERATED_COLUMNS = ("source",) + NESTED_COLUMNS
# A publication that both sources hold with different authors, a volume of the large journal, and DOIs of either source.
SHARED_DOI = "doi:10.5171/c.000003109"
SHARED_VOLUME = "20"
PUBLISHED_DOIS = (
    "doi:10.1000/j.000000000", "doi:10.6632/j.000000128", "doi:10.5274/p.000000046",
    "doi:10.2954/p.000000766", "doi:10.4297/x.000007663", "doi:10.1727/c.000076633",
)


def federated_source_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_union(sources(spark, tables_dir))


def federated_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested_publications(federate(sources(spark, tables_dir))).select(*FEDERATED_COLUMNS)


def federated_publications_in_year(spark: SparkSession, tables_dir: str, year: int = DEMO_YEAR) -> DataFrame:
    """Merged records of one year; the winning source's year decides."""
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    return _records(cats, fed, fed.publications.where(F.col("publication_year") == F.lit(int(year))))


def federated_publications_by_author_name(spark: SparkSession, tables_dir: str, text: str = DEMO_NAME) -> DataFrame:
    """Merged records with an author, in any source, whose given or family name contains `text`."""
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    hits = rows_named_like(all_authorships(cats).select("doi", "given_name", "family_name"), text).select("doi")
    return _records(cats, fed, hits)


def federated_most_cited_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    top = cit.most_cited(fed)
    return _records(cats, fed, top).join(top, "doi").select("source", "citations", *NESTED_COLUMNS)


def _records(cats: list[Catalog], fed: Catalog, dois: DataFrame) -> DataFrame:
    """The merged records of some DOIs."""
    wanted = selected_keys(dois)
    return nested_publications(records_only(cats, fed, wanted), wanted).select(*FEDERATED_COLUMNS)


def federated_publications_by_author_id(spark: SparkSession, tables_dir: str, orcid: str = DEMO_ORCID) -> DataFrame:
    """Merged records with this ORCID among the authors in any source."""
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    return _records(cats, fed, fed.authorships.where(F.col("orcid") == F.lit(orcid)))


def federated_publications_in_venue(spark: SparkSession, tables_dir: str, venue_id: str = DEMO_VENUE_ID) -> DataFrame:
    """Merged records whose venue has this id in any source."""
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    return _records(cats, fed, fed.venue_ids.where(F.col("venue_id") == F.lit(venue_id)))


def federated_articles_in_journal(spark: SparkSession, tables_dir: str, venue_id: str = DEMO_VENUE_ID) -> DataFrame:
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    return _records(cats, fed, lookups.journal_article_dois(fed, venue_id))


def federated_articles_in_volume(
    spark: SparkSession, tables_dir: str, volume: str = SHARED_VOLUME, venue_id: str = DEMO_VENUE_ID
) -> DataFrame:
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    return _records(cats, fed, lookups.journal_article_dois(fed, venue_id, volume))


def federated_articles_in_issue(
    spark: SparkSession, tables_dir: str, issue: str = DEMO_ISSUE, volume: str = SHARED_VOLUME, venue_id: str = DEMO_VENUE_ID
) -> DataFrame:
    cats = sources(spark, tables_dir)
    fed = federate(cats)
    return _records(cats, fed, lookups.journal_article_dois(fed, venue_id, volume, issue))


def federated_most_cited_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The venue of the publication that both sources together cite most."""
    return cit.most_cited_venue(federate(sources(spark, tables_dir)))


def federated_venues_by_publisher(spark: SparkSession, tables_dir: str, publisher_id: str = DEMO_PUBLISHER) -> DataFrame:
    return lookups.venues_by_publisher(federate(sources(spark, tables_dir)), publisher_id)


def federated_proceedings_by_event(spark: SparkSession, tables_dir: str, text: str = DEMO_EVENT) -> DataFrame:
    return lookups.proceedings_by_event(federate(sources(spark, tables_dir)), text)


def federated_publication_authors(spark: SparkSession, tables_dir: str, doi: str = SHARED_DOI) -> DataFrame:
    """The authors of one publication as both sources know them."""
    return authors_of(sources(spark, tables_dir), doi)


def federated_distinct_publishers(spark: SparkSession, tables_dir: str, dois=PUBLISHED_DOIS) -> DataFrame:
    return lookups.distinct_publishers(federate(sources(spark, tables_dir)), dois_frame(spark, dois))


def federated_source_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorships, venue ids, citations and publishers of both sources, unmerged."""
    return source_links(sources(spark, tables_dir))


def federated_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields in which the two sources disagree about a publication, which the merge hides."""
    relational, from_graph = sources(spark, tables_dir)
    return conflicts(relational.publications, from_graph.publications)


def duplicate_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works that the sources hold under several DOIs, such as a preprint and its article."""
    return works_under_several_dois(federate(sources(spark, tables_dir)))
