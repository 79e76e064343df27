"""Citation ranking and traversal over the resolved citation graph.

Counting is a plain grouped count with a map-side partial aggregate, so a DOI
that receives a large share of all citations costs one partial row per task.
The top-k runs before any nesting (TakeOrderedAndProject keeps k rows per
task), and only the winner is nested.

Traversal is breadth-first over (root, doi) frontiers. Each step joins the
frontier to the edge table and anti-joins what was already reached, so paths
are never enumerated and cycles end. Each step is saved, so no step repeats
the plan of those before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.catalog import Catalog
from citeweave.operators.components import saved
from citeweave.operators.views import (
    NESTED_COLUMNS,
    VENUE_KEY,
    join_null_safe,
    link_authors,
    nested_publications,
    nested_venues,
    with_publisher_name,
)


def counts_of(edges: DataFrame) -> DataFrame:
    """Incoming citations per cited DOI over distinct (citing_doi, cited_doi) edges."""
    return edges.groupBy("cited_doi").agg(F.count("*").alias("citations"))


def numbered_citations(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """The publications as (doi, id), and their distinct resolved citations as (citing, cited) of these ids.

    Steps that send citations around again and again move two numbers instead of two DOIs.
    The numbers ascend with the DOIs, so ordering by them is ordering by DOI.
    """
    numbers = saved(cat.publications.select("doi").orderBy("doi").select("doi", F.monotonically_increasing_id().alias("id")), "numbers")
    edges = cat.resolved_citations() if cat.loaded_edges is None else cat.loaded_edges
    known = edges.join(numbers.toDF("citing_doi", "citing"), "citing_doi").join(numbers.toDF("cited_doi", "cited"), "cited_doi")
    return numbers, saved(known.select("citing", "cited").distinct(), "citations")


def citation_counts(cat: Catalog) -> DataFrame:
    """Resolved incoming citations per cited publication.

    Edges are counted before the cited publication is looked up, so one that a large
    share of all edges point at is a single row by then.
    """
    if cat.loaded_edges is None:
        return counts_of(cat.resolved_citations())
    loaded = cat.publications.select(F.col("doi").alias("cited_doi"))
    return counts_of(cat.loaded_edges).join(loaded, "cited_doi", "left_semi")


def most_cited(cat: Catalog) -> DataFrame:
    """The one (doi, citations) with most citations, ties to the lowest DOI; no rows when nothing is cited.

    It is computed here, once, so the plans that use it filter by a known DOI.
    """
    best = citation_counts(cat).orderBy(F.desc("citations"), F.asc("cited_doi")).limit(1).collect()
    return cat.publications.sparkSession.createDataFrame([tuple(r) for r in best], "doi string, citations bigint")


def most_cited_publication(cat: Catalog) -> DataFrame:
    """The winner's nested record plus its citation count; no rows when nothing is cited."""
    top = most_cited(cat)
    return nested_publications(cat, top).join(top, "doi").select(*NESTED_COLUMNS, "citations")


def most_cited_venue(cat: Catalog) -> DataFrame:
    """The venue of the most-cited publication (citations are not summed per venue)."""
    top = most_cited(cat)
    winner = cat.publications.join(top, "doi", "left_semi").where(F.col("venue_title").isNotNull())
    key = winner.select(*VENUE_KEY)
    venue_pubs = join_null_safe(cat.publications, key, VENUE_KEY, "left_semi")
    return nested_venues(cat, venue_pubs)


def most_cited_who_and_where(cat: Catalog) -> DataFrame:
    """The most-cited publication, one row per author (a NULL row without), and its publisher."""
    top = most_cited(cat)
    pub = with_publisher_name(cat.publications.join(top, "doi"), cat).select(
        "doi", "title", "citations", "publisher_id", "publisher_name"
    )
    people = link_authors(cat, top).select("doi", "person_key", "orcid", "given_name", "family_name")
    return pub.join(people, "doi", "left").select(
        "doi",
        "title",
        "citations",
        "person_key",
        "orcid",
        "given_name",
        "family_name",
        "publisher_id",
        "publisher_name",
    )



def cited_publications(cat: Catalog, roots: DataFrame) -> DataFrame:
    """Full records of everything each root cites directly, one row per (root_doi, doi)."""
    edges = cat.resolved_citations().join(
        roots.select(F.col("doi").alias("citing_doi")).distinct(), "citing_doi", "left_semi"
    )
    pairs = edges.select(F.col("citing_doi").alias("root_doi"), F.col("cited_doi").alias("doi"))
    records = nested_publications(cat, pairs.select("doi"))
    return pairs.join(records, "doi").select("root_doi", *NESTED_COLUMNS)


def _step(frontier: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Next frontier candidates: (root_doi, doi, depth) one edge further, root excluded."""
    return (
        frontier.select("root_doi", F.col("doi").alias("citing_doi"))
        .join(edges, "citing_doi")
        .select("root_doi", F.col("cited_doi").alias("doi"))
        .where(F.col("doi") != F.col("root_doi"))
        .distinct()
        .withColumn("depth", F.lit(depth))
    )


def citation_closure(
    spark: SparkSession, edges: DataFrame, roots: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """The transitive closure from the roots, followed until no new (root, doi) appears.

    Each step's new frontier is saved in the cluster's shared folder, and the reached set is the union of those saved
    frontiers: lineage stays one step long however deep the graph is, nothing
    reached is rewritten, and a lost executor recomputes at most one step. The size of a saved
    frontier is known, so a small one is sent to the edges, which stay where they are.
    `max_steps` is the greatest depth; without it, all that can be reached is found.
    """
    e = saved(edges.select("citing_doi", "cited_doi"), "edges")
    start = roots.select(F.col("doi").alias("root_doi"), F.col("doi")).distinct()
    frontier = saved(_step(start, e, 1), "frontier")
    frontiers = [frontier]
    depth = 1
    while max_steps is None or depth < max_steps:
        depth += 1
        reached = reduce(DataFrame.unionByName, frontiers).select("root_doi", "doi")
        nxt = _step(frontier.select("root_doi", "doi"), e, depth)
        frontier = saved(nxt.join(reached, ["root_doi", "doi"], "left_anti"), "frontier")
        if frontier.isEmpty():
            break
        frontiers.append(frontier)
    reached = reduce(DataFrame.unionByName, frontiers)
    return reached.select("root_doi", "doi", F.col("depth").cast("int").alias("depth"))


def venue_citation_counts(cat: Catalog) -> DataFrame:
    """Resolved incoming citations summed per derived venue, with its publication count.

    The venue-level ranking (most_cited_venue is the venue of the most-cited
    publication instead). Counts are aggregated per cited DOI first and then
    per venue, so a heavily cited DOI is one partial row per task.
    """
    per_doi = citation_counts(cat).select(F.col("cited_doi").alias("doi"), "citations")
    pubs = cat.publications.where(F.col("venue_title").isNotNull()).select("doi", *VENUE_KEY)
    return (
        pubs.join(per_doi, "doi", "left")
        .groupBy(*VENUE_KEY)
        .agg(
            F.count(F.lit(1)).alias("publications"),
            F.coalesce(F.sum("citations"), F.lit(0)).cast("bigint").alias("citations"),
        )
    )


def dangling_references(cat: Catalog) -> DataFrame:
    """Referenced DOIs that are not loaded, with the number of loaded publications citing each.

    These are the works to load next: an edge from a loaded publication to an
    unknown DOI waits in the citation table until the cited work arrives.
    """
    edges = cat.loaded_edges
    if edges is None:
        loaded = cat.publications.select(F.col("doi").alias("citing_doi"))
        edges = cat.citations.where(~F.col("resolved")).join(loaded, "citing_doi", "left_semi")
    known = cat.publications.select(F.col("doi").alias("cited_doi"))
    counts = counts_of(edges).select("cited_doi", F.col("citations").alias("citing_publications"))
    return counts.join(known, "cited_doi", "left_anti")


def citation_counts_by_year(cat: Catalog) -> DataFrame:
    """Resolved citations received per publication year and type of the cited work."""
    works = cat.publications.select(F.col("doi").alias("cited_doi"), "publication_year", "type")
    return citation_counts(cat).join(works, "cited_doi").groupBy("publication_year", "type").agg(F.sum("citations").alias("citations"))
