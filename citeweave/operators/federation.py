"""Several catalogs queried as one.

Sources are ranked by their position (1 is first). Publication rows and
publisher names come from the lowest-ranked source holding the key; link
tables (authorships, venue ids, citation edges) are unioned and de-duplicated.
Citations are re-resolved against the merged set of DOIs, so an edge whose
ends live in different sources still counts.

The merge is one grouped aggregate per table keyed by the natural key (`min`
of a struct led by the source rank), so it needs one shuffle per table and no
source is ever collected or looped over row by row.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.catalog import PUBLICATION_COLUMNS, Catalog
from citeweave.operators.components import saved
from citeweave.operators.views import restrict


def _first_wins(parts: list[DataFrame], key: str, cols: list[str]) -> DataFrame:
    ranked = reduce(DataFrame.unionByName, parts)
    best = ranked.groupBy(key).agg(F.min(F.struct("source", *cols)).alias("w"))
    return best.select(key, F.col("w.source").alias("source"), *[F.col("w." + c).alias(c) for c in cols])


def empty_catalog() -> Catalog:
    """A catalog without rows, as a federation of no sources."""
    schemas = {
        "publications": "source int, " + ", ".join(f"{c} {'int' if c == 'publication_year' else 'string'}" for c in PUBLICATION_COLUMNS),
        "authorships": "doi string, person_key string, orcid string, given_name string, family_name string",
        "venue_ids": "doi string, venue_id string",
        "citations": "citing_doi string, cited_doi string, resolved boolean",
        "publishers": "publisher_id string, name string",
    }
    spark = SparkSession.active()
    return Catalog(**{name: spark.createDataFrame([], schema) for name, schema in schemas.items()})


def all_authorships(cats: list[Catalog]) -> DataFrame:
    """The authorships of all sources with the names that each source gives."""
    return reduce(DataFrame.unionByName, [c.authorships for c in cats] or [empty_catalog().authorships])


def source_links(cats: list[Catalog]) -> DataFrame:
    """Plain union of the sources' link tables and publishers, each row tagged with its source rank."""
    columns = ("doi", "target", "given_name", "family_name", "publisher_name")

    def rows(source: int, link: str, table: DataFrame, **named: str) -> DataFrame:
        cells = [(F.col(named[c]) if c in named else F.lit(None).cast("string")).alias(c) for c in columns]
        return table.select(F.lit(source).cast("int").alias("source"), F.lit(link).alias("link"), *cells)

    parts = []
    for i, c in enumerate(cats or [empty_catalog()], start=1):
        parts += [
            rows(i, "author", c.authorships, doi="doi", target="orcid", given_name="given_name", family_name="family_name"),
            rows(i, "venue_id", c.venue_ids, doi="doi", target="venue_id"),
            rows(i, "citation", c.citations, doi="citing_doi", target="cited_doi"),
            rows(i, "publisher", c.publishers, target="publisher_id", publisher_name="name"),
        ]
    return reduce(DataFrame.unionByName, parts)


def authors_of(cats: list[Catalog], doi: str) -> DataFrame:
    """The distinct people that any source gives as authors of a DOI.

    One ORCID is one person, named as by the first source that has the ORCID anywhere;
    people without one are told apart by their names.
    """
    rows = all_authorships(cats).where(F.col("doi") == F.lit(doi)).select("orcid", "given_name", "family_name")
    orcids = rows.where(F.col("orcid").isNotNull()).select("orcid").distinct()
    named = [
        c.authorships.join(orcids, "orcid", "left_semi").groupBy("orcid")
        .agg(F.max(F.struct("family_name", "given_name")).alias("n")).select(F.lit(i).alias("source"), "orcid", "n")
        for i, c in enumerate(cats, start=1)
    ]
    nameless = rows.where(F.col("orcid").isNull()).distinct()
    if not named:
        return nameless
    best = reduce(DataFrame.unionByName, named).groupBy("orcid").agg(F.min(F.struct("source", "n")).alias("w"))
    return best.select("orcid", "w.n.given_name", "w.n.family_name").unionByName(nameless)


def conflicts(first: DataFrame, second: DataFrame) -> DataFrame:
    """(doi, field, relational_value, graph_value) where two publications tables disagree about a DOI."""
    fields = [c for c in PUBLICATION_COLUMNS if c != "doi"]

    def values(side: str):
        return [F.col(f"{side}.{c}").cast("string") for c in fields]

    pairs = first.alias("a").join(second.alias("b"), F.col("a.doi") == F.col("b.doi"))
    cells = F.array(*[F.struct(F.lit(f).alias("field"), x.alias("relational_value"), y.alias("graph_value"))
                      for f, x, y in zip(fields, values("a"), values("b"), strict=True)])
    return pairs.select(F.col("a.doi").alias("doi"), F.inline(cells)).where("not (relational_value <=> graph_value)")


def source_union(cats: list[Catalog]) -> DataFrame:
    """Plain union of the sources' publications, each row tagged with its source rank."""
    parts = [
        c.publications.select(F.lit(i).cast("int").alias("source"), *PUBLICATION_COLUMNS)
        for i, c in enumerate(cats, start=1)
    ]
    return reduce(DataFrame.unionByName, parts or [empty_catalog().publications])


def citing_only(cats: list[Catalog], merged: Catalog, dois: DataFrame) -> Catalog:
    """The merged catalog with the citations that some publications make.

    They are picked before repeats are left out and the cited works looked up, so that all other edges stay where they are.
    """
    if not cats:
        return merged
    citing = dois.select(F.col("doi").alias("citing_doi"))
    edges = _raw_edges(cats).join(citing, "citing_doi", "left_semi").distinct()
    loaded = merged.publications.select("doi")
    for end in ("citing_doi", "cited_doi"):
        edges = edges.join(loaded.withColumnRenamed("doi", end), end, "left_semi")
    return replace(merged, citations=edges.select("citing_doi", "cited_doi", F.lit(True).alias("resolved")))


def records_only(cats: list[Catalog], merged: Catalog, dois: DataFrame) -> Catalog:
    """The merged catalog with all that the records of some publications need, and no more.

    `dois` are distinct and saved. Rows are picked in each source before the sources are merged. People go by one name
    throughout the catalog, so the authors' other authorships are kept.
    """
    if not cats:
        return merged
    own = reduce(DataFrame.unionByName, [restrict(c.authorships, dois).select("person_key") for c in cats])
    people = saved(own.distinct(), "people-of-records")
    few = federate([replace(c, publications=restrict(c.publications, dois), venue_ids=restrict(c.venue_ids, dois),
                            authorships=c.authorships.join(people, "person_key", "left_semi").select(*c.authorships.columns)) for c in cats])
    return replace(citing_only(cats, merged, dois), publications=few.publications, venue_ids=few.venue_ids, authorships=few.authorships)


def _raw_edges(cats: list[Catalog]) -> DataFrame:
    """The sources' citation edges before they are looked up, repeats included."""
    return reduce(DataFrame.unionByName, [(c.citations if c.all_edges is None else c.all_edges).select("citing_doi", "cited_doi") for c in cats])


def federate(cats: list[Catalog]) -> Catalog:
    """Merge ranked catalogs into one; `publications` carries the winning `source` column. No sources give an empty catalog."""
    if not cats:
        return empty_catalog()
    pub_cols = [c for c in PUBLICATION_COLUMNS if c != "doi"]
    publications = _first_wins(
        [c.publications.select(F.lit(i).cast("int").alias("source"), *PUBLICATION_COLUMNS)
         for i, c in enumerate(cats, start=1)],
        "doi",
        pub_cols,
    ).select("source", *PUBLICATION_COLUMNS)
    publishers = _first_wins(
        [c.publishers.select(F.lit(i).cast("int").alias("source"), "publisher_id", "name")
         for i, c in enumerate(cats, start=1)],
        "publisher_id",
        ["name"],
    ).select("publisher_id", "name")
    authorships = (
        reduce(DataFrame.unionByName, [c.authorships for c in cats])
        .groupBy("doi", "person_key")
        .agg(F.max("orcid").alias("orcid"), F.max(F.struct("family_name", "given_name")).alias("n"))
        .select("doi", "person_key", "orcid", "n.given_name", "n.family_name")
    )
    venue_ids = reduce(DataFrame.unionByName, [c.venue_ids.select("doi", "venue_id") for c in cats]).distinct()
    # The edges are looked up in the merged catalog only, and dealt by the citing DOI once for that and for leaving out repeats.
    edges = _raw_edges(cats).repartition("citing_doi").distinct()
    loaded = publications.select("doi")
    citing = loaded.select(F.col("doi").alias("citing_doi"), F.lit(True).alias("_a"))
    cited = loaded.select(F.col("doi").alias("cited_doi"), F.lit(True).alias("_b"))
    citations = (
        edges.join(citing, "citing_doi", "left")
        .join(cited, "cited_doi", "left")
        .select("citing_doi", "cited_doi", (F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("resolved"))
    )
    return Catalog(
        publications=publications,
        authorships=authorships,
        venue_ids=venue_ids,
        citations=citations,
        publishers=publishers,
        loaded_edges=edges.join(loaded.select(F.col("doi").alias("citing_doi")), "citing_doi", "left_semi"),
    )
