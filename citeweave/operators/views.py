"""Derived entities and views over a catalog: venues, people, links and nested records.

Nested records are built by aggregating each child table per DOI first and then
left-joining the aggregates on `doi`: joining raw children would multiply
authors by venue ids by citations before de-duplicating. Optional `dois`
restricts every child table with a semi-join before its aggregation, so a
lookup only aggregates the children of the publications it returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.keys import NAMELESS_PREFIX, entity_id
from citeweave.functions.text import BOOK_CHAPTER, JOURNAL_ARTICLE, PROCEEDINGS_PAPER
from citeweave.operators.catalog import PUBLICATION_COLUMNS, Catalog, current_lists
from citeweave.operators.components import saved

VENUE_KEY = ("venue_type", "venue_title", "publisher_id")
NESTED_COLUMNS = (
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
    "publisher_name",
    "event",
    "venue_ids",
    "authors",
    "cites",
)
NESTED_VENUE_COLUMNS = ("venue_type", "venue_title", "event", "publisher_id", "publisher_name", "venue_ids")

SUBTYPE_COLUMNS = {
    JOURNAL_ARTICLE: ("doi", "title", "publication_year", "issue", "volume", "venue_title", "publisher_id"),
    BOOK_CHAPTER: ("doi", "title", "publication_year", "chapter", "venue_title", "publisher_id"),
    PROCEEDINGS_PAPER: ("doi", "title", "publication_year", "venue_title", "publisher_id", "event"),
}


def joined_sorted_set(c) -> Column:
    """Distinct values of a group, sorted ascending and joined with ';' ('' for none)."""
    return F.coalesce(F.concat_ws(";", F.sort_array(F.collect_set(c))), F.lit(""))


def join_null_safe(left: DataFrame, right: DataFrame, cols, how: str = "inner") -> DataFrame:
    """Equi-join on `cols` where NULL equals NULL; the result keeps the left key columns.

    The right keys are renamed first, so both sides may come from the same plan.
    """
    renamed = right.select(
        *[F.col(c).alias("_r_" + c) if c in cols else F.col(c) for c in right.columns]
    )
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_r_" + c)) for c in cols])
    return left.join(renamed, cond, how).drop(*["_r_" + c for c in cols])


def restrict(df: DataFrame, dois: DataFrame | None, col: str = "doi") -> DataFrame:
    """Rows of `df` whose `col` is among the `doi` values of `dois` (a semi-join; repeats are harmless)."""
    if dois is None:
        return df
    return df.join(dois.select(F.col("doi").alias(col)), col, "left_semi")


def selected_keys(dois: DataFrame) -> DataFrame:
    """The distinct selected DOIs, computed once and saved.

    A nested lookup restricts every child table by its selection; saving the
    selection keeps an expensive one (a name search, a filter on exploded
    lists) from being recomputed for each child. The size of its files is known, so a small
    selection is sent to the child tables, which stay where they are.
    """
    return saved(dois.select("doi").distinct(), "selected-keys")


# ---------------------------------------------------------------- people


def _nameless() -> Column:
    """Whether a person is known by one publication and name only, so that no other authorship has the same key."""
    return F.coalesce(F.col("person_key").startswith(NAMELESS_PREFIX), F.lit(False))


def distinct_persons(cat: Catalog, person_keys: DataFrame | None = None) -> DataFrame:
    """One row per person_key: its ORCID, the greatest (family, given) name, its DOI count.

    A very common ORCID is a hot grouping key; the partial (map-side) aggregate
    collapses it before the shuffle. An authorship whose key is its own is a person as it is and isn't shuffled.
    """
    a = cat.authorships
    if person_keys is not None:
        a = a.join(person_keys.select("person_key"), "person_key", "left_semi")
    alone = a.where(_nameless()).select("person_key", "orcid", "given_name", "family_name", F.lit(1).cast("bigint").alias("publications"))
    return _persons_of_many(a).unionByName(alone)


def _persons_of_many(authorships: DataFrame) -> DataFrame:
    """`distinct_persons` of the keys that several authorships can have."""
    return authorships.where(~_nameless()).groupBy("person_key").agg(
        F.max("orcid").alias("orcid"),
        F.max(F.struct("family_name", "given_name")).alias("n"),
        F.count("*").alias("publications"),
    ).select("person_key", "orcid", "n.given_name", "n.family_name", "publications")


def named_authors(cat: Catalog, dois: DataFrame | None = None) -> DataFrame:
    """One row per authorship, with the person's catalog-wide name: doi, person_key, orcid, given_name and family_name.

    Only people with several authorships are looked up.
    """
    a = restrict(cat.authorships, dois)
    many = a.where(~_nameless()).select("doi", "person_key")
    everywhere = cat.authorships if dois is None else cat.authorships.join(many.select("person_key"), "person_key", "left_semi")
    columns = ["doi", "person_key", "orcid", "given_name", "family_name"]
    named = many.join(_persons_of_many(everywhere), "person_key").select(*columns)
    return named.unionByName(a.where(_nameless()).select(*columns))


def link_authors(cat: Catalog, dois: DataFrame | None = None) -> DataFrame:
    """One row per authorship, with the person's catalog-wide name and the paper's title and year."""
    pubs = restrict(cat.publications, dois).select("doi", "title", "publication_year")
    return named_authors(cat, dois).join(pubs, "doi").select(
        "doi", "person_key", "orcid", "given_name", "family_name", "title", "publication_year"
    )


def author_entry(orcid="orcid", family="family_name", given="given_name") -> Column:
    """'orcid,family_name,given_name' with NULL as empty."""
    return F.concat_ws(
        ",",
        *[F.coalesce(F.col(c), F.lit("")) for c in (orcid, family, given)],
    )


# ---------------------------------------------------------------- venues


def link_venue_ids(cat: Catalog) -> DataFrame:
    """Venue ids of publications that have a venue title, with the venue's key."""
    pubs = cat.publications.where(F.col("venue_title").isNotNull()).select("doi", *VENUE_KEY)
    return pubs.join(cat.venue_ids, "doi").select("doi", "venue_id", *VENUE_KEY)


def venues_without_ids(publications: DataFrame) -> DataFrame:
    """The venue key, event and number of publications of each venue."""
    return publications.where(F.col("venue_title").isNotNull()).groupBy(*VENUE_KEY).agg(
        F.min(F.when(F.col("venue_type") == "proceedings", F.col("event"))).alias("event"),
        F.count("*").alias("publications"),
    )


def derive_venues(cat: Catalog, publications: DataFrame | None = None) -> DataFrame:
    """Distinct venues by (venue_type, venue_title, publisher_id), NULL parts equal.

    event is the least non-NULL event of a proceedings venue's publications;
    venue_ids the sorted distinct ids of all its publications. A venue holding a
    large share of all rows only grows its partial aggregates, never a list.
    """
    pubs = (publications if publications is not None else cat.publications).where(
        F.col("venue_title").isNotNull()
    )
    ids = (
        pubs.select("doi", *VENUE_KEY)
        .join(cat.venue_ids, "doi")
        .groupBy(*VENUE_KEY)
        .agg(joined_sorted_set("venue_id").alias("venue_ids"))
    )
    out = join_null_safe(venues_without_ids(pubs), ids, VENUE_KEY, "left")
    return out.select(
        *VENUE_KEY, "event", F.coalesce(F.col("venue_ids"), F.lit("")).alias("venue_ids"), "publications"
    )


def with_publisher_name(df: DataFrame, cat: Catalog) -> DataFrame:
    """Left join of the publisher name on publisher_id; unknown ids keep a NULL name."""
    names = cat.publishers.select("publisher_id", F.col("name").alias("publisher_name"))
    return df.join(names, "publisher_id", "left")


def venue_publishers(cat: Catalog) -> DataFrame:
    return with_publisher_name(venues_without_ids(cat.publications), cat).select(*VENUE_KEY, "publisher_name")


def nested_venues(cat: Catalog, publications: DataFrame | None = None) -> DataFrame:
    """One record per venue with its id set and publisher name."""
    v = derive_venues(cat, publications)
    return with_publisher_name(v, cat).select(*NESTED_VENUE_COLUMNS)


def venue_rows(cat: Catalog) -> DataFrame:
    """One row per (venue, venue id); a venue without ids gives one NULL-id row."""
    pubs = cat.publications.where(F.col("venue_title").isNotNull())
    v = with_publisher_name(venues_without_ids(pubs), cat).select(*VENUE_KEY, "publisher_name", "event")
    ids = pubs.select("doi", *VENUE_KEY).join(cat.venue_ids, "doi").select(*VENUE_KEY, "venue_id").distinct()
    return join_null_safe(v, ids, VENUE_KEY, "left").select(
        *VENUE_KEY, "publisher_name", "event", "venue_id"
    )


# ---------------------------------------------------------------- publications


def nested_publications(cat: Catalog, dois: DataFrame | None = None) -> DataFrame:
    """One full record per publication (optionally only `dois`).

    venue_ids, authors ('orcid,family,given') and cites (resolved cited DOIs)
    are sorted distinct lists joined with ';'.
    """
    if dois is not None:
        dois = selected_keys(dois)
    pubs = with_publisher_name(restrict(cat.publications, dois), cat)
    ids = (
        restrict(cat.venue_ids, dois)
        .groupBy("doi")
        .agg(joined_sorted_set("venue_id").alias("venue_ids"))
    )
    authors = (
        named_authors(cat, dois)
        .groupBy("doi")
        .agg(joined_sorted_set(author_entry()).alias("authors"))
    )
    cites = (
        restrict(cat.resolved_citations(), dois, "citing_doi")
        .groupBy(F.col("citing_doi").alias("doi"))
        .agg(joined_sorted_set("cited_doi").alias("cites"))
    )
    out = pubs.join(ids, "doi", "left").join(authors, "doi", "left").join(cites, "doi", "left")
    ranked = ["source"] if "source" in cat.publications.columns else []
    return out.select(
        *ranked,
        *[c for c in NESTED_COLUMNS if c not in ("venue_ids", "authors", "cites")],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("venue_ids", "authors", "cites")],
    )


def publication_rows(cat: Catalog) -> DataFrame:
    """Wide view: publication x author x venue id x cited DOI; a missing side is one NULL row.

    Its size is the product of the per-DOI counts, so it is an export view only;
    no query is built on it.
    """
    pubs = with_publisher_name(cat.publications, cat)
    authors = named_authors(cat).select("doi", "orcid", "given_name", "family_name")
    cites = cat.resolved_citations().select(F.col("citing_doi").alias("doi"), "cited_doi")
    out = pubs.join(authors, "doi", "left").join(cat.venue_ids, "doi", "left").join(cites, "doi", "left")
    return out.select(
        *[c for c in NESTED_COLUMNS if c not in ("venue_ids", "authors", "cites")],
        "orcid",
        "given_name",
        "family_name",
        "venue_id",
        "cited_doi",
    )


def publications_of_type(cat: Catalog, type_name: str) -> DataFrame:
    """Publications of one subtype with that subtype's own columns."""
    return cat.publications.where(F.col("type") == type_name).select(*SUBTYPE_COLUMNS[type_name])


def union_subtypes(*typed: tuple[str, DataFrame]) -> DataFrame:
    """Distinct union of (type, subtype table) pairs, padding missing columns with NULL."""
    parts = [df.withColumn("type", F.lit(t)) for t, df in typed]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = [c for c in PUBLICATION_COLUMNS if c != "venue_type"]
    for c in cols:
        if c not in merged.columns:
            merged = merged.withColumn(c, F.lit(None).cast("string"))
    return merged.select(*cols).distinct()


def fill_missing(df: DataFrame, token: str = "NA") -> DataFrame:
    """Replace NULL in every string column with a token, for export."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna(token, subset=text)


# ---------------------------------------------------------------- keys and reports


def venue_natural_key() -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in VENUE_KEY])


def entity_keys(cat: Catalog) -> DataFrame:
    """Internal ids '<kind>-<hash>' of publications, venues, people and organizations."""
    pubs = cat.publications.select(
        F.lit("publication").alias("kind"),
        F.col("doi").alias("natural_key"),
        entity_id("publication", "doi").alias("internal_id"),
    )
    venues = venues_without_ids(cat.publications).select(
        F.lit("venue").alias("kind"),
        venue_natural_key().alias("natural_key"),
        entity_id("venue", *VENUE_KEY).alias("internal_id"),
    )
    people = cat.authorships.select("person_key").distinct().select(
        F.lit("person").alias("kind"),
        F.col("person_key").alias("natural_key"),
        entity_id("person", "person_key").alias("internal_id"),
    )
    orgs = cat.publishers.select(
        F.lit("organization").alias("kind"),
        F.col("publisher_id").alias("natural_key"),
        entity_id("organization", "publisher_id").alias("internal_id"),
    )
    return pubs.unionByName(venues).unionByName(people).unionByName(orgs)


def count_rows(entity: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n")).select(F.lit(entity).alias("entity"), "n")


def entity_counts(cat: Catalog, with_citations: bool = False) -> DataFrame:
    """Row counts of the catalog's entity tables; a zero count still gives its row."""
    parts = [
        count_rows("publications", cat.publications),
        count_rows("venues", venues_without_ids(cat.publications)),
        count_rows("people", cat.authorships.select("person_key").distinct()),
        count_rows("authorships", cat.authorships),
    ]
    if with_citations:
        edges = cat.citations.groupBy().agg(
            F.count(F.when(F.col("resolved"), 1)).alias("citations"),
            F.count(F.when(~F.col("resolved"), 1)).alias("dangling_citations"),
        )
        parts.append(edges.select(F.lit("citations").alias("entity"), F.col("citations").alias("n")))
        parts.append(
            edges.select(F.lit("dangling_citations").alias("entity"), F.col("dangling_citations").alias("n"))
        )
    parts.append(count_rows("publishers", cat.publishers))
    return reduce(DataFrame.unionByName, parts)


def pending_links(cat: Catalog, author_lists: DataFrame, venue_id_lists: DataFrame) -> DataFrame:
    """Enrichment links still waiting for their publication, and unknown publisher ids."""
    loaded = cat.publications.select("doi")

    def waiting(kind: str, df: DataFrame, col: str) -> DataFrame:
        lists = current_lists(df, col).where(F.size(col) > 0)
        return lists.join(loaded, "doi", "left_anti").select(
            F.lit(kind).alias("kind"), "doi", F.lit(None).cast("string").alias("target")
        )

    publishers = (
        cat.publications.where(F.col("publisher_id").isNotNull())
        .select("doi", "publisher_id")
        .join(cat.publishers.select("publisher_id"), "publisher_id", "left_anti")
        .select(F.lit("publisher").alias("kind"), "doi", F.col("publisher_id").alias("target"))
        .distinct()
    )
    return (
        waiting("authorship", author_lists, "authors")
        .unionByName(waiting("venue_ids", venue_id_lists, "venue_ids"))
        .unionByName(publishers)
    )
