"""The catalog as an RDF-style graph: mapping to triples and reading them back.

A triple set is a DataFrame (subject, predicate, object, is_iri, datatype).
Graph reading pivots each node's literal predicates into columns with one
grouped aggregate per node (a single shuffle on `subject`), then follows the
link predicates (isPartOf, publisher, authorf, cites) with equi-joins on node
IRIs. Nothing is enumerated per path, and no node's neighbourhood is ever
collected into one row, so a venue or an author with many publications only
means many rows in a partition, not a large value.

Mapping to triples emits each entity's attributes with `inline` over an array
of (predicate, object) structs and drops NULL objects, so blank values give no
triple; subjects are the stable internal ids of `entity_keys`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.keys import entity_id
from citeweave.functions.text import BOOK_CHAPTER, JOURNAL_ARTICLE, PROCEEDINGS_PAPER
from citeweave.operators.catalog import Catalog
from citeweave.operators.views import VENUE_KEY, distinct_persons, joined_sorted_set

# Vocabulary of the graph form: RDF type predicate, schema.org terms and XSD datatypes.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SCHEMA = "https://schema.org/"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
XSD_INTEGER = "http://www.w3.org/2001/XMLSchema#integer"
BASE_IRI = "https://kg.example.org/"

IDENTIFIER = SCHEMA + "identifier"
NAME = SCHEMA + "name"
DATE_PUBLISHED = SCHEMA + "datePublished"
ISSUE_NUMBER = SCHEMA + "issueNumber"
VOLUME_NUMBER = SCHEMA + "volumeNumber"
CHAPTER_NUMBER = SCHEMA + "chapterNumber"
IS_PART_OF = SCHEMA + "isPartOf"
AUTHOR = SCHEMA + "authorf"  # the author link term, spelled as in the graph stores
CITES = SCHEMA + "cites"
EVENT = SCHEMA + "event"
PUBLISHER = SCHEMA + "publisher"
GIVEN_NAME = SCHEMA + "givenName"
FAMILY_NAME = SCHEMA + "familyName"

# Publication classes and the catalog type each stands for; both spellings of
# the proceedings paper class are read, the standard one is written.
PUBLICATION_CLASSES = {
    SCHEMA + "ScholarlyArticle": JOURNAL_ARTICLE,
    SCHEMA + "Chapter": BOOK_CHAPTER,
    SCHEMA + "ProceedingPaper": PROCEEDINGS_PAPER,
    SCHEMA + "ProceedingsPaper": PROCEEDINGS_PAPER,
}
WRITTEN_PUBLICATION_CLASS = {
    JOURNAL_ARTICLE: SCHEMA + "ScholarlyArticle",
    BOOK_CHAPTER: SCHEMA + "Chapter",
    PROCEEDINGS_PAPER: SCHEMA + "ProceedingsPaper",
}
# Venue classes and the catalog venue type each stands for.
VENUE_CLASSES = {
    SCHEMA + "Periodical": "journal",
    SCHEMA + "Book": "book",
    SCHEMA + "Proceedings": "proceedings",
}
PERSON_CLASS = SCHEMA + "Person"
ORGANIZATION_CLASS = SCHEMA + "Organization"

# Single-valued literal predicates pivoted into node columns by `graph_nodes`.
NODE_LITERALS = {
    "identifier": IDENTIFIER,
    "name": NAME,
    "date_published": DATE_PUBLISHED,
    "issue": ISSUE_NUMBER,
    "volume": VOLUME_NUMBER,
    "chapter": CHAPTER_NUMBER,
    "event": EVENT,
    "given_name": GIVEN_NAME,
    "family_name": FAMILY_NAME,
}
NODE_LINKS = {"part_of": IS_PART_OF, "publisher_node": PUBLISHER}

TRIPLE_COLUMNS = ("subject", "predicate", "object", "is_iri", "datatype")


def _mapping(mapping: dict[str, str], c: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[c]


# ---------------------------------------------------------------- reading


def graph_nodes(triples: DataFrame) -> DataFrame:
    """One row per subject with its classes and single-valued attributes as columns.

    A subject can have several types: `publication_class` and `venue_class` are the
    least of its types of that kind, and `organization` tells whether it is one.
    Multi-valued attributes (identifiers of publications and venues, links to authors
    and cited works) are read separately as edge tables. When a single-valued predicate
    repeats, the least value is taken so the result is deterministic.
    """
    p, o = F.col("predicate"), F.col("object")
    typed = p == RDF_TYPE
    aggs = [
        F.min(F.when(typed & o.isin(list(PUBLICATION_CLASSES)), o)).alias("publication_class"),
        F.min(F.when(typed & o.isin(list(VENUE_CLASSES)), o)).alias("venue_class"),
        F.coalesce(F.max(typed & (o == ORGANIZATION_CLASS)), F.lit(False)).alias("organization"),
    ]
    aggs += [F.min(F.when(p == term, o)).alias(name) for name, term in NODE_LITERALS.items()]
    aggs += [F.min(F.when((p == term) & F.col("is_iri"), o)).alias(name) for name, term in NODE_LINKS.items()]
    wanted = [RDF_TYPE, *NODE_LITERALS.values(), *NODE_LINKS.values()]
    return triples.where(p.isin(wanted)).groupBy("subject").agg(*aggs)


def _identifiers(triples: DataFrame) -> DataFrame:
    """(subject, identifier): all identifier literals of all subjects."""
    return triples.where((F.col("predicate") == IDENTIFIER) & ~F.col("is_iri")).select(
        "subject", F.col("object").alias("identifier")
    )


def _or_own(link: str):
    """A link, or a value of the subject's own where it has none, so that rows without links spread in a join."""
    return F.coalesce(F.col(link), F.concat(F.lit("none:"), F.col("subject")))


def _publication_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("publication_class").isNotNull()).select(
        "subject",
        F.col("name").alias("title"),
        _mapping(PUBLICATION_CLASSES, F.col("publication_class")).alias("type"),
        F.col("date_published").try_cast("int").alias("publication_year"),
        "issue",
        "volume",
        "chapter",
        "part_of",
    )


def _venue_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes as venues: all that have something a venue can show."""
    orgs = nodes.where(F.col("identifier").isNotNull()).select(
        F.col("subject").alias("organization_node"), F.col("identifier").alias("publisher_id"))
    shown = F.coalesce("venue_class", "name", "event", "publisher_node").isNotNull()
    venues = nodes.where(shown).select(
        F.col("subject").alias("venue_node"),
        _mapping(VENUE_CLASSES, F.col("venue_class")).alias("venue_type"),
        F.col("name").alias("venue_title"),
        "event",
        _or_own("publisher_node").alias("organization_node"),
    )
    return venues.join(orgs, "organization_node", "left").drop("organization_node")


def graph_publication_subjects(triples: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Publication subjects with their catalog columns, one row per subject and identifier (DOI may repeat)."""
    nodes = graph_nodes(triples) if nodes is None else nodes
    dois = _identifiers(triples).withColumnRenamed("identifier", "doi")
    pubs = _publication_nodes(nodes).join(dois, "subject", "left").withColumn("venue_node", _or_own("part_of"))
    return pubs.join(_venue_nodes(nodes), "venue_node", "left").drop("venue_node")


def graph_publications(triples: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """The publications table of a graph: one row per DOI, the lowest subject winning."""
    subjects = graph_publication_subjects(triples, nodes).where(F.col("doi").isNotNull())
    cols = ["title", "type", "publication_year", "issue", "volume", "chapter",
            "venue_title", "venue_type", "publisher_id", "event"]
    best = subjects.groupBy("doi").agg(F.min(F.struct("subject", *cols)).alias("w"))
    return best.select("doi", *[F.col("w." + c).alias(c) for c in cols])


def _subject_dois(triples: DataFrame, nodes: DataFrame) -> DataFrame:
    """(subject, doi) of publication subjects, one row per identifier."""
    publications = nodes.where(F.col("publication_class").isNotNull()).select("subject")
    return _identifiers(triples).withColumnRenamed("identifier", "doi").join(publications, "subject", "left_semi")


def graph_authorships(triples: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """One row per (doi, person_key) of the authorf links.

    person_key is the person's ORCID, or the person's IRI when it has none
    (IRIs never look like ORCIDs). Repeated keys keep the greatest name.
    """
    nodes = graph_nodes(triples) if nodes is None else nodes
    links = triples.where((F.col("predicate") == AUTHOR) & F.col("is_iri")).select(
        "subject", F.col("object").alias("person")
    )
    people = nodes.select(F.col("subject").alias("person"), F.col("identifier").alias("orcid"),
                          "given_name", "family_name")
    rows = (
        links.join(_subject_dois(triples, nodes), "subject")
        .join(people, "person", "left")
        .select("doi", F.coalesce("orcid", "person").alias("person_key"), "orcid", "given_name", "family_name")
    )
    return (
        rows.groupBy("doi", "person_key")
        .agg(F.max("orcid").alias("orcid"), F.max(F.struct("family_name", "given_name")).alias("n"))
        .select("doi", "person_key", "orcid", "n.given_name", "n.family_name")
    )


def graph_citations(triples: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Distinct (citing_doi, cited_doi) of cites links between identified publication subjects.

    Literal objects (such as the text 'NA') are not links and give no edge.
    """
    nodes = graph_nodes(triples) if nodes is None else nodes
    links = triples.where((F.col("predicate") == CITES) & F.col("is_iri")).select(
        "subject", F.col("object").alias("cited")
    )
    dois = _subject_dois(triples, nodes)
    cited = dois.select(F.col("subject").alias("cited"), F.col("doi").alias("cited_doi"))
    return (
        links.join(dois, "subject")
        .join(cited, "cited")
        .select(F.col("doi").alias("citing_doi"), "cited_doi")
        .distinct()
    )


def graph_venue_ids(triples: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(doi, venue_id) from the identifiers of each publication's venue node."""
    nodes = graph_nodes(triples) if nodes is None else nodes
    ids = _identifiers(triples).toDF("part_of", "venue_id")
    venue_of = nodes.where(F.col("publication_class").isNotNull() & F.col("part_of").isNotNull()).select("subject", "part_of")
    return _subject_dois(triples, nodes).join(venue_of, "subject").join(ids, "part_of").select("doi", "venue_id").distinct()


def graph_publishers(triples: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(publisher_id, name) of Organization nodes, one row per identifier; the least name for a repeated id."""
    nodes = graph_nodes(triples) if nodes is None else nodes
    named = nodes.where("organization").select("subject", "name")
    return _identifiers(triples).join(named, "subject").groupBy(F.col("identifier").alias("publisher_id")).agg(F.min("name").alias("name"))


def graph_venues(triples: DataFrame) -> DataFrame:
    """Venues of a graph grouped as in the relational catalog (type, title, publisher; NULLs equal)."""
    subjects = graph_publication_subjects(triples)
    venue_pubs = subjects.where(F.col("part_of").isNotNull())
    base = venue_pubs.groupBy(*VENUE_KEY).agg(
        F.min("event").alias("event"), F.count_distinct("doi").alias("publications")
    )
    ids = triples.where((F.col("predicate") == IDENTIFIER) & ~F.col("is_iri")).select(
        F.col("subject").alias("part_of"), F.col("object").alias("venue_id")
    )
    id_sets = (
        venue_pubs.select("part_of", *VENUE_KEY)
        .join(ids, "part_of")
        .groupBy(*VENUE_KEY)
        .agg(joined_sorted_set("venue_id").alias("venue_ids"))
    )
    from citeweave.operators.views import join_null_safe

    out = join_null_safe(base, id_sets, VENUE_KEY, "left")
    return out.select(
        *VENUE_KEY, "event", F.coalesce("venue_ids", F.lit("")).alias("venue_ids"), "publications"
    )


def catalog_from_triples(triples: DataFrame, materialize: bool = False) -> Catalog:
    """A catalog recovered from a triple set; every edge of it is resolved.

    All tables are read from one node table (one shuffle of the triples on
    `subject`). With `materialize` that node table is computed once and saved
    as a reliable checkpoint in the session's checkpoint folder.
    """
    nodes = graph_nodes(triples)
    if materialize:
        from citeweave.sources.store import ensure_checkpoint_dir

        ensure_checkpoint_dir(triples.sparkSession)
        nodes = nodes.checkpoint()
    return Catalog(
        publications=graph_publications(triples, nodes),
        authorships=graph_authorships(triples, nodes),
        venue_ids=graph_venue_ids(triples, nodes),
        citations=graph_citations(triples, nodes).withColumn("resolved", F.lit(True)),
        publishers=graph_publishers(triples, nodes),
    )


# ---------------------------------------------------------------- writing


def _iri(c: Column) -> Column:
    return F.concat(F.lit(BASE_IRI), c)


def _attrs(subject: Column, pairs: list[tuple[str, Column, str | None]]) -> Column:
    """Array of (subject, predicate, object, is_iri, datatype) structs; NULL objects are dropped later."""
    return F.array(
        *[
            F.struct(
                subject.alias("subject"),
                F.lit(pred).alias("predicate"),
                obj.cast("string").alias("object"),
                F.lit(dtype is None).alias("is_iri"),
                F.lit(dtype).cast("string").alias("datatype"),
            )
            for pred, obj, dtype in pairs
        ]
    )


def _emit(df: DataFrame, subject: Column, pairs) -> DataFrame:
    """The triples of each row; its subject, a hash, is computed once for all of them."""
    return df.withColumn("_subject", subject).select(F.inline(_attrs(F.col("_subject"), pairs))).where(F.col("object").isNotNull())


def venue_node() -> Column:
    """The node of a publication's own venue."""
    return _iri(entity_id("venue", "doi"))


def to_triples(cat: Catalog) -> DataFrame:
    """Map a catalog to distinct triples of the graph vocabulary; NULL values give no triple.

    Each publication links to a venue node of its own, which holds its venue's type,
    title, event, publisher and ids, so that reading back gives each publication what
    was recorded for it. Venue nodes link to their publisher's organization node. Person
    names are the catalog-wide names of `distinct_persons`. Only resolved
    citations become cites links.
    """
    pubs = cat.publications
    pub_subject = _iri(entity_id("publication", "doi"))
    publications = _emit(
        pubs,
        pub_subject,
        [
            (RDF_TYPE, _mapping(WRITTEN_PUBLICATION_CLASS, F.col("type")), None),
            (IDENTIFIER, F.col("doi"), XSD_STRING),
            (NAME, F.col("title"), XSD_STRING),
            (DATE_PUBLISHED, F.col("publication_year"), XSD_INTEGER),
            (ISSUE_NUMBER, F.col("issue"), XSD_STRING),
            (VOLUME_NUMBER, F.col("volume"), XSD_STRING),
            (CHAPTER_NUMBER, F.col("chapter"), XSD_STRING),
            (IS_PART_OF, venue_node(), None),
        ],
    )
    org_of = F.when(F.col("publisher_id").isNotNull(), _iri(entity_id("organization", "publisher_id")))
    venue_class = {v: k for k, v in VENUE_CLASSES.items()}
    venues = _emit(
        pubs,
        venue_node(),
        [
            (RDF_TYPE, _mapping(venue_class, F.col("venue_type")), None),
            (NAME, F.col("venue_title"), XSD_STRING),
            (EVENT, F.col("event"), XSD_STRING),
            (PUBLISHER, org_of, None),
        ],
    )
    venue_ids = cat.venue_ids.join(pubs.select("doi"), "doi", "left_semi").select(
        venue_node().alias("subject"),
        F.lit(IDENTIFIER).alias("predicate"),
        F.col("venue_id").alias("object"),
        F.lit(False).alias("is_iri"),
        F.lit(XSD_STRING).alias("datatype"),
    )
    people = distinct_persons(cat)
    person_subject = _iri(entity_id("person", "person_key"))
    persons = _emit(
        people,
        person_subject,
        [
            (RDF_TYPE, F.lit(PERSON_CLASS), None),
            (IDENTIFIER, F.col("orcid"), XSD_STRING),
            (GIVEN_NAME, F.col("given_name"), XSD_STRING),
            (FAMILY_NAME, F.col("family_name"), XSD_STRING),
        ],
    )
    authorf = cat.authorships.select(
        _iri(entity_id("publication", "doi")).alias("subject"),
        F.lit(AUTHOR).alias("predicate"),
        person_subject.alias("object"),
        F.lit(True).alias("is_iri"),
        F.lit(None).cast("string").alias("datatype"),
    )
    cites = cat.resolved_citations().select(
        _iri(entity_id("publication", "citing_doi")).alias("subject"),
        F.lit(CITES).alias("predicate"),
        _iri(entity_id("publication", "cited_doi")).alias("object"),
        F.lit(True).alias("is_iri"),
        F.lit(None).cast("string").alias("datatype"),
    )
    # Organizations: every known publisher, plus any publisher id a publication names,
    # so that the publisher link of a venue always reaches an identifier.
    org_ids = cat.publishers.select("publisher_id").unionByName(
        pubs.where(F.col("publisher_id").isNotNull()).select("publisher_id")
    ).distinct()
    orgs = _emit(
        org_ids.join(cat.publishers, "publisher_id", "left"),
        _iri(entity_id("organization", "publisher_id")),
        [
            (RDF_TYPE, F.lit(ORGANIZATION_CLASS), None),
            (IDENTIFIER, F.col("publisher_id"), XSD_STRING),
            (NAME, F.col("name"), XSD_STRING),
        ],
    )
    # Subjects are hashes of kind and natural key, and each part emits one triple per
    # (entity, attribute), so no triple repeats and none has to be shuffled.
    parts = [publications, venues, venue_ids, persons, authorf, cites, orgs]
    return reduce(DataFrame.unionByName, [p.select(*TRIPLE_COLUMNS) for p in parts])
