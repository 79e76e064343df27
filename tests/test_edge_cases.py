"""Expected results on the hand-made upload tables of tests/fixture.py."""

from __future__ import annotations

import unicodedata

from citeweave.plans import catalog_jobs as cj
from citeweave.operators import graph
from citeweave.operators.catalog import Catalog
from citeweave.operators.federation import authors_of, empty_catalog, federate, source_links, source_union
from citeweave.plans import graph_jobs as gj
from citeweave.sources.store import read_catalog, write_catalog
from citeweave.plans import profile_jobs as pj
from tests.fixture import ITO_NFD


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_publications_upsert_rules(spark, fixture_tables):
    pubs = by(cj.catalog_publications(spark, fixture_tables), "doi")
    assert set(pubs) == {"doi:A", "doi:B", "doi:D", "doi:E", "doi:a", "doi:F"}
    a = pubs["doi:A"]
    assert (a["title"], a["type"], a["issue"], a["volume"], a["chapter"]) == (
        "Title A revised", "journal-article", "3", "30", None)
    assert pubs["doi:B"]["title"] == "NA" and pubs["doi:B"]["type"] == "book-chapter"
    assert pubs["doi:D"]["title"] == 'D, "quoted"\nsecond line'
    assert (pubs["doi:E"]["issue"], pubs["doi:E"]["volume"]) == ("1-2", "12")
    assert pubs["doi:a"]["type"] == "journal-article"
    assert pubs["doi:F"]["type"] == "proceedings-paper"


def test_quarantine_reasons(spark, fixture_tables):
    q = rows(cj.quarantine_publication_rows(spark, fixture_tables), "upload_id", "row_no", "id", "reason")
    assert q == [(1, 3, "  ", "missing_id"), (1, 4, "doi:C", "bad_year")]


def test_authorships_trim_keys_and_pending(spark, fixture_tables):
    a = cj.catalog_authorships(spark, fixture_tables).collect()
    a_rows = [r for r in a if r.doi == "doi:A"]
    assert len(a_rows) == 2
    named = [r for r in a_rows if r.orcid == "0000-0001"][0]
    assert named.family_name == ITO_NFD and named.person_key == "0000-0001"
    anon = [r for r in a_rows if r.orcid is None][0]
    assert anon.person_key.startswith("anon:") and anon.family_name == "Smith"
    assert not [r for r in a if r.doi in ("doi:B", "doi:Z")]
    pending = rows(cj.pending_links(spark, fixture_tables), "kind", "doi", "target")
    assert pending == [("authorship", "doi:Z", None), ("publisher", "doi:B", "crossref:9"),
                       ("venue_ids", "doi:Z", None)]


def test_name_search_is_nfc_and_literal(spark, fixture_tables):
    hits = {r.doi for r in cj.publications_by_author_name(spark, fixture_tables, "ito").collect()}
    assert hits == {"doi:D", "doi:E"}
    nfc = unicodedata.normalize("NFC", "itó")
    assert {r.doi for r in cj.publications_by_author_name(spark, fixture_tables, nfc).collect()} == {"doi:A"}
    assert {r.doi for r in cj.publications_by_author_name(spark, fixture_tables, "0%").collect()} == {"doi:D"}
    assert cj.publications_by_author_name(spark, fixture_tables, "_").count() == 0


def test_citations_resolve_and_count(spark, fixture_tables):
    edges = rows(cj.catalog_citations(spark, fixture_tables), "citing_doi", "cited_doi", "resolved")
    assert edges == [("doi:A", "doi:B", True), ("doi:A", "doi:D", True), ("doi:A", "doi:X", False),
                     ("doi:B", "doi:A", True), ("doi:B", "doi:D", True), ("doi:D", "doi:D", True)]
    counts = rows(cj.citation_counts(spark, fixture_tables), "cited_doi", "citations")
    assert counts == [("doi:A", 1), ("doi:B", 1), ("doi:D", 3)]
    top = cj.most_cited_publication(spark, fixture_tables).collect()
    assert [(r.doi, r.citations) for r in top] == [("doi:D", 3)]
    who = cj.most_cited_who_and_where(spark, fixture_tables).collect()
    assert {r.family_name for r in who} == {"Benito", "100%"}
    assert {r.publisher_name for r in who} == {" PRESS SEVEN"}


def test_closure_ends_on_cycles(spark, fixture_tables):
    out = rows(cj.citation_closure(spark, fixture_tables, ["doi:A", "doi:D"], 2), "root_doi", "doi", "depth")
    assert out == [("doi:A", "doi:B", 1), ("doi:A", "doi:D", 1)]
    fix = rows(cj.citation_closure_unbounded(spark, fixture_tables, ["doi:B"]), "root_doi", "doi", "depth")
    assert fix == [("doi:B", "doi:A", 1), ("doi:B", "doi:D", 1)]


def test_publishers_latest_upload_wins(spark, fixture_tables):
    pubs = rows(cj.catalog_publishers(spark, fixture_tables), "publisher_id", "name")
    assert pubs == [("crossref:7", " PRESS SEVEN"), ("crossref:8", None)]


def test_venues_group_and_ids(spark, fixture_tables):
    v = by(cj.derive_venues(spark, fixture_tables), "venue_title")
    assert v["Journal One"]["venue_ids"] == "issn:1;issn:2"
    assert v["Journal One"]["publications"] == 2
    assert v["Proc W"]["event"] == "Data Meet"
    assert v["Book X"]["venue_ids"] == ""


def test_graph_reading(spark, fixture_tables):
    g = by(gj.graph_publications(spark, fixture_tables), "doi")
    assert g["doi:A"]["venue_title"] == "Journal One" and g["doi:A"]["publisher_id"] == "crossref:7"
    assert g["doi:G"]["type"] == "proceedings-paper" and g["doi:G"]["title"] is None
    assert rows(gj.graph_citations(spark, fixture_tables), "citing_doi", "cited_doi") == [("doi:A", "doi:G")]
    people = rows(gj.graph_authorships(spark, fixture_tables), "doi", "person_key")
    assert people == [("doi:A", "0000-0003"), ("doi:G", "https://kg.example.org/person-2")]


def test_federation_first_source_wins(spark, fixture_tables):
    fed = by(gj.federated_publications(spark, fixture_tables), "doi")
    assert fed["doi:A"]["source"] == 1 and fed["doi:A"]["title"] == "Title A revised"
    assert fed["doi:G"]["source"] == 2
    assert "doi:G" in fed["doi:A"]["cites"].split(";")
    assert "0000-0003,Kito," in fed["doi:A"]["authors"].split(";")
    hits = {r.doi for r in gj.federated_publications_by_author_name(spark, fixture_tables, "kit").collect()}
    assert hits == {"doi:A"}
    union = rows(gj.federated_source_union(spark, fixture_tables), "source", "doi")
    assert (1, "doi:A") in union and (2, "doi:A") in union


def test_ntriples_escaping(spark, fixture_tables):
    from citeweave.sources.store import ntriples_lines

    t = spark.createDataFrame(
        [("s", "p", 'a "q"\\ \n\r é', False, "http://www.w3.org/2001/XMLSchema#string"), ("s", "p", "o", True, None)],
        "subject string, predicate string, object string, is_iri boolean, datatype string",
    )
    lines = sorted(r.line for r in ntriples_lines(t).collect())
    assert lines == ['<s> <p> "a \\"q\\"\\\\ \\n\\r é"^^<http://www.w3.org/2001/XMLSchema#string> .', "<s> <p> <o> ."]


def test_histogram_bins_and_constant_column(spark, fixture_tables):
    h = rows(pj.papers_per_author_histogram(spark, fixture_tables), "bin", "people")
    assert [b for b, _ in h] == list(range(1, 11))
    assert sum(p for _, p in h) == pj.papers_per_author(spark, fixture_tables).count()


def test_records_of_all_that_is_cited(spark, fixture_tables):
    roots = cj.reached_publication_records(spark, fixture_tables, roots=("doi:A",)).collect()
    assert {(r.root_doi, r.doi, r.depth) for r in roots} == {("doi:A", "doi:A", 0), ("doi:A", "doi:B", 1), ("doi:A", "doi:D", 1)}


TRIPLES = "subject string, predicate string, object string, is_iri boolean, datatype string"


def test_graph_subjects_with_several_types_and_identifiers(spark):
    """Made-up triples: one subject is an article and a person, another has two identifiers and a venue."""
    def link(s, p, o):
        return (s, p, o, True, None)

    def text(s, p, o):
        return (s, graph.SCHEMA + p, o, False, graph.XSD_STRING)

    triples = spark.createDataFrame([
        link("p1", graph.RDF_TYPE, graph.SCHEMA + "ScholarlyArticle"), link("p1", graph.RDF_TYPE, graph.SCHEMA + "Person"),
        text("p1", "identifier", "doi:1"), text("p1", "name", "One"),
        link("p2", graph.RDF_TYPE, graph.SCHEMA + "Book"), link("p2", graph.RDF_TYPE, graph.SCHEMA + "Chapter"),
        text("p2", "identifier", "doi:2"), text("p2", "identifier", "doi:3"), text("p2", "name", "Two"),
        link("p2", graph.IS_PART_OF, "v"), text("v", "name", "Venue"), text("v", "identifier", "isbn:1"), text("v", "identifier", "isbn:2"),
        link("p1", graph.CITES, "p2"), text("p2", "cites", "NA"),
    ], TRIPLES)
    found = {r.doi: (r.title, r.type, r.venue_title) for r in graph.graph_publications(triples).collect()}
    assert found == {"doi:1": ("One", "journal-article", None), "doi:2": ("Two", "book-chapter", "Venue"), "doi:3": ("Two", "book-chapter", "Venue")}
    assert rows(graph.graph_citations(triples), "citing_doi", "cited_doi") == [("doi:1", "doi:2"), ("doi:1", "doi:3")]
    assert rows(graph.graph_venue_ids(triples), "doi", "venue_id") == [(d, v) for d in ("doi:2", "doi:3") for v in ("isbn:1", "isbn:2")]


def test_venue_ids_survive_triples_per_publication(spark):
    """Two made-up publications of one venue, with different recorded ids."""
    def table(values, schema):
        return spark.createDataFrame(values, schema)

    pubs = table([(d, "T", "journal-article", 2000, None, None, None, "V", "journal", "x:1", None) for d in ("doi:1", "doi:2")],
                 "doi string, title string, type string, publication_year int, issue string, volume string, chapter string, "
                 "venue_title string, venue_type string, publisher_id string, event string")
    cat = Catalog(pubs, empty_catalog().authorships, table([("doi:1", "issn:1"), ("doi:2", "issn:2")], "doi string, venue_id string"),
                  empty_catalog().citations, empty_catalog().publishers)
    back = graph.catalog_from_triples(graph.to_triples(cat))
    assert rows(back.venue_ids, "doi", "venue_id") == [("doi:1", "issn:1"), ("doi:2", "issn:2")]
    assert rows(back.publications, *pubs.columns) == rows(pubs, *pubs.columns)


def test_a_federation_without_sources_is_empty(spark):
    fed = federate([])
    assert [t.count() for t in fed.tables().values()] == [0] * 5
    assert source_links([]).count() == source_union([]).count() == authors_of([], "doi:1").count() == 0


def test_tables_without_rows_can_be_stored(spark, tmp_path):
    version = write_catalog(spark, empty_catalog(), str(tmp_path / "catalog"))
    assert read_catalog(spark, version).publications.count() == 0
