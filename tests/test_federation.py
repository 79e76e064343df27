"""What the merge of catalogs reads. All publications are made up for the test."""

from __future__ import annotations

from dataclasses import replace

from citeweave.operators.catalog import Catalog
from citeweave.operators.federation import citing_only, federate, records_only
from citeweave.operators.views import nested_publications


def source(spark, doi: str, edges) -> Catalog:
    row = (doi, "t", None, 2020, *[None] * 7)
    return Catalog(
        publications=spark.createDataFrame([row], "doi string, title string, type string, publication_year int, issue string, volume string, "
                                           "chapter string, venue_title string, venue_type string, publisher_id string, event string"),
        authorships=spark.createDataFrame([], "doi string, person_key string, orcid string, given_name string, family_name string"),
        venue_ids=spark.createDataFrame([], "doi string, venue_id string"), publishers=spark.createDataFrame([], "publisher_id string, name string"),
        citations=None, all_edges=spark.createDataFrame(edges, "citing_doi string, cited_doi string"))


def test_edges_are_looked_up_in_the_merged_catalog_only(spark):
    """A citation between publications of different sources counts, and no source looks its own edges up first."""
    merged = federate([source(spark, "a", [("a", "b"), ("a", "x")]), source(spark, "b", [("a", "b"), ("b", "b")])])
    assert {tuple(r) for r in merged.citations.collect()} == {("a", "b", True), ("a", "x", False), ("b", "b", True)}
    assert merged.citations.count() == 3


def test_citations_of_a_few_publications(spark):
    """They are those of the merged catalog, whichever source knows them, without moving the edges of others."""
    cats = [source(spark, "a", [("a", "b"), ("a", "x"), ("b", "a")]), source(spark, "b", [("a", "b"), ("b", "b"), ("x", "a")])]
    merged = federate(cats)
    wanted = spark.createDataFrame([("a",), ("x",)], "doi string")
    few = citing_only(cats, merged, wanted)
    assert [tuple(r) for r in few.resolved_citations().collect()] == [("a", "b")]
    assert {tuple(r) for r in merged.resolved_citations().collect()} == {("a", "b"), ("b", "a"), ("b", "b")}
    assert few.publications is merged.publications


def test_records_are_merged_from_their_own_rows(spark):
    """Other publications are left out before the merge, but not the names that an author has elsewhere."""
    people = "doi string, person_key string, orcid string, given_name string, family_name string"
    cats = [replace(source(spark, d, [("a", "b")]), authorships=spark.createDataFrame([(d, "1", "1", "G", name), (d, d, d, "H", "I")], people)) for d, name in (("a", "A"), ("b", "B"))]
    few = records_only(cats, federate(cats), spark.createDataFrame([("a",)], "doi string"))
    assert [r.doi for r in few.publications.collect()] == ["a"]
    assert sorted((r.doi, r.person_key) for r in few.authorships.collect()) == [("a", "1"), ("a", "a"), ("b", "1")]
    assert [r.authors for r in nested_publications(few).where("doi = 'a'").collect()] == ["1,B,G;a,I,H"]
