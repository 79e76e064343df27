"""Readers of real upload files: publication CSV and enrichment JSON, through fresh temporary folders."""

from __future__ import annotations

import json

import pytest

from citeweave.operators.catalog import build_catalog
from citeweave.sources.files import enrichment_sections, read_enrichment_json, read_publications_csv
from citeweave.sources.tables import Uploads

# Made-up publication lines: a quoted title with a comma and doubled quotes, an 'NA' title and blanks.
CSV_TEXT = (
    "id,title,type,publication_year,issue,volume,chapter,publication_venue,venue_type,publisher,event\n"
    'doi:1,"Graphs, ""quoted"" and more",journal-article,2019,3.0,55,,Journal X,journal,crossref:1,\n'
    "doi:2,NA,book-chapter,2020,,,4,Book Y,book,crossref:2,\n"
)
# Made-up enrichment document with all four sections and a key containing dots and slashes.
DOC = {
    "authors": {"doi:1": [{"family": "Doe", "given": "Jo", "orcid": "0000-0001"}], "doi:2": []},
    "venues_id": {"doi:1": ["issn:1"]},
    "references": {"doi:1": ["doi:2", "doi:9.9/x"], "doi:2": []},
    "publishers": {"crossref:1": {"id": "crossref:1", "name": "One"}, "crossref:2": {"id": None, "name": "Two"}},
}


@pytest.fixture()
def files(tmp_path):
    csv = tmp_path / "publications.csv"
    csv.write_text(CSV_TEXT, encoding="utf-8")
    doc = tmp_path / "other_data.json"
    doc.write_text(json.dumps(DOC, indent=2), encoding="utf-8")
    return str(csv), str(doc)


def test_csv_keeps_quotes_commas_and_na(spark, files):
    rows = {r.id: r for r in read_publications_csv(spark, files[0], upload_id=1).collect()}
    assert rows["doi:1"].title == 'Graphs, "quoted" and more'
    assert rows["doi:1"].publication_year == 2019 and rows["doi:1"].issue == "3.0"
    assert rows["doi:2"].title == "NA"


def test_json_document_to_sections_and_catalog(spark, files):
    docs = read_enrichment_json(spark, files[1])
    sections = enrichment_sections(docs, upload_id=500001)
    assert sections["reference_lists"].count() == 2
    pubs = read_publications_csv(spark, files[0], upload_id=1)
    empty_triples = spark.createDataFrame([], "subject string")
    uploads = Uploads(pub_records=pubs, graph_triples=empty_triples, upload_log=None, **sections)
    cat = build_catalog(uploads)
    p = {r.doi: r for r in cat.publications.collect()}
    assert p["doi:1"].issue == "3" and p["doi:2"].type == "book-chapter"
    edges = sorted((r.citing_doi, r.cited_doi, r.resolved) for r in cat.citations.collect())
    assert edges == [("doi:1", "doi:2", True), ("doi:1", "doi:9.9/x", False)]
    assert sorted((r.publisher_id, r.name) for r in cat.publishers.collect()) == [
        ("crossref:1", "One"), ("crossref:2", "Two")]
    assert [r.person_key for r in cat.authorships.collect()] == ["0000-0001"]
