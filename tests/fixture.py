"""A small, hand-made set of upload tables with the awkward cases the loaders must handle.

All rows are made up for the tests. They cover blank and case-variant ids,
verbatim repeats, revised uploads, NULL versus empty lists, decomposed (NFD)
accents, a citation cycle, a self-citation, a dangling reference, quotes and
line breaks in titles, an unknown publisher and a graph export with the
literal `cites "NA"`.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import SparkSession

T0 = dt.datetime(2024, 4, 1, 2, 0, 0, 123456)

PUB_SCHEMA = (
    "upload_id bigint, row_no bigint, id string, title string, type string, publication_year int, issue string, "
    "volume string, chapter string, publication_venue string, venue_type string, publisher string, event string, "
    "modified_at timestamp"
)
AUTHOR_SCHEMA = (
    "upload_id bigint, doi string, authors array<struct<family:string, given:string, orcid:string>>, "
    "received_at timestamp"
)
VENUE_SCHEMA = "upload_id bigint, doi string, venue_ids array<string>"
REF_SCHEMA = "upload_id bigint, doi string, cited_dois array<string>"
PUBLISHER_SCHEMA = "upload_id bigint, map_key string, id string, name string"
TRIPLE_SCHEMA = "subject string, predicate string, object string, is_iri boolean, datatype string"
LOG_SCHEMA = "upload_id bigint, source string, path string, uploaded_at timestamp"

# Family name 'Itó' in decomposed form: its raw text contains 'Ito', its NFC form does not.
ITO_NFD = unicodedata.normalize("NFD", "Itó")

PUB_ROWS = [
    (1, 1, "doi:A", "Title A", "journal-article", 2019, "3.0", "30", None, "Journal One", "journal", "crossref:7", None),
    (1, 1, "doi:A", "Title A", "journal-article", 2019, "3.0", "30", None, "Journal One", "journal", "crossref:7", None),
    (2, 1, "doi:A", "Title A revised", " ", 2019, "3", "30", "", "Journal One", "journal", "crossref:7", None),
    (1, 2, "doi:B", "NA", None, 2018, None, None, "2", "Book X", "book", "crossref:9", None),
    (1, 3, "  ", "no id", "journal-article", 2019, None, None, None, None, None, None, None),
    (1, 4, "doi:C", "C", "proceedings-paper", 2109, None, None, None, None, None, None, None),
    (1, 5, "doi:D", 'D, "quoted"\nsecond line', "proceedings-paper", 2020, None, None, None, "Proc W",
     "proceedings", "crossref:7", "Web Conf 2020"),
    (1, 6, "doi:E", "E", "journal-article", 2019, "1-2", "12.0", None, "Journal One", "journal", "crossref:7", None),
    (1, 7, "doi:a", "lower-case id", None, 2017, None, "4", None, None, None, None, None),
    (2, 2, "doi:F", "F", None, 1900, None, None, None, "Proc W", "proceedings", "crossref:7", "Data Meet"),
]
AUTHOR_ROWS = [
    (500001, "doi:A", [(" " + ITO_NFD, "Ana", " 0000-0001 "), ("Smith", None, None), ("Smith", None, None)]),
    (500002, "doi:A", None),
    (500001, "doi:B", []),
    (500001, "doi:Z", [("Waiting", "Wanda", "0000-0009")]),
    (500001, "doi:D", [("Benito", "Carla", "0000-0002"), ("100%", "Pat", None)]),
    (500001, "doi:E", [("Benito", "C.", "0000-0002")]),
]
VENUE_ROWS = [
    (500001, "doi:A", ["issn:1", " issn:2 ", None, "issn:1"]),
    (500001, "doi:B", None),
    (500001, "doi:E", ["issn:1"]),
    (500001, "doi:Z", ["issn:9"]),
]
REF_ROWS = [
    (500001, "doi:A", ["doi:B", "doi:B", " doi:D ", None, "", "doi:X"]),
    (500001, "doi:B", ["doi:A"]),
    (500001, "doi:D", ["doi:D"]),
    (500002, "doi:D", None),
    (500002, "doi:B", ["doi:A", "doi:D"]),
    (500001, "doi:E", []),
]
PUBLISHER_ROWS = [
    (500001, "crossref:7", None, "Press Seven"),
    (500002, "crossref:7", "crossref:7", " PRESS SEVEN"),
    (500001, "k", "crossref:8", None),
]
S = "https://schema.org/"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XS = "http://www.w3.org/2001/XMLSchema#string"
XI = "http://www.w3.org/2001/XMLSchema#integer"
G = "https://kg.example.org/"
TRIPLE_ROWS = [
    (G + "publication-1", RDF, S + "ScholarlyArticle", True, None),
    (G + "publication-1", S + "identifier", "doi:A", False, XS),
    (G + "publication-1", S + "name", "title a", False, XS),
    (G + "publication-1", S + "datePublished", "2015", False, XI),
    (G + "publication-1", S + "isPartOf", G + "venue-1", True, None),
    (G + "publication-1", S + "authorf", G + "person-1", True, None),
    (G + "publication-1", S + "cites", G + "publication-2", True, None),
    (G + "publication-2", RDF, S + "ProceedingPaper", True, None),
    (G + "publication-2", S + "identifier", "doi:G", False, XS),
    (G + "publication-2", S + "datePublished", "2019", False, XI),
    (G + "publication-2", S + "cites", "NA", False, XS),
    (G + "publication-2", S + "authorf", G + "person-2", True, None),
    (G + "venue-1", RDF, S + "Periodical", True, None),
    (G + "venue-1", S + "name", "Journal One", False, XS),
    (G + "venue-1", S + "identifier", "issn:3", False, XS),
    (G + "venue-1", S + "publisher", G + "organization-1", True, None),
    (G + "organization-1", RDF, S + "Organization", True, None),
    (G + "organization-1", S + "identifier", "crossref:7", False, XS),
    (G + "organization-1", S + "name", "Seven", False, XS),
    (G + "person-1", RDF, S + "Person", True, None),
    (G + "person-1", S + "identifier", "0000-0003", False, XS),
    (G + "person-1", S + "familyName", "Kito", False, XS),
    (G + "person-2", RDF, S + "Person", True, None),
    (G + "person-2", S + "givenName", "No", False, XS),
]
LOG_ROWS = [
    (1, "relational", "in/publications_0000.csv", T0),
    (2, "relational", "in/publications_0001.CSV", T0),
    (500001, "relational", "in/other_data_0000.json", T0),
    (500002, "relational", "in/other_data_0001.v2.json", T0),
    (800001, "graph", "in/graph_export.nt.parquet", T0),
    (900001, "relational", "in/notes.csv.bak", T0),
    (900002, "relational", "in/notes", T0),
]


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Write the upload tables to `folder` as <name>.parquet and return the folder."""
    pubs = [r + (T0,) for r in PUB_ROWS]
    authors = [r + (T0,) for r in AUTHOR_ROWS]
    tables = {
        "pub_records": (pubs, PUB_SCHEMA),
        "author_lists": (authors, AUTHOR_SCHEMA),
        "venue_id_lists": (VENUE_ROWS, VENUE_SCHEMA),
        "reference_lists": (REF_ROWS, REF_SCHEMA),
        "publisher_entries": (PUBLISHER_ROWS, PUBLISHER_SCHEMA),
        "graph_triples": (TRIPLE_ROWS, TRIPLE_SCHEMA),
        "upload_log": (LOG_ROWS, LOG_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
