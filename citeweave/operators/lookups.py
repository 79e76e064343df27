"""The catalog's lookup queries.

Each query first selects the matching DOIs (a filter or a semi-join against a
filtered link table) and then nests only those, so filters reach the scans and
child tables are aggregated for the selected publications alone. Arguments are
literals, never SQL text; text arguments are compared as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import JOURNAL_ARTICLE, fold_python, fold_text, literal_contains
from citeweave.operators.catalog import Catalog
from citeweave.operators.views import (
    distinct_persons,
    link_authors,
    nested_publications,
    nested_venues,
)


def _nest(cat: Catalog, selected: DataFrame) -> DataFrame:
    return nested_publications(cat, selected.select("doi"))


def publications_in_year(cat: Catalog, year: int) -> DataFrame:
    return _nest(cat, cat.publications.where(F.col("publication_year") == F.lit(int(year))))


def publications_by_author_id(cat: Catalog, orcid: str) -> DataFrame:
    """Publications with an author of exactly this ORCID; records keep all co-authors."""
    return _nest(cat, cat.authorships.where(F.col("orcid") == F.lit(orcid)))


def names_containing(names: DataFrame, text: str) -> DataFrame:
    """The distinct name strings (column `name`) that contain `text` after NFC folding and lower-casing.

    Folding is the one Python step of the catalog. It runs on the distinct
    names only, whose number grows with the vocabulary of names rather than
    with the number of authorships, and the matches join back on the JVM side.
    """
    needle = fold_python(text)
    distinct = names.select("name").where(F.col("name").isNotNull()).distinct()
    return distinct.where(literal_contains(fold_text("name"), needle))


def rows_named_like(rows: DataFrame, text: str) -> DataFrame:
    """Rows whose given_name or family_name (tested separately) contains `text`, folded."""
    names = rows.select(F.explode(F.array("given_name", "family_name")).alias("name"))
    hits = names_containing(names, text)
    given = rows.join(hits.select(F.col("name").alias("given_name")), "given_name", "left_semi")
    family = rows.join(hits.select(F.col("name").alias("family_name")), "family_name", "left_semi")
    return given.unionByName(family)


def people_named_like(cat: Catalog, text: str) -> DataFrame:
    """Person keys whose catalog-wide given or family name contains `text` (NFC, case-insensitive, literal)."""
    people = distinct_persons(cat).select("person_key", "given_name", "family_name")
    return rows_named_like(people, text).select("person_key")


def publications_by_author_name(cat: Catalog, text: str) -> DataFrame:
    keys = people_named_like(cat, text)
    return _nest(cat, cat.authorships.join(keys, "person_key", "left_semi"))


def publications_in_venue(cat: Catalog, venue_id: str) -> DataFrame:
    return _nest(cat, cat.venue_ids.where(F.col("venue_id") == F.lit(venue_id)))


def publications_by_venue_title(cat: Catalog, title: str, publisher_id: str) -> DataFrame:
    """Publications whose venue has exactly this title and publisher; venue ids play no part."""
    return _nest(cat, filter_equals(cat.publications, venue_title=title, publisher_id=publisher_id))


def journal_article_dois(cat: Catalog, venue_id: str, volume: str | None = None, issue: str | None = None) -> DataFrame:
    """DOIs of the journal articles of a venue id, of one volume and issue where given."""
    pubs = cat.publications.where(F.col("type") == JOURNAL_ARTICLE)
    if volume is not None:
        pubs = pubs.where(F.col("volume") == F.lit(str(volume)))
    if issue is not None:
        pubs = pubs.where(F.col("issue") == F.lit(str(issue)))
    in_venue = cat.venue_ids.where(F.col("venue_id") == F.lit(venue_id)).select("doi")
    return pubs.select("doi").join(in_venue, "doi", "left_semi")


def articles_in_journal(cat: Catalog, venue_id: str) -> DataFrame:
    return _nest(cat, journal_article_dois(cat, venue_id))


def articles_in_volume(cat: Catalog, volume: str, venue_id: str) -> DataFrame:
    return _nest(cat, journal_article_dois(cat, venue_id, volume))


def articles_in_issue(cat: Catalog, issue: str, volume: str, venue_id: str) -> DataFrame:
    return _nest(cat, journal_article_dois(cat, venue_id, volume, issue))


def venues_by_publisher(cat: Catalog, publisher_id: str) -> DataFrame:
    """Venues of any type with this publisher; the filter is on a grouping key and reaches the scan."""
    pubs = cat.publications.where(F.col("publisher_id") == F.lit(publisher_id))
    return nested_venues(cat, pubs)


def proceedings_by_event(cat: Catalog, text: str) -> DataFrame:
    needle = text.lower()
    pubs = cat.publications.where(F.col("venue_type") == "proceedings")
    v = nested_venues(cat, pubs)
    return v.where(literal_contains(F.lower("event"), needle))


def publication_authors(cat: Catalog, doi: str) -> DataFrame:
    selected = cat.publications.where(F.col("doi") == F.lit(doi)).select("doi")
    return link_authors(cat, selected).select("person_key", "orcid", "given_name", "family_name")


def distinct_publishers(cat: Catalog, dois: DataFrame) -> DataFrame:
    """Distinct non-NULL publishers of the given DOIs (a DataFrame with column doi)."""
    pubs = cat.publications.join(dois.select("doi"), "doi", "left_semi")
    ids = pubs.where(F.col("publisher_id").isNotNull()).select("publisher_id").distinct()
    return ids.join(cat.publishers, "publisher_id", "left").select("publisher_id", "name")


def publication_by_doi(cat: Catalog, doi: str) -> DataFrame:
    return _nest(cat, cat.publications.where(F.col("doi") == F.lit(doi)))


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values exactly; NULL never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)
