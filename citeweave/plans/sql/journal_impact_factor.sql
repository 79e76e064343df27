, articles as (
  select doi, venue_title, publisher_id, publication_year from catalog_publications
  where venue_type = 'journal' and venue_title is not null and type = 'journal-article'),
years as (select distinct publication_year as year from catalog_publications),
items as (
  select a.venue_title, a.publisher_id, y.year, count(*) as items
  from articles a join years y on a.publication_year in (y.year - 1, y.year - 2) group by all),
citations as (
  select a.venue_title, a.publisher_id, c.publication_year as year, count(*) as citations
  from resolved_citations r join articles a on a.doi = r.cited_doi join catalog_publications c on c.doi = r.citing_doi
  where a.publication_year in (c.publication_year - 1, c.publication_year - 2) group by all)
select i.venue_title, i.publisher_id, i.year, i.items, coalesce(c.citations, 0) as citations,
  coalesce(c.citations, 0) / i.items as impact_factor
from items i left join citations c
  on c.venue_title = i.venue_title and c.publisher_id is not distinct from i.publisher_id and c.year = i.year
