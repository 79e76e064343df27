, fed_top as (
  select cited_doi as doi, count(distinct citing_doi) as citations from fed_resolved
  group by cited_doi order by citations desc, cited_doi limit 1)
select n.source, t.citations, n.doi, n.title, n.type, n.publication_year, n.issue, n.volume, n.chapter,
  n.venue_title, n.venue_type, n.publisher_id, n.publisher_name, n.event, n.venue_ids, n.authors, n.cites
from fed_nested n join fed_top t using (doi)
