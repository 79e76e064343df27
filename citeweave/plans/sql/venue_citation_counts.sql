select c.venue_type, c.venue_title, c.publisher_id, count(*) as publications,
  coalesce(sum(n.citations), 0)::bigint as citations
from catalog_publications c left join citation_counts n on n.cited_doi = c.doi
where c.venue_title is not null
group by c.venue_type, c.venue_title, c.publisher_id
