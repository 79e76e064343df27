select c.doi, c.title, c.type, c.publication_year, c.issue, c.volume, c.chapter, c.venue_title, c.venue_type,
  c.publisher_id, p.name as publisher_name, c.event, a.orcid, a.given_name, a.family_name, v.venue_id, r.cited_doi
from catalog_publications c
left join link_authors a on a.doi = c.doi
left join catalog_venue_ids v on v.doi = c.doi
left join resolved_citations r on r.citing_doi = c.doi
left join catalog_publishers p on p.publisher_id = c.publisher_id
