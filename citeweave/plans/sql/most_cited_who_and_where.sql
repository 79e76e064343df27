select c.doi, c.title, m.citations, a.person_key, a.orcid, a.given_name, a.family_name,
  c.publisher_id, p.name as publisher_name
from most_cited m join catalog_publications c using (doi)
left join link_authors a on a.doi = c.doi
left join catalog_publishers p on p.publisher_id = c.publisher_id
