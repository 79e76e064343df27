select p.publication_year, p.type, count(*) as citations from resolved_citations r
join catalog_publications p on p.doi = r.cited_doi group by p.publication_year, p.type
