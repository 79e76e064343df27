select cited_doi, count(*) as citing_publications
from catalog_citations
where not resolved
  and citing_doi in (select doi from catalog_publications)
  and cited_doi not in (select doi from catalog_publications)
group by cited_doi
