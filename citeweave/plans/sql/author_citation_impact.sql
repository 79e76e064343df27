, author_papers as (
  select distinct a.person_key, a.doi, coalesce(c.citations, 0) as citations
  from catalog_authorships a left join citation_counts c on c.cited_doi = a.doi),
ranked_papers as (
  select *, row_number() over (partition by person_key order by citations desc, doi) as place from author_papers),
impact as (
  select person_key, count(*) as papers, sum(citations)::bigint as citations,
    count(*) filter (where citations >= place) as h_index
  from ranked_papers group by person_key)
select p.person_key, p.orcid, p.given_name, p.family_name, i.papers, i.citations, i.h_index
from distinct_persons p join impact i using (person_key)
