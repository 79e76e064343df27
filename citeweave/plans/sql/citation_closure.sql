, roots(root_doi) as (values ('doi:10.8919/c.000000001'), ('doi:10.8838/p.000000002'),
   ('doi:10.8757/x.000000003'), ('doi:10.8676/j.000000004'), ('doi:10.8595/c.000000005')),
hop1 as (select root_doi, cited_doi as doi, 1 as depth from roots join resolved_citations on citing_doi = root_doi),
hop2 as (select h.root_doi, r.cited_doi as doi, 2 as depth from hop1 h join resolved_citations r on r.citing_doi = h.doi)
select root_doi, doi, min(depth)::int as depth from (select * from hop1 union all select * from hop2)
where doi <> root_doi group by root_doi, doi
