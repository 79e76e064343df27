select r.citing_doi as root_doi, n.*
from resolved_citations r join nested_publications n on n.doi = r.cited_doi
where r.citing_doi in ('doi:10.8919/c.000000001', 'doi:10.8838/p.000000002', 'doi:10.8757/x.000000003',
                       'doi:10.8676/j.000000004', 'doi:10.8595/c.000000005')
