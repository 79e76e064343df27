select distinct c.publisher_id, p.name
from catalog_publications c left join catalog_publishers p using (publisher_id)
where c.publisher_id is not null
  and c.doi in ('doi:10.1000/j.000000000', 'doi:10.8919/c.000000001', 'doi:10.8838/p.000000002',
                'doi:10.8757/x.000000003', 'doi:10.8676/j.000000004', 'doi:10.8595/c.000000005')
