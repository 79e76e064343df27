select distinct publisher_id, publisher_name as name from fed_nested where publisher_id is not null and doi in (
  'doi:10.1000/j.000000000', 'doi:10.6632/j.000000128', 'doi:10.5274/p.000000046', 'doi:10.2954/p.000000766', 'doi:10.4297/x.000007663', 'doi:10.1727/c.000076633')
