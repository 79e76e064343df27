select 'publications' as entity, count(*) as n from catalog_publications
union all select 'venues', count(*) from derive_venues
union all select 'people', count(*) from distinct_persons
union all select 'authorships', count(*) from catalog_authorships
union all select 'publishers', count(*) from catalog_publishers
