select distinct 'type' as "column", type::varchar as value from catalog_publications
union
select distinct 'venue_type' as "column", venue_type::varchar as value from catalog_publications
union
select distinct 'publisher_id' as "column", publisher_id::varchar as value from catalog_publications
union
select distinct 'issue' as "column", issue::varchar as value from catalog_publications
union
select distinct 'volume' as "column", volume::varchar as value from catalog_publications
union
select distinct 'chapter' as "column", chapter::varchar as value from catalog_publications
