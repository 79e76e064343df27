select "column", rank::int as rank, value, n from (
  select *, row_number() over (partition by "column" order by n desc, value) as rank from (select 'type' as "column", type::varchar as value, count(*) as n, count(*)::double / sum(count(*)) over () as share from catalog_publications where type is not null group by type
union all
select 'venue_type' as "column", venue_type::varchar as value, count(*) as n, count(*)::double / sum(count(*)) over () as share from catalog_publications where venue_type is not null group by venue_type
union all
select 'publisher_id' as "column", publisher_id::varchar as value, count(*) as n, count(*)::double / sum(count(*)) over () as share from catalog_publications where publisher_id is not null group by publisher_id
union all
select 'publication_year' as "column", publication_year::varchar as value, count(*) as n, count(*)::double / sum(count(*)) over () as share from catalog_publications where publication_year is not null group by publication_year))
where rank <= 5
