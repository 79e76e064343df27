select publication_year, type, count(*) as n from catalog_publications group by publication_year, type
union all
select publication_year, 'all', count(*) from catalog_publications group by publication_year
