select 'authorship' as kind, doi, null::varchar as target from current_author_lists
  where len(authors) > 0 and doi not in (select doi from catalog_publications)
union all
select 'venue_ids', doi, null from current_venue_lists
  where len(venue_ids) > 0 and doi not in (select doi from catalog_publications)
union all
select distinct 'publisher', doi, publisher_id from catalog_publications
  where publisher_id is not null and publisher_id not in (select publisher_id from catalog_publishers)
