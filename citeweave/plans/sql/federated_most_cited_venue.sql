, fed_venues as (
  select n.venue_type, n.venue_title, min(case when n.venue_type = 'proceedings' then n.event end) as event, n.publisher_id,
    min(n.publisher_name) as publisher_name, coalesce(array_to_string(list_sort(list_distinct(list(i.venue_id) filter (i.venue_id is not null))), ';'), '') as venue_ids
  from fed_nested n left join fed_venue_ids i using (doi) where n.venue_title is not null
  group by n.venue_type, n.venue_title, n.publisher_id
)
select v.* from fed_venues v join fed_nested n on v.venue_type is not distinct from n.venue_type
  and v.venue_title = n.venue_title and v.publisher_id is not distinct from n.publisher_id
where n.doi = (select cited_doi from fed_resolved group by cited_doi order by count(*) desc, cited_doi limit 1)
