, gv_base as (
  select venue_type, venue_title, publisher_id, min(event) as event, count(distinct doi) as publications
  from g_pub_subjects where part_of is not null group by venue_type, venue_title, publisher_id
),
gv_ids as (
  select s.venue_type, s.venue_title, s.publisher_id,
    array_to_string(list_sort(list_distinct(list(i.venue_id))), ';') as venue_ids
  from g_pub_subjects s join g_identifiers i on i.subject = s.part_of
  where s.part_of is not null
  group by s.venue_type, s.venue_title, s.publisher_id
)
select b.venue_type, b.venue_title, b.publisher_id, b.event, coalesce(i.venue_ids, '') as venue_ids, b.publications
from gv_base b left join gv_ids i
  on b.venue_type is not distinct from i.venue_type and b.venue_title is not distinct from i.venue_title
 and b.publisher_id is not distinct from i.publisher_id
