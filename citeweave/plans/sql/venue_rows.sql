select distinct v.venue_type, v.venue_title, v.publisher_id, v.publisher_name, v.event, i.venue_id
from nested_venues v left join (
  select distinct c.venue_type, c.venue_title, c.publisher_id, i.venue_id
  from catalog_publications c join catalog_venue_ids i using (doi) where c.venue_title is not null) i
  on v.venue_type is not distinct from i.venue_type and v.venue_title = i.venue_title
 and v.publisher_id is not distinct from i.publisher_id
