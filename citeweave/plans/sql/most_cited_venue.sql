select v.* from nested_venues v join catalog_publications c
  on v.venue_type is not distinct from c.venue_type and v.venue_title = c.venue_title
 and v.publisher_id is not distinct from c.publisher_id
where c.doi in (select doi from most_cited)
