select c.doi, v.venue_id, c.venue_type, c.venue_title, c.publisher_id
from catalog_publications c join catalog_venue_ids v using (doi) where c.venue_title is not null
