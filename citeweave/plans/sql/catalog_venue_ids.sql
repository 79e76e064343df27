select * from catalog_venue_ids
