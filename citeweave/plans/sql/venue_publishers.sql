select venue_type, venue_title, publisher_id, publisher_name from nested_venues
