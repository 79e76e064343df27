select * from nested_venues
