select * from nested_venues where venue_type = 'proceedings' and contains(lower(event), 'web')
