select * from derive_venues
