select * from nested_publications where doi in (select doi from catalog_venue_ids where venue_id = 'issn:2950-0010')
