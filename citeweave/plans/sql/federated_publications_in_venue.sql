select * from fed_nested where doi in (select doi from fed_venue_ids where venue_id = 'issn:2950-0010')
