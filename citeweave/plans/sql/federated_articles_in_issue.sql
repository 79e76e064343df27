select * from fed_nested where type = 'journal-article' and volume = '20' and issue = '3' and doi in (select doi from fed_venue_ids where venue_id = 'issn:2950-0010')
