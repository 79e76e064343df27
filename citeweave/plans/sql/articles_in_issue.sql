select * from nested_publications where type = 'journal-article' and volume = '30' and issue = '3' and doi in (select doi from catalog_venue_ids where venue_id = 'issn:2950-0010')
