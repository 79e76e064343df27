select doi, title, publication_year, issue, volume, venue_title, publisher_id from catalog_publications where type = 'journal-article'
