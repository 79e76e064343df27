select doi, title, publication_year, venue_title, publisher_id, event from catalog_publications where type = 'proceedings-paper'
