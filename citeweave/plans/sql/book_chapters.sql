select doi, title, publication_year, chapter, venue_title, publisher_id from catalog_publications where type = 'book-chapter'
