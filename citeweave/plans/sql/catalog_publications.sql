select * from catalog_publications
