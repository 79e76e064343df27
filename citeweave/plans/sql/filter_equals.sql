select * from catalog_publications where publisher_id = 'crossref:7' and type = 'journal-article'
