select * from nested_publications where publication_year = 2019
