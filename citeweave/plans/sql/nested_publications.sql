select * from nested_publications
