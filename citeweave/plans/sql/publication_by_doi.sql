select * from nested_publications where doi = 'doi:10.1000/j.000000000'
