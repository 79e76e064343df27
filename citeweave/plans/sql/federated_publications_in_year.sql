select * from fed_nested where publication_year = 2019
