select * from link_authors
