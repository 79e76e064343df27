select * from nested_venues where publisher_id = 'crossref:7'
