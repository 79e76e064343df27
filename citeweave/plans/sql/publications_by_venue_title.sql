select * from nested_publications where venue_title = 'Open Letters in Scholarly Data' and publisher_id = 'crossref:7'
