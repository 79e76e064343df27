select c.doi, 'title' as field, c.title::varchar as relational_value, g.title::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.title is distinct from g.title
union all
select c.doi, 'type' as field, c.type::varchar as relational_value, g.type::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.type is distinct from g.type
union all
select c.doi, 'publication_year' as field, c.publication_year::varchar as relational_value, g.publication_year::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.publication_year is distinct from g.publication_year
union all
select c.doi, 'issue' as field, c.issue::varchar as relational_value, g.issue::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.issue is distinct from g.issue
union all
select c.doi, 'volume' as field, c.volume::varchar as relational_value, g.volume::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.volume is distinct from g.volume
union all
select c.doi, 'chapter' as field, c.chapter::varchar as relational_value, g.chapter::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.chapter is distinct from g.chapter
union all
select c.doi, 'venue_title' as field, c.venue_title::varchar as relational_value, g.venue_title::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.venue_title is distinct from g.venue_title
union all
select c.doi, 'venue_type' as field, c.venue_type::varchar as relational_value, g.venue_type::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.venue_type is distinct from g.venue_type
union all
select c.doi, 'publisher_id' as field, c.publisher_id::varchar as relational_value, g.publisher_id::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.publisher_id is distinct from g.publisher_id
union all
select c.doi, 'event' as field, c.event::varchar as relational_value, g.event::varchar as graph_value from catalog_publications c join graph_publications g using (doi) where c.event is distinct from g.event
