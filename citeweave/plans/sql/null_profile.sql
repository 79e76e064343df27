select 'title' as "column", 'string' as data_type, count(title) as non_null, (count(*) - count(title))::double / count(*) as null_share from typed_lines
union all
select 'type' as "column", 'string' as data_type, count(type) as non_null, (count(*) - count(type))::double / count(*) as null_share from typed_lines
union all
select 'publication_year' as "column", 'int' as data_type, count(publication_year) as non_null, (count(*) - count(publication_year))::double / count(*) as null_share from typed_lines
union all
select 'issue' as "column", 'string' as data_type, count(issue) as non_null, (count(*) - count(issue))::double / count(*) as null_share from typed_lines
union all
select 'volume' as "column", 'string' as data_type, count(volume) as non_null, (count(*) - count(volume))::double / count(*) as null_share from typed_lines
union all
select 'chapter' as "column", 'string' as data_type, count(chapter) as non_null, (count(*) - count(chapter))::double / count(*) as null_share from typed_lines
union all
select 'publication_venue' as "column", 'string' as data_type, count(publication_venue) as non_null, (count(*) - count(publication_venue))::double / count(*) as null_share from typed_lines
union all
select 'venue_type' as "column", 'string' as data_type, count(venue_type) as non_null, (count(*) - count(venue_type))::double / count(*) as null_share from typed_lines
union all
select 'publisher' as "column", 'string' as data_type, count(publisher) as non_null, (count(*) - count(publisher))::double / count(*) as null_share from typed_lines
union all
select 'event' as "column", 'string' as data_type, count(event) as non_null, (count(*) - count(event))::double / count(*) as null_share from typed_lines
union all
select 'id' as "column", 'string' as data_type, count(id) as non_null, (count(*) - count(id))::double / count(*) as null_share from typed_lines
