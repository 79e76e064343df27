select 'title' as "column", count(title) as count, count(distinct title) as "distinct",
  (select title from typed_lines where title is not null group by title order by count(*) desc, title limit 1) as top,
  (select count(*) from typed_lines where title is not null group by title order by count(*) desc, title limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'type' as "column", count(type) as count, count(distinct type) as "distinct",
  (select type from typed_lines where type is not null group by type order by count(*) desc, type limit 1) as top,
  (select count(*) from typed_lines where type is not null group by type order by count(*) desc, type limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'issue' as "column", count(issue) as count, count(distinct issue) as "distinct",
  (select issue from typed_lines where issue is not null group by issue order by count(*) desc, issue limit 1) as top,
  (select count(*) from typed_lines where issue is not null group by issue order by count(*) desc, issue limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'volume' as "column", count(volume) as count, count(distinct volume) as "distinct",
  (select volume from typed_lines where volume is not null group by volume order by count(*) desc, volume limit 1) as top,
  (select count(*) from typed_lines where volume is not null group by volume order by count(*) desc, volume limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'chapter' as "column", count(chapter) as count, count(distinct chapter) as "distinct",
  (select chapter from typed_lines where chapter is not null group by chapter order by count(*) desc, chapter limit 1) as top,
  (select count(*) from typed_lines where chapter is not null group by chapter order by count(*) desc, chapter limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'publication_venue' as "column", count(publication_venue) as count, count(distinct publication_venue) as "distinct",
  (select publication_venue from typed_lines where publication_venue is not null group by publication_venue order by count(*) desc, publication_venue limit 1) as top,
  (select count(*) from typed_lines where publication_venue is not null group by publication_venue order by count(*) desc, publication_venue limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'venue_type' as "column", count(venue_type) as count, count(distinct venue_type) as "distinct",
  (select venue_type from typed_lines where venue_type is not null group by venue_type order by count(*) desc, venue_type limit 1) as top,
  (select count(*) from typed_lines where venue_type is not null group by venue_type order by count(*) desc, venue_type limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'publisher' as "column", count(publisher) as count, count(distinct publisher) as "distinct",
  (select publisher from typed_lines where publisher is not null group by publisher order by count(*) desc, publisher limit 1) as top,
  (select count(*) from typed_lines where publisher is not null group by publisher order by count(*) desc, publisher limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'event' as "column", count(event) as count, count(distinct event) as "distinct",
  (select event from typed_lines where event is not null group by event order by count(*) desc, event limit 1) as top,
  (select count(*) from typed_lines where event is not null group by event order by count(*) desc, event limit 1) as freq,
  null::double as mean, null::double as stddev, null::double as min, null::double as p25, null::double as p50,
  null::double as p75, null::double as max from typed_lines
union all
select 'publication_year', count(publication_year), null, null, null,
  avg(publication_year), stddev_samp(publication_year), min(publication_year)::double,
  quantile_cont(publication_year, 0.25), quantile_cont(publication_year, 0.5), quantile_cont(publication_year, 0.75),
  max(publication_year)::double from typed_lines
