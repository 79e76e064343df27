select distinct * from (
  select doi, title, 'journal-article' as type, publication_year, issue, volume, null::varchar as chapter,
    venue_title, publisher_id, null::varchar as event from catalog_publications where type = 'journal-article'
  union all
  select doi, title, 'book-chapter', publication_year, null, null, chapter, venue_title, publisher_id, null
    from catalog_publications where type = 'book-chapter'
  union all
  select doi, title, 'proceedings-paper', publication_year, null, null, null, venue_title, publisher_id, event
    from catalog_publications where type = 'proceedings-paper')
