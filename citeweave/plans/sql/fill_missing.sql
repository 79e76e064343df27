select coalesce(doi, 'NA') as doi, coalesce(title, 'NA') as title, coalesce(type, 'NA') as type, publication_year,
  coalesce(issue, 'NA') as issue, coalesce(volume, 'NA') as volume, coalesce(chapter, 'NA') as chapter,
  coalesce(venue_title, 'NA') as venue_title, coalesce(venue_type, 'NA') as venue_type,
  coalesce(publisher_id, 'NA') as publisher_id, coalesce(event, 'NA') as event
from catalog_publications
