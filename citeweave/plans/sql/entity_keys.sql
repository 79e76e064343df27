select 'publication' as kind, doi as natural_key, 'publication-' || sha256(coalesce(strlen(doi)::varchar || ':' || doi, '-')) as internal_id from catalog_publications
union all
select 'venue', coalesce(venue_type, '') || '|' || coalesce(venue_title, '') || '|' || coalesce(publisher_id, ''),
  'venue-' || sha256(coalesce(strlen(venue_type)::varchar || ':' || venue_type, '-') || '|' || coalesce(strlen(venue_title)::varchar || ':' || venue_title, '-') || '|' || coalesce(strlen(publisher_id)::varchar || ':' || publisher_id, '-')) from derive_venues
union all
select distinct 'person', person_key, 'person-' || sha256(coalesce(strlen(person_key)::varchar || ':' || person_key, '-')) from catalog_authorships
union all
select 'organization', publisher_id, 'organization-' || sha256(coalesce(strlen(publisher_id)::varchar || ':' || publisher_id, '-')) from catalog_publishers
