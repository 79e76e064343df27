select distinct upload_id, doi, venue_id from (
  select upload_id, doi, unnest(venue_ids) as venue_id
  from (select distinct on (upload_id, doi) upload_id, doi, venue_ids from venue_id_lists))
where venue_id is not null
