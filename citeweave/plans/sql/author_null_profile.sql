select 'family' as "column", count(*) filter (where trim(coalesce(family, '')) <> '') as non_null, (count(*) - count(*) filter (where trim(coalesce(family, '')) <> ''))::double / count(*) as null_share from (select a.family as family, a.given as given, a.orcid as orcid
   from (select upload_id, doi, unnest(authors) as a
         from (select distinct on (upload_id, doi) upload_id, doi, authors from author_lists where authors is not null)))
union all
select 'given' as "column", count(*) filter (where trim(coalesce(given, '')) <> '') as non_null, (count(*) - count(*) filter (where trim(coalesce(given, '')) <> ''))::double / count(*) as null_share from (select a.family as family, a.given as given, a.orcid as orcid
   from (select upload_id, doi, unnest(authors) as a
         from (select distinct on (upload_id, doi) upload_id, doi, authors from author_lists where authors is not null)))
union all
select 'orcid' as "column", count(*) filter (where trim(coalesce(orcid, '')) <> '') as non_null, (count(*) - count(*) filter (where trim(coalesce(orcid, '')) <> ''))::double / count(*) as null_share from (select a.family as family, a.given as given, a.orcid as orcid
   from (select upload_id, doi, unnest(authors) as a
         from (select distinct on (upload_id, doi) upload_id, doi, authors from author_lists where authors is not null)))
