select distinct upload_id, citing_doi, cited_doi from (
  select upload_id, doi as citing_doi, unnest(cited_dois) as cited_doi
  from (select distinct on (upload_id, doi) upload_id, doi, cited_dois from reference_lists))
where cited_doi is not null
