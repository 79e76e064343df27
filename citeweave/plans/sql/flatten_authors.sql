select upload_id, doi, (i)::int as pos, authors[i].family as family, authors[i].given as given, authors[i].orcid as orcid
from (select distinct on (upload_id, doi) upload_id, doi, authors from author_lists where authors is not null) l,
     range(1, 100000) t(i)
where i <= len(authors)
