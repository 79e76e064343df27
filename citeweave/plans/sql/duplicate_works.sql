, held as (
  select distinct p.doi, regexp_replace(lower(strip_accents(p.title)), '[^\p{L}\p{Nd}]', '', 'g') as title,
    regexp_replace(lower(strip_accents(a.family_name)), '[^\p{L}\p{Nd}]', '', 'g') as family
  from fed_publications p join fed_authorships a using (doi)
),
usable as (
  select * from held where title not in ('', 'na') and family <> ''
),
works as (
  select * from (
    with recursive reached as (
      select distinct doi as a, doi as b from usable
      union
      select r.a, y.doi from reached r join usable x on x.doi = r.b join usable y on y.title = x.title and y.family = x.family
    )
    select a as doi, min(b) as work, count(*) as dois from reached group by a)
)
select w.work, w.doi, w.dois, p.title, p.publication_year
from works w join fed_publications p using (doi) where w.dois > 1
