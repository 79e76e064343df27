, searches as (
  select unnest(['open citation data', 'Knowledge graph quality', 'reproducible metadata archive']) as text
),
searched as (
  select distinct text, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{M}\p{Nd}]+')) as word from searches
),
titles as (
  select doi, title, regexp_extract_all(lower(nfc_normalize(title)), '[\p{L}\p{M}\p{Nd}]+') as words
  from catalog_publications where title is not null
),
known as (select * from titles where len(words) > 0),
totals as (select count(*) as n, avg(len(words)) as length from known),
counted as (
  select doi, word, count(*) as f from (select doi, unnest(words) as word from known) group by doi, word
),
spread as (select word, count(*) as n from counted group by word),
scored as (
  select s.text, k.doi, k.title, round(sum(ln(1 + (t.n - d.n + 0.5) / (d.n + 0.5)) * 2.2 * c.f
      / (c.f + 1.2 * (0.25 + 0.75 * len(k.words) / t.length))), 9) as score
  from searched s join counted c using (word) join spread d using (word) join known k on k.doi = c.doi, totals t
  group by s.text, k.doi, k.title
)
select text, (row_number() over (partition by text order by score desc, doi))::int as rank, doi, title, score
from scored where score > 0
qualify rank <= 20
