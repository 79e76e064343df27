, records as (
  select *, row_number() over (order by venue_title, venue_type, publisher_id) as node from derive_venues
),
ids as (
  select node, unnest(string_split(venue_ids, ';')) as venue_id from records where venue_ids <> ''
),
venues as (
  select * from (
    with recursive reached as (
      select node as a, node as b from records
      union
      select r.a, j.node from reached r join ids i on i.node = r.b join ids j on j.venue_id = i.venue_id
    )
    select a as node, min(b) as root from reached group by a)
),
id_sets as (
  select root, array_to_string(list_sort(list_distinct(list(venue_id))), ';') as venue_ids
  from venues join ids using (node) group by root
),
totals as (
  select root, count(*) as records, sum(publications)::bigint as publications
  from venues join records using (node) group by root
),
named as (
  select v.root, r.venue_type, r.venue_title, r.publisher_id from venues v join records r using (node)
  qualify row_number() over (partition by v.root order by r.publications desc, r.venue_title nulls first,
                             r.venue_type nulls first, r.publisher_id nulls first) = 1
)
select n.venue_type, n.venue_title, n.publisher_id, t.records, coalesce(s.venue_ids, '') as venue_ids, t.publications
from named n join totals t using (root) left join id_sets s using (root)
