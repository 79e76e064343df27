, s as (select min(publications)::double as lo, max(publications)::double as hi from distinct_persons),
b as (select case when s.hi = s.lo then 1
                  else least(floor((p.publications - s.lo) * 10 / (s.hi - s.lo)) + 1, 10) end::int as bin
      from distinct_persons p, s)
select g.bin::int as bin, s.lo + (g.bin - 1) * (s.hi - s.lo) / 10 as lower, s.lo + g.bin * (s.hi - s.lo) / 10 as upper,
  (select count(*) from b where b.bin = g.bin) as people
from range(1, 11) g(bin), s
