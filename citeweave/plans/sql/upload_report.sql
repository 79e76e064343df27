, valid as (select distinct upload_id, id from typed_lines
                where id is not null and publication_year between 1900 and 2100),
first_upload as (select id, min(upload_id) as first_upload from valid group by id)
select l.upload_id, l.lines, l.quarantined, coalesce(k.new_dois, 0) as new_dois, coalesce(k.revised_dois, 0) as revised_dois
from (select upload_id, count(*) as lines,
        count(*) filter (where id is null or publication_year is null
                          or publication_year not between 1900 and 2100) as quarantined
      from typed_lines group by upload_id) l
left join (select v.upload_id, count(*) filter (where v.upload_id = f.first_upload) as new_dois,
             count(*) filter (where v.upload_id > f.first_upload) as revised_dois
           from valid v join first_upload f using (id) group by v.upload_id) k using (upload_id)
