select id as doi, upload_id, max(row_no) as row_no, row_number() over (partition by id order by upload_id) as version,
  upload_id = max(upload_id) over (partition by id) as current
from pub_records where trim(id, E' \t\n\r') <> '' and publication_year between 1900 and 2100 group by id, upload_id
