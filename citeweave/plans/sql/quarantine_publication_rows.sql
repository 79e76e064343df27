select distinct upload_id, row_no, id,
  case when trim(coalesce(id, '')) = '' then 'missing_id' else 'bad_year' end as reason
from pub_records
where trim(coalesce(id, '')) = '' or publication_year is null or publication_year not between 1900 and 2100
