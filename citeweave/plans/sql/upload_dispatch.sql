select upload_id, source, suffix,
  case when suffix = 'csv' then 'csv' when suffix = 'json' then 'json'
       when suffix = 'parquet' and source = 'graph' then 'parquet' end as format,
  (suffix = 'csv' or suffix = 'json' or (suffix = 'parquet' and source = 'graph')) is true as accepted
from (select upload_id, source,
        case when contains(path, '.') then lower(regexp_extract(path, '\.([^.]*)$', 1)) end as suffix
      from upload_log)
