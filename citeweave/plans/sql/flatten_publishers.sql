select upload_id, map_key,
  coalesce(case when trim(coalesce(id, '')) = '' then null else trim(id) end, trim(map_key)) as publisher_id, name
from publisher_entries
