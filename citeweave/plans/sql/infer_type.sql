select upload_id, row_no,
  case when type is not null then type
       when issue is not null or (volume is not null and chapter is null) then 'journal-article'
       when chapter is not null then 'book-chapter'
       else 'proceedings-paper' end as type,
  type is null as inferred
from typed_lines
