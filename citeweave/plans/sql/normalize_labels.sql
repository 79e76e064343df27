select upload_id, row_no, issue, volume from typed_lines
