select * from typed_lines
