select * from nested_publications where doi in (select doi from catalog_authorships where orcid = '0000-0100-0000-0019')
