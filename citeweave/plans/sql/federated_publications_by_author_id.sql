select * from fed_nested where doi in (select doi from fed_authorships where orcid = '0000-0100-0000-0019')
