select * from catalog_authorships
