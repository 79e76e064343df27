select * from catalog_publishers
