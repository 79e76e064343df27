select * from catalog_citations
