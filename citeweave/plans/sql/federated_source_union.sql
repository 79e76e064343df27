select 1 as source, * from catalog_publications union all select 2 as source, * from graph_publications
