select * from graph_publications
