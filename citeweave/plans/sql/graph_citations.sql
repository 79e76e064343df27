select * from graph_citations
