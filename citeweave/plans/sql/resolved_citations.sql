select * from resolved_citations
