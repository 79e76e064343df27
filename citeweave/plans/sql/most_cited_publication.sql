select n.*, m.citations from nested_publications n join most_cited m using (doi)
