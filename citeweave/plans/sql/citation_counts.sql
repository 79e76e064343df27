select * from citation_counts
