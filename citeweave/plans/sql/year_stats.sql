select quantile_cont(publication_year, 0.5) as median, avg(publication_year) as mean,
  min(publication_year) as min, max(publication_year) as max, stddev_samp(publication_year) as stddev
from catalog_publications
