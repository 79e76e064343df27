select coalesce(k, 0) as authors, count(*) as publications
from catalog_publications c left join (select doi, count(*) as k from catalog_authorships group by doi) a using (doi)
group by coalesce(k, 0)
