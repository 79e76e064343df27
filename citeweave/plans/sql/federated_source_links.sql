select 1 as source, 'author' as link, doi, orcid as target, given_name, family_name, null::varchar as publisher_name from catalog_authorships
union all select 2, 'author', doi, orcid, given_name, family_name, null from graph_authorships
union all select 1, 'venue_id', doi, venue_id, null, null, null from catalog_venue_ids
union all select 2, 'venue_id', doi, venue_id, null, null, null from graph_venue_ids
union all select 1, 'citation', citing_doi, cited_doi, null, null, null from catalog_citations
union all select 2, 'citation', citing_doi, cited_doi, null, null, null from graph_citations
union all select 1, 'publisher', null, publisher_id, null, null, name from catalog_publishers
union all select 2, 'publisher', null, publisher_id, null, null, name from graph_publishers
