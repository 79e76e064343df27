-- Common table expressions that derive the catalog from the raw upload tables.
-- Every reference query of this folder is this list followed by its own SELECT.
typed_lines as (
  select distinct upload_id, row_no,
    case when trim(coalesce(id, '')) = '' then null else id end as id,
    case when trim(coalesce(title, '')) = '' then null else title end as title,
    case when trim(coalesce(type, '')) = '' then null else type end as type,
    publication_year,
    regexp_replace(case when trim(coalesce(issue, '')) = '' then null else issue end, '^(\d+)\.0$', '\1') as issue,
    regexp_replace(case when trim(coalesce(volume, '')) = '' then null else volume end, '^(\d+)\.0$', '\1') as volume,
    regexp_replace(case when trim(coalesce(chapter, '')) = '' then null else chapter end, '^(\d+)\.0$', '\1') as chapter,
    case when trim(coalesce(publication_venue, '')) = '' then null else publication_venue end as publication_venue,
    case when trim(coalesce(venue_type, '')) = '' then null else venue_type end as venue_type,
    case when trim(coalesce(publisher, '')) = '' then null else publisher end as publisher,
    case when trim(coalesce(event, '')) = '' then null else event end as event
  from pub_records
),
catalog_publications as (
  select id as doi, title,
    case when type is not null then type
         when issue is not null or (volume is not null and chapter is null) then 'journal-article'
         when chapter is not null then 'book-chapter'
         else 'proceedings-paper' end as type,
    publication_year, issue, volume, chapter,
    publication_venue as venue_title, venue_type, publisher as publisher_id, event
  from typed_lines
  where id is not null and publication_year between 1900 and 2100
  qualify row_number() over (partition by id order by upload_id desc, row_no desc) = 1
),
current_author_lists as (
  select doi, authors from author_lists where authors is not null
  qualify row_number() over (partition by doi order by upload_id desc) = 1
),
author_mentions as (
  select doi,
    case when trim(coalesce(a.orcid, '')) = '' then null else trim(a.orcid) end as orcid,
    case when trim(coalesce(a.given, '')) = '' then null else trim(a.given) end as given_name,
    case when trim(coalesce(a.family, '')) = '' then null else trim(a.family) end as family_name
  from (select doi, unnest(authors) as a from current_author_lists
        where doi in (select doi from catalog_publications))
),
keyed_mentions as (
  select *, coalesce(orcid, 'anon:' || sha256(
      coalesce(strlen(doi)::varchar || ':' || doi, '-') || '|' ||
      coalesce(strlen(family_name)::varchar || ':' || family_name, '-') || '|' ||
      coalesce(strlen(given_name)::varchar || ':' || given_name, '-'))) as person_key
  from author_mentions
),
catalog_authorships as (
  select doi, person_key, orcid, given_name, family_name from keyed_mentions
  qualify row_number() over (partition by doi, person_key
                             order by family_name desc nulls last, given_name desc nulls last) = 1
),
current_venue_lists as (
  select doi, venue_ids from venue_id_lists where venue_ids is not null
  qualify row_number() over (partition by doi order by upload_id desc) = 1
),
catalog_venue_ids as (
  select distinct doi, venue_id from (
    select doi, trim(unnest(venue_ids)) as venue_id from current_venue_lists
    where doi in (select doi from catalog_publications))
  where venue_id is not null and venue_id <> ''
),
current_reference_lists as (
  select doi, cited_dois from reference_lists where cited_dois is not null
  qualify row_number() over (partition by doi order by upload_id desc) = 1
),
citation_edges as (
  select distinct citing_doi, cited_doi from (
    select doi as citing_doi, trim(unnest(cited_dois)) as cited_doi from current_reference_lists)
  where cited_doi is not null and cited_doi <> ''
),
catalog_citations as (
  select citing_doi, cited_doi,
    (citing_doi in (select doi from catalog_publications)
     and cited_doi in (select doi from catalog_publications)) as resolved
  from citation_edges
),
resolved_citations as (
  select citing_doi, cited_doi from catalog_citations where resolved
),
publisher_rows as (
  select upload_id,
    coalesce(case when trim(coalesce(id, '')) = '' then null else trim(id) end, trim(map_key)) as publisher_id,
    case when trim(coalesce(name, '')) = '' then null else name end as name
  from publisher_entries
),
catalog_publishers as (
  select publisher_id, name from publisher_rows
  qualify row_number() over (partition by publisher_id order by upload_id desc, name desc nulls last) = 1
),
distinct_persons as (
  select n.person_key, n.orcid, n.given_name, n.family_name, c.publications
  from (select person_key, orcid, given_name, family_name from catalog_authorships
        qualify row_number() over (partition by person_key
                                   order by family_name desc nulls last, given_name desc nulls last) = 1) n
  join (select person_key, count(distinct doi) as publications
        from catalog_authorships group by person_key) c using (person_key)
),
link_authors as (
  select a.doi, a.person_key, p.orcid, p.given_name, p.family_name, c.title, c.publication_year
  from catalog_authorships a
  join distinct_persons p using (person_key)
  join catalog_publications c using (doi)
),
derived_venues as (
  select venue_type, venue_title, publisher_id,
    min(case when venue_type = 'proceedings' then event end) as event,
    count(*) as publications
  from catalog_publications where venue_title is not null
  group by venue_type, venue_title, publisher_id
),
venue_id_sets as (
  select p.venue_type, p.venue_title, p.publisher_id,
    array_to_string(list_sort(list_distinct(list(v.venue_id))), ';') as venue_ids
  from catalog_publications p join catalog_venue_ids v using (doi)
  where p.venue_title is not null
  group by p.venue_type, p.venue_title, p.publisher_id
),
derive_venues as (
  select d.venue_type, d.venue_title, d.publisher_id, d.event,
    coalesce(s.venue_ids, '') as venue_ids, d.publications
  from derived_venues d left join venue_id_sets s
    on d.venue_type is not distinct from s.venue_type
   and d.venue_title is not distinct from s.venue_title
   and d.publisher_id is not distinct from s.publisher_id
),
nested_venues as (
  select v.venue_type, v.venue_title, v.event, v.publisher_id, p.name as publisher_name, v.venue_ids
  from derive_venues v left join catalog_publishers p using (publisher_id)
),
nested_publications as (
  select c.doi, c.title, c.type, c.publication_year, c.issue, c.volume, c.chapter,
    c.venue_title, c.venue_type, c.publisher_id, p.name as publisher_name, c.event,
    coalesce(v.venue_ids, '') as venue_ids, coalesce(a.authors, '') as authors, coalesce(r.cites, '') as cites
  from catalog_publications c
  left join catalog_publishers p using (publisher_id)
  left join (select doi, array_to_string(list_sort(list_distinct(list(venue_id))), ';') as venue_ids
             from catalog_venue_ids group by doi) v using (doi)
  left join (select doi, array_to_string(list_sort(list_distinct(list(
                 coalesce(orcid, '') || ',' || coalesce(family_name, '') || ',' || coalesce(given_name, '')))), ';') as authors
             from link_authors group by doi) a using (doi)
  left join (select citing_doi as doi, array_to_string(list_sort(list_distinct(list(cited_doi))), ';') as cites
             from resolved_citations group by citing_doi) r using (doi)
),
citation_counts as (
  select cited_doi, count(distinct citing_doi) as citations from resolved_citations group by cited_doi
),
most_cited as (
  select cited_doi as doi, citations from citation_counts
  order by citations desc, cited_doi asc limit 1
),
g_nodes as (
  select subject,
    min(case when predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' and object in ('https://schema.org/ScholarlyArticle', 'https://schema.org/Chapter', 'https://schema.org/ProceedingPaper', 'https://schema.org/ProceedingsPaper') then object end) as publication_class,
    min(case when predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' and object in ('https://schema.org/Periodical', 'https://schema.org/Book', 'https://schema.org/Proceedings') then object end) as venue_class,
    bool_or(predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' and object = 'https://schema.org/Organization') as organization,
    min(case when predicate = 'https://schema.org/identifier' then object end) as identifier,
    min(case when predicate = 'https://schema.org/name' then object end) as name,
    min(case when predicate = 'https://schema.org/datePublished' then object end) as date_published,
    min(case when predicate = 'https://schema.org/issueNumber' then object end) as issue,
    min(case when predicate = 'https://schema.org/volumeNumber' then object end) as volume,
    min(case when predicate = 'https://schema.org/chapterNumber' then object end) as chapter,
    min(case when predicate = 'https://schema.org/event' then object end) as event,
    min(case when predicate = 'https://schema.org/givenName' then object end) as given_name,
    min(case when predicate = 'https://schema.org/familyName' then object end) as family_name,
    min(case when predicate = 'https://schema.org/isPartOf' and is_iri then object end) as part_of,
    min(case when predicate = 'https://schema.org/publisher' and is_iri then object end) as publisher_node
  from graph_triples group by subject
),
g_identifiers as (
  select subject, object as venue_id from graph_triples where predicate = 'https://schema.org/identifier' and not is_iri
),
g_pub_subjects as (
  select p.subject, i.venue_id as doi, p.name as title,
    case p.publication_class when 'https://schema.org/ScholarlyArticle' then 'journal-article' when 'https://schema.org/Chapter' then 'book-chapter'
               else 'proceedings-paper' end as type,
    try_cast(p.date_published as int) as publication_year, p.issue, p.volume, p.chapter,
    v.name as venue_title,
    case v.venue_class when 'https://schema.org/Periodical' then 'journal' when 'https://schema.org/Book' then 'book'
               when 'https://schema.org/Proceedings' then 'proceedings' end as venue_type,
    o.identifier as publisher_id, v.event, p.part_of
  from g_nodes p
  left join g_identifiers i on i.subject = p.subject
  left join g_nodes v on v.subject = p.part_of
  left join g_nodes o on o.subject = v.publisher_node
  where p.publication_class is not null
),
graph_publications as (
  select doi, title, type, publication_year, issue, volume, chapter, venue_title, venue_type, publisher_id, event
  from g_pub_subjects where doi is not null
  qualify row_number() over (partition by doi order by subject) = 1
),
g_subject_dois as (
  select subject, doi from g_pub_subjects where doi is not null
),
graph_authorships as (
  select doi, person_key, orcid, given_name, family_name from (
    select d.doi, coalesce(n.identifier, l.object) as person_key, n.identifier as orcid, n.given_name, n.family_name
    from graph_triples l
    join g_subject_dois d on d.subject = l.subject
    left join g_nodes n on n.subject = l.object
    where l.predicate = 'https://schema.org/authorf' and l.is_iri)
  qualify row_number() over (partition by doi, person_key
                             order by family_name desc nulls last, given_name desc nulls last) = 1
),
graph_citations as (
  select distinct d1.doi as citing_doi, d2.doi as cited_doi
  from graph_triples l
  join g_subject_dois d1 on d1.subject = l.subject
  join g_subject_dois d2 on d2.subject = l.object
  where l.predicate = 'https://schema.org/cites' and l.is_iri
),
graph_venue_ids as (
  select distinct s.doi, i.venue_id from g_pub_subjects s join g_identifiers i on i.subject = s.part_of
  where s.doi is not null
),
graph_publishers as (
  select i.venue_id as publisher_id, min(n.name) as name from g_nodes n join g_identifiers i using (subject)
  where n.organization group by i.venue_id
),
fed_publications as (
  select * from (select 1 as source, * from catalog_publications
                 union all select 2 as source, * from graph_publications)
  qualify row_number() over (partition by doi order by source) = 1
),
fed_publishers as (
  select publisher_id, name from (select 1 as source, * from catalog_publishers
                                  union all select 2 as source, * from graph_publishers)
  qualify row_number() over (partition by publisher_id order by source) = 1
),
fed_authorships as (
  select doi, person_key, orcid, given_name, family_name from (
    select * from catalog_authorships union all select * from graph_authorships)
  qualify row_number() over (partition by doi, person_key
                             order by family_name desc nulls last, given_name desc nulls last) = 1
),
fed_persons as (
  select person_key, orcid, given_name, family_name from fed_authorships
  qualify row_number() over (partition by person_key
                             order by family_name desc nulls last, given_name desc nulls last) = 1
),
fed_venue_ids as (
  select doi, venue_id from catalog_venue_ids union select doi, venue_id from graph_venue_ids
),
fed_resolved as (
  select citing_doi, cited_doi from (
    select citing_doi, cited_doi from catalog_citations union select citing_doi, cited_doi from graph_citations)
  where citing_doi in (select doi from fed_publications) and cited_doi in (select doi from fed_publications)
),
fed_nested as (
  select c.source, c.doi, c.title, c.type, c.publication_year, c.issue, c.volume, c.chapter,
    c.venue_title, c.venue_type, c.publisher_id, p.name as publisher_name, c.event,
    coalesce(v.venue_ids, '') as venue_ids, coalesce(a.authors, '') as authors, coalesce(r.cites, '') as cites
  from fed_publications c
  left join fed_publishers p using (publisher_id)
  left join (select doi, array_to_string(list_sort(list_distinct(list(venue_id))), ';') as venue_ids
             from fed_venue_ids group by doi) v using (doi)
  left join (select f.doi, array_to_string(list_sort(list_distinct(list(
                 coalesce(n.orcid, '') || ',' || coalesce(n.family_name, '') || ',' || coalesce(n.given_name, '')))), ';') as authors
             from fed_authorships f join fed_persons n using (person_key) group by f.doi) a using (doi)
  left join (select citing_doi as doi, array_to_string(list_sort(list_distinct(list(cited_doi))), ';') as cites
             from fed_resolved group by citing_doi) r using (doi)
)
