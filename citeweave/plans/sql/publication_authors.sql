select person_key, orcid, given_name, family_name from link_authors where doi = 'doi:10.1000/j.000000000'
