select person_key, orcid, given_name, family_name, publications as papers from distinct_persons
