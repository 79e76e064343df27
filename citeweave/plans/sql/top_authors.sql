select row_number() over (order by publications desc, person_key)::int as rank, person_key, orcid,
  given_name, family_name, publications as papers
from distinct_persons order by publications desc, person_key limit 10
