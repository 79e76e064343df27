select * from nested_publications where doi in (
  select doi from link_authors
  where contains(lower(nfc_normalize(given_name)), 'ito') or contains(lower(nfc_normalize(family_name)), 'ito'))
