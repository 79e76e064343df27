select * from fed_nested where doi in (
  select doi from (select * from catalog_authorships union all select * from graph_authorships)
  where contains(lower(nfc_normalize(given_name)), 'ito') or contains(lower(nfc_normalize(family_name)), 'ito'))
