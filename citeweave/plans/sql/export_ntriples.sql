select distinct '<' || subject || '> <' || predicate || '> ' ||
  case when is_iri then '<' || object || '>'
       else '"' || replace(replace(replace(replace(object, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'
            || coalesce('^^<' || datatype || '>', '') end || ' .' as line
from graph_triples
