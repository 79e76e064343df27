"""citeweave: a Spark-native catalog of scholarly publications.

The library loads publication uploads (CSV lines) and enrichment documents
(authors, venue ids, references, publishers), keeps them as five normalized
catalog tables or as RDF-style triples, and answers lookup, citation,
federation and profiling queries as lazy DataFrame plans.

Layout:
    sources/    scans of raw uploads, CSV/JSON readers, catalog and triple files
    functions/  column expressions: text cleaning, labels, type inference, keys
    operators/  DataFrame -> DataFrame building blocks (catalog, views, queries)
    plans/      end-to-end jobs taking (spark, tables_dir)
    streaming/  Structured Streaming upsert jobs
"""

from citeweave.operators.catalog import Catalog

__all__ = ["Catalog"]
