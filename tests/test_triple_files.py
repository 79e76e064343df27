"""How triples are stored. All triples are made up for the test."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from citeweave.sources.store import read_triples, write_triples


def test_stored_triples_are_packed_and_complete(spark, tmp_path):
    rows = [(f"https://kg.example.org/person-{k:064x}", p, f"name {k}", False, None) for k in range(20) for p in ("p:given", "p:family")]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string, is_iri boolean, datatype string")
    write_triples(triples, f"{tmp_path}/triples")
    files = glob.glob(f"{tmp_path}/triples/predicate=*/*.parquet")
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
    assert sorted(map(tuple, read_triples(spark, f"{tmp_path}/triples").collect()), key=str) == sorted(rows, key=str)
