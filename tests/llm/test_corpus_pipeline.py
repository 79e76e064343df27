"""The whole corpus pipeline over a small table with odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_keeps_one_of_each_clean_document(spark, tmp_path):
    documents = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    long = documents.where("n_chars > 3000").orderBy("doc_id").limit(1).first()
    # Made up for the test: no text, no id, a letterless text, a repeated row, and copies of one document with small changes.
    odd = [(10_001, None), (10_002, ""), (10_003, " 12 \n"), (None, long.text), (long.doc_id, long.text), (10_004, long.text.replace(" ", "\n")), (10_005, long.text + " end")]
    rows = documents.union(spark.createDataFrame([(i, t, None, None, None) for i, t in odd], documents.schema))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = Counter(r.doc_id for r in found if r.piece == 0)
    assert max(kept.values()) == 1 and not kept.keys() & {10_001, 10_002, 10_003}
    assert sum(kept[i] for i in (None, long.doc_id, 10_004, 10_005)) == 1
    assert len(kept) > 0.6 * documents.count()
    sequences = Counter()
    for r in found:
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 1024


def test_pipeline_over_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
