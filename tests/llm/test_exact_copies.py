"""Exact copies, against grouping the texts in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from citeweave.llm.exact_copies import copy_groups, without_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate({c: None for c in b" \t\n\x0b\x0c\r"})].append((-len(text or ""), doc_id))
    return sorted((d, min(g)[1], len(g), d == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, d in g)


def test_matches_grouping_in_python(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, copy_groups(docs).collect())) == expected(rows)


def test_kept_documents_keep_their_columns(docs):
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in copy_groups(docs).where("kept").collect()}


def test_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (None, "longer"), (4, None)], "doc_id bigint, text string")
    found = sorted(map(tuple, copy_groups(rows).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert found == sorted([(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True), (4, 4, 1, True)], key=str)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (0, "c"), (1, "c"), (None, "ab"), (None, "longer"), (None, "c")], "doc_id bigint, text string")
    assert sorted(map(tuple, without_copies(rows).collect()), key=str) == [(0, "c"), (1, "a b"), (None, "longer")]


def test_empty_table(no_docs):
    assert copy_groups(no_docs).count() == 0
    assert without_copies(no_docs).count() == 0
