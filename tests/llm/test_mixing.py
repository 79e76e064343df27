"""Source mixing against its targets, worked out by hand or by a plain loop."""

from __future__ import annotations

import numpy as np
import pytest

from citeweave.llm.mixing import alternating_weights, mix_sources, sized_documents, source_targets
from citeweave.llm.quality import QualityModel

SCHEMA = "doc_id long, source string, size long, quality double, target string, weight string"


def plain_targets(sizes, weights, most=3):
    """Shares by weight; the excess of full sources goes to the others until none is above its limit."""
    targets, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weights[s] / open_ for s in sizes}
        above = {s for s in sizes if targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def mixed(spark, rows):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    return mix_sources(table, alternating_weights(table)).collect()


def test_each_source_reaches_its_target(spark):
    rng = np.random.default_rng(4)
    names = ["a", "b", "c", "d", "é", None]
    rows = [(k, names[int(i)], int(rng.integers(0, 400)), float(rng.random())) for k, i in enumerate(rng.choice(6, 3000, p=[0.6, 0.2, 0.1, 0.05, 0.03, 0.02]))]
    rows += [(9000, "b", 50_000, 0.5), (9001, "c", None, None), (9002, "c", 10, float("nan")), (9003, "c", 10, -1.0)]
    found = mixed(spark, rows)
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    expected = plain_targets(sizes, dict(zip(names, [1, 2, 3, 1, 2, 3], strict=True)))
    taken = {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert len(found) == len(rows) and all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert sum(r.taken % r.size > 0 for r in found if r.size) <= len(sizes)  # at most one document of a source is cut
    assert sorted(map(str, found)) == sorted(map(str, mixed(spark, rows[::-1])))


def test_good_documents_are_drawn_more_often(spark):
    rows = [(k, "a" if k < 2000 else "b", 10, 0.9 if k % 2 else 0.1) for k in range(4000)]
    found = {r.doc_id: r.taken for r in mixed(spark, rows)}
    good, poor = (sum(found[k] for k in range(2000) if k % 2 == odd) for odd in (1, 0))
    assert good > 2.5 * poor


def test_sources_without_words_or_weight(spark):
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("empty", 5.0)], "source string, weight double")
    sizes = spark.createDataFrame([("a", 100), ("b", 50), ("empty", 0), (None, 10)], "source string, source_size long")
    assert {r.source: r.target for r in source_targets(sizes, weights).collect()} == {"a": 160.0, "b": 0.0, "empty": 0.0, None: 0.0}
    assert mixed(spark, []) == []
    assert [r.taken for r in mixed(spark, [(1, "a", 0, 1.0), (1, "a", None, 1.0)])] == [0, 0]


def test_words_of_whole_texts_are_counted(spark, docs, texts):
    model = QualityModel(np.zeros(1 << 18, np.float32), 0.0)
    found = {r.doc_id: r.size for r in sized_documents(docs, model).collect()}
    expected = {r.doc_id: len([w for w in (r.text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]) for r in docs.collect()}
    assert found == expected and len(found) == len(texts)
