"""Near copies of texts and of embeddings, against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from citeweave.llm import embedding_copies, near_copies
from citeweave.llm.near_copies import near_copy_groups, one_of_each_group
from tests.conftest import data_dir
from tests.llm.conftest import random_text


def shingles(text: str | None) -> frozenset:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_reachable(ids, links) -> dict:
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def expected(rows) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    holders: dict = {}
    for doc_id, found in sets.items():
        for s in found:
            holders.setdefault(s, []).append(doc_id)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return sorted((i, len(sets[i]), c) for i, c in smallest_reachable(sets, links).items())


def test_matches_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_copy_groups(docs).collect())) == expected(rows)


def test_chains_of_edits_around_the_threshold(spark):
    """Made-up texts, each an edit of an earlier one, so that groups are long chains with few direct links."""
    rng, rows = random.Random(3), []
    for _ in range(12):
        text = random_text(rng, rng.choice([8, 30, 60, 400])).split(" ")
        for _ in range(rng.choice([2, 10, 40])):
            rows.append((len(rows), " ".join(text)))
            text = list(text if rng.random() < 0.7 else rows[-1][1].split(" "))
            for _ in range(max(1, len(text) // rng.choice([40, 60, 100]))):
                text[rng.randrange(len(text))] = random_text(rng, 1)
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    rows = [(ids[k], t) for k, t in rows]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert sorted(map(tuple, near_copy_groups(table).collect())) == expected(rows)


def test_matches_all_pairs_on_stored_documents(spark):
    table = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    rows = [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_copy_groups(table).collect())) == expected(rows)


def test_one_document_of_each_group_stays(docs):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in near_copy_groups(docs).collect()}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Made-up texts: two groups of near copies under repeated and missing ids."""
    rng = random.Random(8)
    one, two = random_text(rng, 100), random_text(rng, 100)
    rows = [(7, one), (7, one), (7, one + " more"), (None, one), (None, two), (None, two + " more")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id is None, r.text[:50]) for r in kept) == [(False, one[:50]), (True, two[:50])]


def test_empty_table(no_docs):
    assert near_copy_groups(no_docs).count() == 0


def vectors_expected(rows, least=0.9) -> list[tuple]:
    good = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v in good])
    near = (x @ x.T >= least) & ~np.eye(len(x), dtype=bool)
    ids = [i for i, _ in good]
    root = smallest_reachable([i for i, _ in rows], [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    links = dict(zip(ids, near.sum(axis=1).tolist(), strict=True))
    return sorted((i, links.get(i, 0), root[i], root[i] == i) for i, _ in rows)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: random ones, dense groups, exact and scaled copies, and invalid ones."""
    rng = np.random.default_rng(2)
    x = [*rng.normal(size=(500, 16))]
    for size in (2, 5, 40, 300):
        centre = rng.normal(size=16)
        x += [*(centre + rng.normal(size=(size, 16)) * 0.12)]
    x += [x[0], x[0], 3 * x[1], -x[2], np.zeros(16)]
    rows = [v.tolist() for v in x] + [None, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    order = rng.permutation(len(rows)).tolist()
    return list(zip(order, rows, strict=True))


@pytest.mark.parametrize("shard_rows", [2048, 128])
def test_embedding_links(spark, vectors, shard_rows, monkeypatch):
    monkeypatch.setattr(embedding_copies, "SHARD_ROWS", shard_rows)
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").repartition(3)
    found = sorted(map(tuple, embedding_copies.near_copies(table).collect()))
    true = vectors_expected(vectors)
    assert [f[0] for f in found] == [t[0] for t in true]
    assert all(f[1] <= t[1] for f, t in zip(found, true, strict=True))
    assert sum(f[1] for f in found) >= 0.97 * sum(t[1] for t in true)
    assert sum(f[2] == t[2] for f, t in zip(found, true, strict=True)) >= 0.98 * len(true)
    assert all(f[3] == (f[0] == f[2]) for f in found)


@pytest.fixture(scope="module")
def crowded():
    """Made-up vectors, a third of them in one dense group."""
    rng = np.random.default_rng(4)
    x = [*rng.normal(size=(1000, 64)), *(rng.normal(size=64) + rng.normal(size=(500, 64)) * 0.25)]
    return [(k, v.tolist()) for k, v in enumerate(x)]


@pytest.mark.parametrize("overlap", [3, 24])
def test_a_dense_group_stays_in_few_shards(spark, crowded, overlap, monkeypatch):
    monkeypatch.setattr(embedding_copies, "SHARD_ROWS", 64)
    table = spark.createDataFrame(crowded, "vec_id bigint, embedding array<double>").repartition(3)
    found = embedding_copies.near_copies(table, overlap=overlap, least_recall=0.0).collect()
    assert sum(f.n_links for f in found) >= 0.97 * sum(t[1] for t in vectors_expected(crowded))


def test_all_vectors_are_compared_if_the_search_misses_links(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_copies, "SHARD_ROWS", 64)
    monkeypatch.setattr(embedding_copies, "audited_recall", lambda *_: 0.0)
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").repartition(3)
    assert sorted(map(tuple, embedding_copies.near_copies(table, overlap=24).collect())) == vectors_expected(vectors)


def test_audit_sees_missed_links_beside_exact_copies(spark):
    """Made-up vectors: 30 pairs, of which every other one was missed, and a vector with 5000 copies."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(331, 64))
    x[30:60] = x[:30] + rng.normal(size=(30, 64)) * 0.1
    copies = [5000 if k == 330 else 1 for k in range(331)]
    classes = spark.createDataFrame([(k, c, v.astype("<f8").tobytes()) for k, (c, v) in enumerate(zip(copies, x, strict=True))],
                                    "id bigint, copies bigint, vector binary")
    others = [int(k < 60 and k % 2) for k in range(331)]
    counted = spark.createDataFrame([(k, o, o + c - 1) for k, (o, c) in enumerate(zip(others, copies, strict=True))], "id bigint, others bigint, n_links bigint")
    for queries in (16, 2048):
        assert embedding_copies.audited_recall(classes, counted, 0.9, queries=queries) == 0.5


def test_no_embeddings(spark):
    assert embedding_copies.near_copies(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    unusable = spark.createDataFrame([(3, None)], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in embedding_copies.near_copies(unusable).collect()] == [(3, 0, 3, True)]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Made-up edits of one text: a large group, and sets that link with few of its members."""
    monkeypatch.setattr(near_copies, "_BLOCK", 4)
    rng = random.Random(11)
    base, rows = random_text(rng, 120).split(" "), []
    for k in range(150):
        text = list(base)
        for _ in range(rng.choice([1, 1, 2, 3, 4])):
            text[rng.randrange(len(text))] = random_text(rng, 1)
        rows.append((k * 37 % 150, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert sorted(map(tuple, near_copy_groups(table).collect())) == expected(rows)


def test_documents_on_one_template_are_not_all_compared(spark, monkeypatch):
    """Made-up texts that share 60 % of their words, a few of them with a near copy; the template isn't known as common."""
    monkeypatch.setattr(near_copies, "_COMMON", 1 << 30)
    monkeypatch.setattr(near_copies, "_COMPARED_AT_ONCE", 32)
    compared, rng = [], random.Random(5)
    template = random_text(rng, 180)
    rows = [(k, template + " " + " ".join(f"w{k}x{j}" for j in range(120))) for k in range(300)]
    rows += [(300 + k, rows[k][1] + f" more{k}") for k in range(0, 300, 10)]
    whole = near_copies._parted

    def counted(*args):
        parts = whole(*args)
        compared.extend(r["count"] ** 2 for r in parts.groupBy("part").count().collect())
        return parts

    monkeypatch.setattr(near_copies, "_parted", counted)
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert compared and sum(compared) < 2 * len(rows)


@pytest.mark.parametrize("size", [1, 5, 409, 410, 512, 5000])
def test_linked_sets_share_a_rare_shingle(size):
    """Sets that are just linked, with their differences among the rarest shingles."""
    rng = np.random.default_rng(size)
    needed = near_copies.rare_shingles_needed(size, 80)
    for _ in range(50):
        one = rng.integers(0, 1 << 63, size).astype(np.uint64)
        other = one[:-(-8 * size // 10)]
        first, second = (np.sort(x)[:near_copies._SAMPLE] for x in (one, other))
        both = np.intersect1d(first, second)
        rarest = np.concatenate([np.setdiff1d(first, both), both])[:needed]
        assert np.isin(both[:1], rarest).all()
