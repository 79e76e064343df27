"""People, works and graphs followed across keys and uploads, against plain computations. All people are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from citeweave.operators.catalog import Catalog
from citeweave.operators.search import search_titles
from citeweave.plans import catalog_jobs
from citeweave.plans.sql import reference_sql
from tests.conftest import data_dir, duck

AUTHORSHIPS = "doi string, person_key string, orcid string, given_name string, family_name string"


def people_catalog(spark, rows) -> Catalog:
    keyed = [(doi, orcid or f"anon:{doi}|{family}|{given}", orcid, given, family) for doi, orcid, family, given in rows]
    return Catalog(publications=None, authorships=spark.createDataFrame(keyed, AUTHORSHIPS), venue_ids=None, citations=None, publishers=None)


def people_by_pairs(rows) -> dict:
    """person_id of each mention, from comparing all pairs."""
    on = {}
    for doi, orcid, family, given in rows:
        on.setdefault(doi, set()).add(orcid or (doi, family, given))

    def match(a, b):
        names = [(r[2] or "").lower() + "|" + (r[3] or "").lower() for r in (a, b)]
        return (a[0] != b[0] and None not in (*a[2:], *b[2:]) and names[0] == names[1]
                and on[a[0]] & on[b[0]] - {a[1] or (a[0], *a[2:]), b[1] or (b[0], *b[2:])})

    group = {r: {r} for r in rows if not r[1]}
    for a in group:
        for b in list(group):
            if match(a, b) and group[a] is not group[b]:
                group[a] |= group[b]
                for r in group[a]:
                    group[r] = group[a]
    found = {r: r[1] for r in rows if r[1]}
    for r, members in group.items():
        orcids = {b[1] for a in members for b in rows if b[1] and match(a, b)}
        found[r] = min(orcids) if len(orcids) == 1 else min("|".join(x or "" for x in (m[0], *m[2:])) for m in members)
    return found


def influence(dois, edges) -> dict:
    """Breadth-first from each publication to those that cite it."""
    citing = {}
    for a, b in edges:
        citing.setdefault(b, set()).add(a)
    found = {}
    for d in dois:
        seen, level, steps, close = {d}, {d}, 0, 0.0
        while level:
            level = {c for x in level for c in citing.get(x, ())} - seen
            seen |= level
            steps += 1
            close += len(level) / steps
        found[d] = (len(seen) - 1, close)
    return found


def assert_close(found, expected):
    assert found.keys() == expected.keys()
    for doi, (reach, closeness) in expected.items():
        assert found[doi] == (pytest.approx(reach, rel=0.1, abs=1e-3), pytest.approx(closeness, rel=0.1, abs=1e-3)), doi


def test_influence_in_a_loaded_catalog(spark):
    tables = data_dir("odd")
    con = duck(tables)
    dois = [d for d, in con.execute(f"select doi from ({reference_sql('catalog_publications')})").fetchall()]
    edges = con.execute(reference_sql("resolved_citations")).fetchall()
    assert_close({r.doi: (r.reach, r.closeness) for r in catalog_jobs.citation_influence(spark, tables).collect()}, influence(dois, edges))


def test_search_of_odd_texts(spark):
    titles = spark.createDataFrame([("a", "Café culture"), ("b", "CAFÉ, café"), ("c", None), ("d", "!?"), ("e", "other")], "doi string, title string")
    found = search_titles(titles, ["CAFÉ", "", "none", "café café"]).orderBy("text", "rank").collect()
    assert [(r.text, r.rank, r.doi) for r in found] == [("CAFÉ", 1, "b"), ("CAFÉ", 2, "a"), ("café café", 1, "b"), ("café café", 2, "a")]
    assert search_titles(titles.limit(0), ["a"]).collect() == [] and search_titles(titles, ["?"]).collect() == []


def triples_before_and_after(tables) -> tuple[Counter, Counter]:
    con, found = duck(tables), []
    lists = ("author_lists", "venue_id_lists", "reference_lists", "publisher_entries")
    last = con.execute("select max(u) from (" + " union all ".join(f"select max(upload_id) u from {t}" for t in lists) + ")").fetchone()[0]
    newest = {"pub_records": con.execute("select max(upload_id) from pub_records").fetchone()[0], **dict.fromkeys(lists, last)}
    found.append(Counter(con.execute(reference_sql("to_triples")).fetchall()))
    for table, upload in newest.items():
        con.execute(f"create or replace view {table} as select * from read_parquet('{tables}/{table}.parquet') where upload_id <> {upload}")
    return Counter(con.execute(reference_sql("to_triples")).fetchall()), found[0]
