"""Jobs without exact SQL: checked against brute-force results or stated error bounds."""

from __future__ import annotations

from collections import deque

import pytest

from citeweave.operators.citations import citation_closure
from citeweave.operators.views import restrict, selected_keys
from citeweave.plans import catalog_jobs as cj
from citeweave.plans import profile_jobs as pj
from citeweave.plans.sql import reference_sql
from tests.conftest import data_dir, duck

FOLDERS = ["sf0.001", "odd"]

CLOSURE_ROOTS = ("doi:10.1000/j.000000000", "doi:10.8919/c.000000001", "doi:10.8757/x.000000003")


def bfs(edges: list[tuple[str, str]], root: str) -> dict[str, int]:
    out: dict[str, list[str]] = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    seen, queue = {root: 0}, deque([root])
    while queue:
        node = queue.popleft()
        for nxt in out.get(node, []):
            if nxt not in seen:
                seen[nxt] = seen[node] + 1
                queue.append(nxt)
    seen.pop(root)
    return seen


@pytest.mark.parametrize("folder", FOLDERS)
def test_unbounded_closure_equals_breadth_first_search(spark, folder):
    small_tables = data_dir(folder)
    edges = duck(small_tables).execute(reference_sql("resolved_citations")).fetchall()
    want = sorted((r, d, depth) for r in CLOSURE_ROOTS for d, depth in bfs(edges, r).items())
    got = sorted(tuple(x) for x in cj.citation_closure_unbounded(spark, small_tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    small_tables = data_dir(folder)
    got = {r.column: r.approx_distinct for r in pj.approx_distinct_profile(spark, small_tables).collect()}
    con = duck(small_tables)
    for col, est in got.items():
        exact = con.execute(
            f"with {open_base()} select count(distinct {col}) from typed_lines"
        ).fetchone()[0]
        assert abs(est - exact) <= 0.05 * max(exact, 1), (col, est, exact)


def open_base() -> str:
    return reference_sql("typed_publication_rows").split("with\n", 1)[1].rsplit("select * from typed_lines", 1)[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quartiles_within_one_percent_rank(spark, folder):
    small_tables = data_dir(folder)
    row = pj.approx_year_quartiles(spark, small_tables).first()
    years = sorted(
        y for (y,) in duck(small_tables).execute(
            f"with {open_base()} select publication_year from typed_lines "
            "where id is not null and publication_year between 1900 and 2100").fetchall()
    )
    n = len(years)
    for q, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        target = q * n
        ranks = [i for i, y in enumerate(years, start=1) if y == value]
        assert ranks, value
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_values_on_a_large_vocabulary_equals_sorting(spark, small_tables):
    from collections import Counter

    from citeweave.operators import profile
    from citeweave.plans import catalog_jobs

    mentions = catalog_jobs.flatten_authors(spark, small_tables)
    counts = profile.value_counts(mentions, ["family", "given"])
    got = sorted((r.column, r.rank, r.value, r.n) for r in profile.top_values(counts, 7, buckets=16).collect())
    rows = mentions.select("family", "given").collect()
    want = []
    for col in ("family", "given"):
        freq = Counter(getattr(r, col) for r in rows if getattr(r, col) is not None)
        ranked = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:7]
        want += [(col, i, v, n) for i, (v, n) in enumerate(ranked, start=1)]
    assert got == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recursive_records_hold_every_publication_and_its_links(spark, folder):
    tables = data_dir(folder)
    edges = duck(tables).execute(reference_sql("resolved_citations")).fetchall()
    records = cj.recursive_publication_records(spark, tables).collect()
    cited = {r.doi: r.cited for r in records}
    assert sorted(r.doi for r in records) == sorted(r.doi for r in cj.catalog_publications(spark, tables).collect())
    assert sorted((doi, c) for doi, found in cited.items() for c in found) == sorted(edges)
    assert all(c in cited for found in cited.values() for c in found)


def test_reached_records_are_all_that_is_cited(spark, small_tables):
    edges = duck(small_tables).execute(reference_sql("resolved_citations")).fetchall()
    found: dict[str, dict[str, int]] = {}
    for r in cj.reached_publication_records(spark, small_tables).collect():
        found.setdefault(r.root_doi, {})[r.doi] = r.depth
    assert found
    for root, reached in found.items():
        assert reached == {**bfs(edges, root), root: 0}
    assert max(d for reached in found.values() for d in reached.values()) >= 4


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_of_all_uploads_so_far(spark, folder):
    tables = data_dir(folder)
    con, found = duck(tables), pj.profile_by_upload(spark, tables).collect()
    uploads = [u for u, in con.execute("select distinct upload_id from pub_records").fetchall()]
    assert len(found) == len({(r.upload_id, r.column) for r in found}) == len(uploads) * len(pj.LARGE_TEXT_COLUMNS)
    con.execute(f"create table lines as with {open_base()} select * from typed_lines")
    for r in found:
        exact = con.execute(f"select count(*), count({r.column}), count(distinct {r.column}) from lines where upload_id <= {r.upload_id}").fetchone()
        assert (r.lines, r.non_null) == exact[:2] and abs(r.distinct_values - exact[2]) <= 0.05 * exact[2]


def test_steps_of_a_closure_are_files_that_tell_their_size(spark):
    """A small frontier can so be sent to the edges, instead of shuffling these in every step."""
    closure = citation_closure(spark, spark.createDataFrame([("a", "b")], "citing_doi string, cited_doi string"), spark.createDataFrame([("a",)], "doi string"))
    assert closure.inputFiles() and [tuple(r) for r in closure.collect()] == [("a", "b", 1)]


def test_small_selections_are_sent_to_the_tables_they_pick_from(spark):
    """A saved selection tells its size, so the other side isn't shuffled."""
    few, links = (spark.createDataFrame([("a", "b")], columns) for columns in ("doi string, x string", "citing_doi string, cited_doi string"))
    picked = restrict(links.repartition(4), selected_keys(few), "citing_doi")
    assert "BroadcastHashJoin" in picked._jdf.queryExecution().sparkPlan().toString()
