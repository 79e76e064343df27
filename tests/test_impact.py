"""Measures of influence against plain computations. All publications and people are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from citeweave.operators.catalog import Catalog
from citeweave.plans import catalog_jobs
from citeweave.plans.sql import reference_sql
from tests.conftest import data_dir, duck


def dense_ranks(dois: list[str], edges: list[tuple[str, str]], damping: float = 0.85) -> dict[str, float]:
    """The solution of the linear equations."""
    at, n = {d: k for k, d in enumerate(dois)}, len(dois)
    flow = np.zeros((n, n))
    for citing, cited in set(edges):
        flow[at[cited], at[citing]] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return dict(zip(dois, np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n)), strict=True))


def catalog(spark, dois, edges, authorships=()) -> Catalog:
    return Catalog(
        publications=spark.createDataFrame([(d,) for d in dois], "doi string"),
        authorships=spark.createDataFrame([(d, p, None, None, p) for d, p in authorships], "doi string, person_key string, orcid string, given_name string, family_name string"),
        venue_ids=None, publishers=None,
        citations=spark.createDataFrame([(*e, True) for e in edges], "citing_doi string, cited_doi string, resolved boolean"))


def test_ranks_of_a_loaded_catalog(spark):
    tables = data_dir("odd")
    con = duck(tables)
    dois = [d for d, in con.execute(f"select doi from ({reference_sql('catalog_publications')})").fetchall()]
    edges = con.execute(reference_sql("resolved_citations")).fetchall()
    found = {r.doi: r.rank for r in catalog_jobs.publication_rank(spark, tables).collect()}
    assert found == pytest.approx(dense_ranks(dois, edges), rel=1e-3) and sum(found.values()) == pytest.approx(1)
