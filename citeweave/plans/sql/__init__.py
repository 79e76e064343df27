"""Reference SQL (DuckDB dialect) for the catalog queries, used to test them.

`catalog_base.sql` derives the catalog from the raw upload tables as a list of
common table expressions; each `<query>.sql` is the final SELECT of one query
over them. The SQL states what a query returns; the Spark jobs compute it.
"""

from __future__ import annotations

from importlib import resources

BASE = "catalog_base"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != BASE)


def reference_sql(name: str) -> str:
    """The complete statement for one query: the catalog definitions, then its SELECT."""
    body = _read(name).strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return "with\n" + _read(BASE).strip() + joiner + body
