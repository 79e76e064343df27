"""Running sums and lookups of tables with heavy keys, against plain loops."""

from __future__ import annotations

import random

from citeweave.llm.looked_up import looked_up
from citeweave.llm.running_sums import MODULUS, running_sums


def test_sums_restart_in_each_group(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "a", "a", "a", "b", "c", None]), k, rng.choice([1, 2, MODULUS - 5])) for k in range(3000)]
    found = running_sums(spark.createDataFrame(rows, "kind string, place int, n long").repartition(7), ["kind"], ["place"], ["n"])
    expected, sums = set(), {}
    for kind, place, n in rows:
        expected.add((kind, place, n, sums.get(kind, 0)))
        sums[kind] = (sums.get(kind, 0) + n) % MODULUS
    assert {tuple(r) for r in found.collect()} == expected


def test_sums_over_the_whole_table(spark):
    table = spark.range(5000).selectExpr("id", "id * 3 as n", "id % 2 as odd")
    assert running_sums(table, [], ["id"], ["n"]).where("before_n != id * (id - 1) / 2 * 3").count() == 0
    assert running_sums(table.where("false"), ["odd"], ["id"], ["n"]).count() == 0


def test_heavy_keys_are_looked_up(spark):
    rows = spark.range(4000).selectExpr("case when id % 3 = 0 then 7 when id % 97 = 1 then null else id end as k", "id")
    table = spark.range(0, 5000, 2).selectExpr("id as k", "id * 10 as v").union(spark.sql("select 7L, 70L union all select cast(null as long), -1L"))
    results = [sorted(map(tuple, looked_up(rows, table, ["k"], few=few).select("id", "v").collect())) for few in (0, 10_000)]
    values = {r.k: r.v for r in table.collect()}
    expected = sorted((r.id, values.get(r.k)) for r in rows.collect())
    assert results[0] == expected and results[1] == expected
