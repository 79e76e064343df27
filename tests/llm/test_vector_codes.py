"""Vector codes against plain nearest-entry search in whole Python numbers."""

from __future__ import annotations

import hashlib
import math
import random

from citeweave.llm.vector_codes import compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, one string"


def brute_force(rows, parts=8, entries=16, rounds=6, scale=4096):
    """The documented result, without any shortcut in the search."""
    kept = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            found = [nearest(v[p], books[p])[1] for v in cut]
            for k in range(len(books[p])):
                mine = [v[p] for v, f in zip(cut, found, strict=True) if f == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in c) for c in codes]
    totals = {}
    for (_, _, label), e in zip(kept, errors, strict=True):
        totals[label] = totals.get(label, 0) + e
    return sorted((i, "".join(f"{k:02x}" for _, k in c), e, totals[label], digest) for (i, _, label), c, e in zip(kept, codes, errors, strict=True))


def made_up_vectors(n: int, width: int, seed: int = 3):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(9)]
    rows = [(7 * k % 1000, [round(c + rng.gauss(0, 0.05), 3) for c in rng.choice(centres)], rng.choice([None, 1, 1, 2])) for k in range(n)]
    rows += [(2000 + k, rows[k % 3][1], 5) for k in range(20)]  # copies
    rows += [(3000, [0.0] * width, None), (3001, [0.125] * width, None), (3002, [-0.125] * width, 1)]  # ties
    return rows


def result(table):
    return sorted(tuple(r) for r in compress_vectors(table).collect())


def test_codes_equal_plain_search(spark):
    rows = made_up_vectors(150, 16)
    odd = [(-1, None, 1), (-2, [None, *[0.1] * 15], 1), (-3, [float("nan"), *[0.1] * 15], 1), (-4, [float("inf"), *[0.1] * 15], 2)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows + odd], SCHEMA).repartition(5)
    single = [(i, spark_float(v), label) for i, v, label in rows]
    assert result(table) == brute_force(single)


def spark_float(vector):
    """The components as 32-bit floats, as the table stores them."""
    import numpy as np

    return np.array(vector, np.float32).astype(float).tolist()


def test_few_vectors_give_smaller_codebooks(spark):
    rows = [(1, [0.5] * 8, None), (2, [0.25] * 8, None)]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    assert result(table) == brute_force(rows)


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5] * 9, None, "", ""), (None, [1e30] * 9, None, "", ""), (3, [0.5] * 4, 1, "", ""), (1, [0.5] * 9, 1, "", "")], SCHEMA)
    found = compress_vectors(table).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (1, 0), (1, 0)]  # the shorter vector is left out
    assert compress_vectors(table.where("false")).collect() == []
    assert compress_vectors(table.where("vec_id = 1").withColumn("embedding", table.embedding.cast("array<double>"))).count() == 2
