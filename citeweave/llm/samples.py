"""Bounded samples of labelled rows, for fitting small linear models on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def learnable(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document may be learned from: its fold, crc32 of the id modulo `folds`, is not 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds != 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, label: str, bound: int) -> DataFrame:
    """At most `bound` rows on average, spread evenly over the labels as far as they have rows.

    Rows are chosen by a hash of their key, so the choice is the same on every run.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}  # one row per label
    left, share = bound, {}
    for k, (value, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        share[value] = min(1.0, left / (len(counts) - k) / n)
        left -= int(share[value] * n)
    chosen = F.lit(False)
    for value, part in share.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (F.pmod(F.xxhash64(key), F.lit(_STEPS)) < int(part * _STEPS)))
    return rows.where(chosen)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))
