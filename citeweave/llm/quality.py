"""Quality scores by logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates: each weight keeps
its own learning rate and stays at zero until its evidence outweighs the penalty, so
most weights are zero. A text's score is the sparse dot product of its n-gram shares
with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import flat_bytes, mix, text_blocks, word_hashes
from citeweave.llm.components import map_texts
from citeweave.llm.samples import bounded_sample, learnable, sigmoid

_BITS = 18
GRAMS_PER_WORD = 5
_FORM = np.arange(256, dtype=np.uint8)
_FORM[ord("a"):ord("z") + 1] = ord("a")
_FORM[128:] = ord("a")
_FORM[ord("A"):ord("Z") + 1] = ord("A")
_FORM[ord("0"):ord("9") + 1] = ord("0")
_SAME, _FORM_SALT, _PAIR_SALT = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179), np.uint64(0x9E3779B97F4A7C15)


def word_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the word n-grams of all texts (`GRAMS_PER_WORD` per word), and where each text's begin.

    Per word: the word itself, the pair of it and the next word, its form (runs of
    lower-case letters, capitals, digits and each mark as one character), the pair of its
    own and the next form, and whether it repeats the word before.
    """
    data, at = flat_bytes(column)
    words, word_at = word_hashes(data, at, lower=False)
    if not len(words):
        return np.empty(0, np.int64), word_at * GRAMS_PER_WORD
    shape = _FORM[data]
    kept = np.empty(len(shape), bool)
    kept[0], kept[1:] = True, shape[1:] != shape[:-1]
    kept[at[:-1][at[:-1] < len(shape)]] = True
    forms, _ = word_hashes(shape[kept], np.concatenate(([0], np.cumsum(kept)))[at], lower=False)
    last = np.zeros(len(words), bool)
    last[word_at[1:][word_at[1:] > 0] - 1] = True
    next_word, next_form = (np.where(last, np.uint64(0), np.roll(x, -1)) for x in (words, forms))
    first = np.roll(last, 1)
    same = np.where(~first & (words == np.roll(words, 1)), _SAME, np.uint64(1))
    grams = np.stack([words, mix(words * _PAIR_SALT + next_word), mix(forms ^ _FORM_SALT), mix(forms * _PAIR_SALT + next_form), mix(same)], axis=1)
    return (grams >> np.uint64(64 - _BITS)).astype(np.int64).ravel(), word_at * GRAMS_PER_WORD


@dataclass
class QualityModel:
    """One weight per bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; texts without words get the one of the bias."""
        return self.score_grams(*word_grams(column))

    def score_grams(self, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The scores of texts given as `word_grams` does."""
        sums = np.concatenate(([0.0], np.cumsum(self.weights[grams], dtype=np.float64)))
        return sigmoid(self.bias + np.round((sums[at[1:]] - sums[at[:-1]]) / np.maximum(1, np.diff(at) // GRAMS_PER_WORD), 9))


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 0.5, smoothing: float = 1.0,
               sparsity: float = 0.02, penalty: float = 0.01, rounds: int = 4) -> QualityModel:
    """Follow-the-regularised-leader over (buckets, shares, label) examples, in the order given."""
    size = (1 << _BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        return np.where(np.abs(z[at]) <= sparsity, 0.0, (np.sign(z[at]) * sparsity - z[at]) / ((smoothing + np.sqrt(n[at])) / rate + penalty))

    for _ in range(rounds):
        for buckets, shares, label in examples:
            at, x = np.append(buckets, size - 1), np.append(shares, 1.0)
            w = weights(at)
            slope = (sigmoid(w @ x) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / rate * w
            n[at] += slope * slope
    all_weights = weights(np.arange(size))
    return QualityModel(all_weights[:-1].astype(np.float32), float(all_weights[-1]))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, doc_id: str = "doc_id",
                        text: str = "text", label: str = "quality") -> QualityModel:
    """Fit the model on at most about `sample_rows` labelled documents, whole texts each.

    Only labels outside the held-out fold are used. Both labels are sampled alike as far as
    they have rows, and the bias is then moved to the share of label 1 among all those labels.
    Without labels every score is 0.5.
    """
    known = labels.where(learnable(F.col(doc_id)) & F.col(label).isin(0, 1)).select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("label"))
    chosen = bounded_sample(known, "__id", "label", sample_rows)
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            grams, at = word_grams(block.column("text"))
            rows = [np.unique(grams[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:], strict=True)]
            parts = [(c / max(1, (b - a) // GRAMS_PER_WORD)).astype(np.float32) for (_, c), a, b in zip(rows, at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("label"),
                pa.array([u.astype(np.int32).tobytes() for u, _ in rows], pa.binary()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["doc_id", "label", "buckets", "shares"])

    # The chosen labels are bounded by `sample_rows`, so they may go to every task.
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
    found = map_texts(
        sample.select(F.col("doc_id").cast("bigint"), "text", "label"), count, "doc_id bigint, label int, buckets binary, shares binary").toArrow().to_pylist()
    found.sort(key=lambda r: (mix(np.array([r["doc_id"]], np.int64).view(np.uint64))[0], r["label"]))
    examples = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32), r["label"]) for r in found]
    model = train_ftrl(examples)
    good, bad = (sum(e[2] == k for e in examples) for k in (1, 0))
    if good and bad:
        model.bias += float(np.log(shares[1] / shares[0]) - np.log(good / bad))
    return model


def quality_scores(docs: DataFrame, model: QualityModel, least: float = 0.3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, score and whether it reaches `least` (predicted, 1 or 0).

    Null texts count as empty, and empty texts get the score of the bias. Repeated rows
    give repeated results; other columns are ignored; an empty table gives no rows.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            score = model.score(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(score), pa.array((score >= least).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, judge, "doc_id bigint, score double, predicted int")


def of_good_quality(docs: DataFrame, model: QualityModel, least: float = 0.3, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score reaches `least`.

    Null and empty texts have the score of the model's bias. Repeated rows are judged alike; an empty table gives no rows.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            yield block.filter(pa.array(model.score(block.column(text)) >= least))

    return map_texts(docs, keep, docs.schema)
