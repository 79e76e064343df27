"""Language identification in two steps: the family first, then the language within it.

Families, and the languages within each, are told apart by one-versus-one linear
support vector machines over hashed byte trigrams of the whole text. Closely
related languages thus have machines of their own, which need not spend weight on
what separates the families.

The machines always name a language that they have learned. Whether a text is in that language
at all is told by its fit: how usual its trigrams are in the language's texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import flat_bytes, text_blocks
from citeweave.llm.components import map_texts
from citeweave.llm.samples import bounded_sample, learnable, sigmoid

#: Languages of one family by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"
_BITS = 12
_SHARPNESS = 4.0
_LEAST_SHARE = 1e-5  # share that a trigram has in a language where it was never seen
_ODDEST = 0.005  # share of the sample that counts as odd


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams of lower-cased letters, and where each text's begin.

    White space is put around each text, so its trigrams don't depend on its neighbours.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(column, "")), r"[^\pL]+", " ")
    data, at = flat_bytes(pc.binary_join_element_wise(pa.scalar("  "), letters, pa.scalar("  "), ""))
    x = np.append(data, np.uint8([32, 32])).astype(np.uint32)
    codes = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - _BITS), at


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    cost = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    size = 2 * float((cost * (x * x).sum(1)).sum()) + penalty
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * ((cost * y * slack) @ x)) / size
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


@dataclass
class LanguageModel:
    """One-versus-one machines; `families` maps each family to its languages."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # one column per pair
    biases: np.ndarray
    usual: dict[str, np.ndarray]  # per language, the logarithm of each trigram's share
    least_fit: float

    def _decide(self, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the position of the name that wins most duels, and how sure its closest duel was."""
        votes = np.zeros((len(margins), len(names)))
        least = np.full((len(margins), len(names)), np.inf)
        for k, pair in enumerate(self.pairs):
            if pair[0] in names and pair[1] in names:
                for name, margin in zip(pair, (margins[:, k], -margins[:, k]), strict=True):
                    votes[:, names.index(name)] += sigmoid(_SHARPNESS * margin)
                    least[:, names.index(name)] = np.minimum(least[:, names.index(name)], margin)
        best = votes.argmax(axis=1)
        return best, sigmoid(_SHARPNESS * least[np.arange(len(best)), best])

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1."""
        return self._predict(column, *_trigrams(column))

    def predict_fitting(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score; `und` also for texts that don't fit the language that they are nearest to."""
        grams, at = _trigrams(column)
        found, score = self._predict(column, grams, at)
        for k, (name, low, high) in enumerate(zip(found, at[:-1].tolist(), at[1:].tolist(), strict=True)):
            if name != UNDETERMINED and self.usual[name][grams[low:high]].mean(dtype=np.float64) < self.least_fit:
                found[k], score[k] = UNDETERMINED, 0.0
        return found, score

    def _predict(self, column: pa.Array, grams: np.ndarray, at: np.ndarray) -> tuple[list[str], np.ndarray]:
        margins = np.empty((len(column), len(self.pairs)))
        for k in range(len(self.pairs)):
            sums = np.add.reduceat(self.weights[k][grams], at[:-1], dtype=np.float64)
            margins[:, k] = sums / np.diff(at) + self.biases[k]
        names = list(self.families)
        family, score = self._decide(names, margins)
        found = np.empty(len(column), object)
        for k, languages in enumerate(self.families.values()):
            rows = np.flatnonzero(family == k)
            if len(rows):
                language, sure = self._decide(languages, margins[rows])
                found[rows] = np.array(languages, object)[language]
                score[rows] = np.minimum(score[rows], sure)
        blank = ~pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        found[blank], score[blank] = UNDETERMINED, 0.0
        return found.tolist(), score


def train_language_model(docs: DataFrame, sample_rows: int = 2000, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the machines on a sample of at most about `sample_rows` labelled documents, whole texts each.

    Only rows outside the held-out fold and with a language are used. Without any, the
    model knows no language and predicts `und`.
    """
    rows = docs.where(learnable(F.col(doc_id)) & F.col(lang).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            grams, at = _trigrams(block.column("text"))
            shares = [(np.bincount(grams[a:b], minlength=1 << _BITS) / (b - a)).astype(np.float32) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("lang"), pa.array([s.tobytes() for s in shares], pa.binary())], ["lang", "shares"])

    sample = map_texts(bounded_sample(rows, "doc_id", "lang", sample_rows), count, "lang string, shares binary").toArrow()
    labels = np.array(sample.column("lang").to_pylist(), object)
    x = np.frombuffer(b"".join(sample.column("shares").to_pylist()), np.float32).reshape(len(labels), 1 << _BITS)
    languages = sorted(set(labels.tolist()))
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for code in languages:
        families.setdefault("family " + family_of.get(code, code), []).append(code)
    usual = {code: np.log(x[labels == code].mean(axis=0) + _LEAST_SHARE) for code in languages}
    fits = np.array([shares @ usual[code] for shares, code in zip(x, labels, strict=True)] or [0.0])
    scale = 1.0 / np.sqrt(x.mean(axis=0) + 1e-6) if len(x) else np.ones(1 << _BITS, np.float32)
    x = x * scale
    family = np.array(["family " + family_of.get(code, code) for code in labels], object)
    pairs, weights, biases = [], [], []
    for names, of in [(list(families), family), *((members, labels) for members in families.values())]:
        for a, b in combinations(names, 2):
            rows_of = (of == a) | (of == b)
            w, bias = fit_svm(x[rows_of], of[rows_of] == a)
            pairs.append((a, b))
            weights.append((w * scale).astype(np.float32))
            biases.append(bias)
    return LanguageModel(families, pairs, np.array(weights), np.array(biases), usual, _least_fit(fits))


def _least_fit(fits: np.ndarray) -> float:
    """A bound twice as far below the middle as the sample's odd texts are, so that only texts unlike all of the sample fall below it."""
    middle, odd = np.quantile(fits, [0.5, _ODDEST])
    return float(middle - max(2 * (middle - odd), 2.0))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and a score from 0 to 1.

    Null texts and texts without a letter are `und` with score 0. Repeated rows give
    repeated results; other columns are ignored; an empty table gives no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found, score = _predict(model, block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, predict, "doc_id bigint, lang_pred string, score double")


def _predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    if model.families:
        return model.predict(column)
    return [UNDETERMINED] * len(column), np.zeros(len(column))


def with_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.0, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that are in a language that the model has learned.

    Null texts, texts without a letter, and texts whose trigrams are unusual in the language that they are
    nearest to (junk, or a language never learned) go, and so do those below `least_score`. Repeated rows are
    judged alike; a model that knows no language keeps nothing; an empty table gives no rows.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            found, score = model.predict_fitting(block.column(text)) if model.families else _predict(model, block.column(text))
            yield block.filter(pa.array([f != UNDETERMINED and s >= least_score for f, s in zip(found, score, strict=True)]))

    return map_texts(docs, keep, docs.schema)
