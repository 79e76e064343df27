"""Language and quality models, by their accuracy on documents they did not learn from."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from citeweave.llm import language, quality
from citeweave.llm.queries import document_languages, document_quality
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = document_languages(spark, folder).where("held_out").join(spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 150
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    found = document_quality(spark, folder).where("held_out").join(spark.read.parquet(folder + "/labels.parquet").select("doc_id", "quality"), "doc_id").collect()
    bad, good = [r for r in found if not r.quality], [r for r in found if r.quality]
    assert sum(r.predicted for r in good) >= 0.98 * len(good)
    assert sum(1 - r.predicted for r in bad) >= 0.8 * len(bad)


def test_awkward_texts(spark, docs, no_docs, texts):
    """Texts without a letter have no language; a text's score doesn't depend on its neighbours."""
    labelled = spark.createDataFrame([(k, "the house and the tree" if k % 2 else "la casa y el perro", "en" if k % 2 else "es", None, None) for k in range(60)], docs.select("doc_id", "text", "lang", "source", "n_chars").schema)
    model = language.train_language_model(labelled)
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    for r in docs.select("doc_id", "text").collect():
        assert (found[r.doc_id].lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert model.predict(pa.array(["a tree and the house", "el perro"]))[0] == ["en", "es"]
    assert {r.lang_pred for r in language.identify_languages(docs, language.train_language_model(no_docs)).collect()} == {"und"}
    kept = language.with_known_language(docs, model)
    assert kept.columns == docs.columns and kept.count() < sum(r.lang_pred != "und" for r in found.values())
    labels = labelled.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    scorer = quality.train_quality_model(labelled, labels)
    together = scorer.score(pa.array(texts))
    assert [float(scorer.score(pa.array([t], pa.string()))[0]) for t in texts] == together.tolist()
    assert quality.of_good_quality(docs, scorer, 0.0).count() == docs.count()
    assert quality.quality_scores(no_docs, scorer).count() == 0
    assert quality.train_quality_model(labelled, labels.limit(0)).score(pa.array([None, "x"])).tolist() == [0.5, 0.5]


# Made up for the test: texts in languages that no document is in, and key mashing.
FOREIGN = [
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    "xqzj kwvq zzxk jqpw vbnm qwrt zxcv plkj hgfd wqaz xsed",
    "12 % !!! 9",
]


def test_texts_in_no_learned_language_go(spark):
    table = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    held_out = table.where("crc32(cast(doc_id as string)) % 5 = 0")
    junk = spark.createDataFrame([(-k, t, None, None, None) for k, t in enumerate(FOREIGN, 1)], table.schema)
    kept = [r.doc_id for r in language.with_known_language(held_out.union(junk), language.train_language_model(table)).select("doc_id").collect()]
    assert min(kept) >= 0 and len(kept) >= 0.98 * held_out.count()


def test_votes_equal_plain_duels():
    rng = np.random.default_rng(2)
    families = {"family a": ["x", "y", "z"], "family b": ["v"], "family c": ["w", "u"]}
    pairs = [p for names in (list(families), *families.values()) for p in combinations(names, 2)]
    model = language.LanguageModel(families, pairs, rng.normal(size=(len(pairs), 1 << 12)).astype(np.float32), rng.normal(size=len(pairs)) / 9, {}, 0.0)
    texts = ["".join(random.Random(k).choices("abcde é", k=40 + k)) for k in range(60)]
    expected = []
    for text in texts:
        grams, at = language._trigrams(pa.array([text]))
        margin = {p: float(np.mean([float(model.weights[k][g]) for g in grams[at[0]:at[1]]]) + model.biases[k]) for k, p in enumerate(pairs)}

        def winner(names):
            def wins(name):
                signed = [m if p[0] == name else -m for p, m in margin.items() if name in p and set(p) <= set(names)]
                return sum(1 / (1 + math.exp(-4 * m)) for m in signed)
            return max(names, key=wins)

        expected.append(winner(families[winner(list(families))]))
    assert model.predict(pa.array(texts))[0] == expected and len(set(expected)) > 2


def test_regression_equals_plain_updates():
    rng = random.Random(6)
    examples = [(np.array(sorted(rng.sample(range(30), 5)), np.int32), np.full(5, 0.2, np.float32), rng.randint(0, 1)) for _ in range(80)]
    rate, smoothing, sparsity, penalty = 0.5, 1.0, 0.02, 0.01
    z, n = {}, {}

    def weight(k):
        if abs(z.get(k, 0.0)) <= sparsity:
            return 0.0
        return (math.copysign(sparsity, z[k]) - z[k]) / ((smoothing + math.sqrt(n[k])) / rate + penalty)

    for _ in range(4):
        for buckets, _, label in examples:
            x = {**{int(b): 0.2 for b in buckets}, "bias": 1.0}
            w = {k: weight(k) for k in x}
            error = 1 / (1 + math.exp(-sum(w[k] * v for k, v in x.items()))) - label
            for k, v in x.items():
                more = (error * v) ** 2
                z[k] = z.get(k, 0.0) + error * v - (math.sqrt(n.get(k, 0.0) + more) - math.sqrt(n.get(k, 0.0))) / rate * w[k]
                n[k] = n.get(k, 0.0) + more
    model = quality.train_ftrl(examples)
    assert np.allclose(model.weights[:30], [weight(k) for k in range(30)], atol=1e-6)
    assert math.isclose(model.bias, weight("bias"), abs_tol=1e-6) and not model.weights[30:].any()


def test_word_features_follow_the_words():
    """Per word: itself, its pair with the next, their forms, and whether it repeats; never across texts."""
    grams, at = quality.word_grams(pa.array(["one two one two  two", None, "two", "One"]))
    rows = grams.reshape(-1, quality.GRAMS_PER_WORD)
    word, pair, form, _, same = rows.T.tolist()
    assert (at // quality.GRAMS_PER_WORD).tolist() == [0, 5, 5, 6, 7]
    assert word[0] == word[2] != word[1] == word[3] == word[4] == word[5] != word[6]
    assert pair[0] == pair[2] != pair[1] != pair[3] != pair[4] == pair[5]
    assert len(set(form[:6])) == 1 and form[6] != form[0]
    assert same[4] != same[0] and len({*same[:4], *same[5:]}) == 1
