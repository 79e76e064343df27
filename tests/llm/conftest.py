"""Small document tables made up for the tests, with the rows that trip operators up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def random_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeghilmnorstuvé") for _ in range(rng.randint(1, 7))) for _ in range(words))


def awkward_texts() -> list[str | None]:
    """Made-up texts: empty, blank, null, long, of one word, with odd white space, near and exact copies."""
    rng = random.Random(5)
    base = random_text(rng, 200).split(" ")
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(5, 200, 13)]
    half = " ".join(base[:100] + random_text(rng, 100).split(" "))
    passage = random_text(rng, 60)
    sharing = [random_text(rng, 80) + " " + passage + " " + random_text(rng, 60) for _ in range(8)]
    return [
        None, "", "  \n\t ", "one", "One", "two words", "a b c d e", "A  b\nc\x0bd e", "x" * 30_000, random_text(rng, 9000),
        "tab\t x\r\n y  z", "nul\x00 x", "wide\u3000 space\u00a0 \u2003x", "日本語 テキスト です", "it's  'll <|endoftext|> 12,5%", "!?! ... 123",
        " ".join(base), " ".join(base), "  ".join(base), half, *near, *sharing, *[random_text(rng, n) for n in (3, 6, 12, 25, 26, 40, 300)],
    ]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return awkward_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts under ids in another order, with further columns named like those that operators use inside."""
    rows = [((7 * k) % len(texts) if len(texts) % 7 else k, t, None, None, None) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    for name in ("hash", "plain", "size", "id", "row", "token", "tokens", "digest", "label", "root", "count", "first", "score", "rank", "task"):
        table = table.withColumn(name, F.lit("clash"))
    return table.repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
