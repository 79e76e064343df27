"""Full-text search over titles, ranked by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.text import fold_text
from citeweave.operators.components import saved

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: str) -> Column:
    """The words of a text column, in lower case and one accent form."""
    return F.regexp_extract_all(fold_text(text), F.lit(WORD), 0)


def search_titles(titles: DataFrame, texts: list[str], most: int = 20) -> DataFrame:
    """(text, rank, doi, title, score): for each search text, the `most` titles that fit it best.

    A rare word counts more than a common one, a repeated one ever less, and the same words
    count more in a short title. Case, punctuation and the order of words don't matter.

    Titles are scored where they are, and each task keeps the best few of every text, so no titles are shuffled.
    """
    spark = titles.sparkSession
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "text string").select("text", F.array_distinct(words_of("text")).alias("words"))
    words = {r.text: r.words for r in asked.collect()}  # one row per search text
    wanted = sorted({w for found in words.values() for w in found})
    read = saved(titles.select("doi", "title", words_of("title").alias("words")).where(F.size("words") > 0), "title-words")

    holders = [F.count_if(F.array_contains("words", w)).alias(f"n{k}") for k, w in enumerate(wanted)]
    total = read.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("length"), *holders)
    total = total.first()
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.size("words") / F.lit(total.length))

    def gain(word: str) -> Column:
        having = total[f"n{wanted.index(word)}"]
        times = F.size(F.filter("words", lambda w: w == word))
        return F.log(F.lit(1 + (total.n - having + 0.5) / (having + 0.5))) * (SATURATION + 1) * times / (times + damping)

    scores = F.array(*[F.struct(F.lit(t).alias("text"), F.round(sum(map(gain, found), F.lit(0.0)), 9).alias("score")) for t, found in words.items()])
    fitting = read.where(F.arrays_overlap("words", F.array(*map(F.lit, wanted)))).select("doi", "title", F.inline(scores)).where("score > 0")
    order = Window.partitionBy("text").orderBy(F.desc("score"), "doi")
    return fitting.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("text", "rank", "doi", "title", "score")
