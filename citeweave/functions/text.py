"""Text cleaning expressions.

Everything here is a JVM-side Column expression, except that `fold_text` and
`plain_text` need Unicode normalization, which Spark SQL lacks. They send text with
characters outside ASCII to an Arrow-batched pandas UDF; other text stays in the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A value that is empty or only white space counts as missing.
BLANK = r"^\s*$"
# Surrounding white space removed by `trim_to_null`.
EDGE_SPACE = r"^\s+|\s+$"
# Issue, volume and chapter labels written as an integer with a '.0' tail.
DOT_ZERO_LABEL = r"^(\d+)\.0\z"
ONLY_ASCII = r"\A\p{ASCII}*\z"
NO_LETTER_OR_DIGIT = r"[^\p{L}\p{Nd}]+"

JOURNAL_ARTICLE = "journal-article"
BOOK_CHAPTER = "book-chapter"
PROCEEDINGS_PAPER = "proceedings-paper"
PUBLICATION_TYPES = (JOURNAL_ARTICLE, BOOK_CHAPTER, PROCEEDINGS_PAPER)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or all-white-space text; the text unchanged otherwise."""
    c = _c(c)
    return F.when(c.rlike(BLANK), F.lit(None).cast("string")).otherwise(c)


def trim_to_null(c) -> Column:
    """Text without surrounding white space, NULL when nothing is left."""
    t = F.regexp_replace(_c(c), EDGE_SPACE, "")
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def normalize_label(c) -> Column:
    """Issue/volume/chapter label as text: blank to NULL, '3.0' to '3', others kept."""
    return F.regexp_replace(blank_to_null(c), DOT_ZERO_LABEL, "$1")


def infer_type(type_col, issue, volume, chapter) -> Column:
    """The given type, else inferred from the labels (all inputs already NULL-cleaned).

    An issue, or a volume without a chapter, marks a journal article; a chapter
    number marks a book chapter; anything else is a proceedings paper.
    """
    t, i, v, ch = (_c(x) for x in (type_col, issue, volume, chapter))
    return (
        F.when(t.isNotNull(), t)
        .when(i.isNotNull() | (v.isNotNull() & ch.isNull()), F.lit(JOURNAL_ARTICLE))
        .when(ch.isNotNull(), F.lit(BOOK_CHAPTER))
        .otherwise(F.lit(PROCEEDINGS_PAPER))
    )


def fold_python(value: str | None) -> str | None:
    """NFC-normalize and lower-case one string (the driver-side twin of `fold_text`)."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).lower()


# Ship this module's functions to Python workers by value, so executors need no
# installed copy of the package to run the name folding below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _fold_series(s: pd.Series) -> pd.Series:
    return s.map(fold_python, na_action="ignore")


@F.pandas_udf(StringType())
def _decompose_series(s: pd.Series) -> pd.Series:
    return s.map(lambda text: unicodedata.normalize("NFD", text).lower(), na_action="ignore")


def _lowered(c, normalized) -> Column:
    """Lower-cased text; only what isn't plain ASCII goes through the function `normalized`."""
    c = _c(c)
    plain = c.rlike(ONLY_ASCII)
    return F.coalesce(F.when(plain, F.lower(c)), normalized(F.when(~plain, c)))


def fold_text(c) -> Column:
    """NFC normalization plus lower-casing, for case- and accent-form-insensitive matching."""
    return _lowered(c, _fold_series)


def plain_text(c) -> Column:
    """The letters and decimal digits of a text in lower case, without accents, punctuation and white space."""
    return F.regexp_replace(_lowered(c, _decompose_series), NO_LETTER_OR_DIGIT, "")


def literal_contains(c, needle: str) -> Column:
    """True when `c` contains `needle` literally (no LIKE or regex wildcards)."""
    return F.instr(_c(c), F.lit(needle)) > 0
