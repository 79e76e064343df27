"""URL filtering by rules that are looked up by their rarest literal token.

Every rule has tokens that any address it fits must contain. Rules are indexed by
the one of these that fewest addresses have. An address fetches the rules of its own
tokens, and only those run their regular expressions. All of it is DataFrame
operations: one join with the small rule table and one aggregation per address.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR = "[^0-9A-Za-z]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for addresses that match a pattern; `name` is reported, null for general patterns.

    The pattern runs on host and path joined. `tokens` are runs of ASCII letters and
    digits that each matching address contains between other characters.
    """

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host, its subdomains, and the paths that start with `path`."""
    pattern = r"^(?:[^/]*\.)?" + re.escape(host) + re.escape(path)
    complete = re.split(_SEPARATOR, path)[:-1]  # the last one may go on in an address
    return UrlRule(verdict, pattern, tuple(t for t in [*re.split(_SEPARATOR, host), *complete] if t), host + path)


#: Words in host names that mark gambling, adult, drug, tracking and spam sites.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "phishing", "pills", "poker", "porn", "spam", "track", "viagra", "warez", "xxx")


def host_word_rules(words=UNWANTED_HOST_WORDS) -> list[UrlRule]:
    """Rules that block hosts with one of these words between dots or dashes."""
    return [UrlRule("block", rf"^(?:[^/]*[.-])?{re.escape(w)}(?:[.:-][^/]*)?(?:/|\z)", (w,)) for w in words]


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


_BROADCAST_RULES = 100_000


def _to_tasks(rules: DataFrame, n: int) -> DataFrame:
    """A table made from `n` rules, sent to every task unless they are very many."""
    return F.broadcast(rules) if n <= _BROADCAST_RULES else rules


def judge_urls(pages: DataFrame, site_rules: list[UrlRule], general_rules: list[UrlRule], default: str = "allow",
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    Of the site rules that fit, the longest wins, then the last in order of names; they
    outrank general rules, whose name is null. Pages that no rule fits get the `default`
    verdict. Null addresses and those without `://` have an empty host and path. Repeated
    rows are each judged; other columns are ignored; an empty table gives no rows.
    """
    spark = pages.sparkSession
    ranked = [*general_rules, *sorted(site_rules, key=lambda r: (len(r.name), r.name))]
    rows = (
        pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("address", F.concat("host", "path"))
        .withColumn("tokens", F.array_distinct(F.split("address", _SEPARATOR)))
    )
    literal = spark.createDataFrame([(k, t) for k, r in enumerate(ranked) for t in set(r.tokens)], "rank int, token string")
    wanted = _to_tasks(literal.select("token").distinct(), len(ranked))
    seen = rows.select(F.explode("tokens").alias("token")).join(wanted, "token").groupBy("token").count()
    count_of = {r["token"]: r["count"] for r in seen.collect()}  # at most one row per token of a rule
    index = spark.createDataFrame(
        [(k, min(sorted(r.tokens), key=lambda t: count_of.get(t, 0)), r.pattern) for k, r in enumerate(ranked)],
        "rank int, token string, pattern string")
    best = (
        rows.withColumn("token", F.explode("tokens"))
        .join(_to_tasks(index, len(ranked)), "token", "left")
        .withColumn("fits", F.when(F.expr("address rlike pattern"), F.col("rank")))
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max("fits").alias("rank"))
    )
    outcome = spark.createDataFrame([(k, r.name, r.verdict) for k, r in enumerate(ranked)], "rank int, rule string, verdict string")
    return best.join(_to_tasks(outcome, len(ranked)), "rank", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
