"""URL verdicts and archives, against plain Python over the same rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from citeweave.llm import queries, url_filter, warc

# Made-up addresses.
URLS = [
    None, "", "no scheme/org/", "http://example.org/es/1", "HTTP://Sub.EXAMPLE.org/es/x?y#z", "http://example.org/ES/1", "http://example.org/en/148",
    "http://example.org/en/2", "http://example.org", "http://example.org?x=/es/", "http://badexample.org/es/", "https://a.b.com/fr/", "https://a.com/de/#x",
    "https://com/de/x", "http://casino-win.example.net/en/1", "http://m.ads-track.example.com/fr/1", "http://brigads.example.net/en", "http://x.net/a\nb",
    "http://example.org:80/es/", "x://y://example.org/es/", "http://example.org/es/casino", "http://ÄB.org/es/",
]
SITES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def judged(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [(len(h + p), h + p, v) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fitting:
        return host, path, max(fitting)[1], max(fitting)[2]
    unwanted = set(re.split(r"[.:-]", host)) & set(url_filter.UNWANTED_HOST_WORDS)
    return host, path, None, "block" if unwanted else "allow"


def test_verdicts(spark):
    table = spark.createDataFrame(list(enumerate([*URLS, *URLS])), "page_id bigint, url string").withColumn("host", F.lit("clash"))
    rules = [url_filter.site_rule(*s) for s in SITES]
    found = url_filter.judge_urls(table, rules, url_filter.host_word_rules())
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {k: judged(u) for k, u in enumerate([*URLS, *URLS])}
    assert found.count() == 2 * len(URLS)
    assert url_filter.judge_urls(table.limit(0), rules, []).count() == 0


def test_no_python_in_the_url_plan(spark):
    table = spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string")
    plan = url_filter.judge_urls(table, queries.SITE_RULES, url_filter.host_word_rules())._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, tmp_path, least):
    html = ["<p>a</p>", "", None, "<p>a</p>", "é\r\n\r\nb", "x" * 3_000_000, "", "<p>a</p>", "abc", "abc"]
    rows = [(9 - k, u, h) for k, (u, h) in enumerate(zip(URLS, html, strict=False))]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", F.lit("clash")).repartition(3)
    manifest = warc.write_archives(table, str(tmp_path / "archives"), least_bytes=least)
    first = {}
    for page, _, text in sorted(rows):
        first.setdefault((text or "").encode(), page)
    expected = []
    for page, _, text in sorted(rows):
        data = (text or "").encode()
        revisit = first[data] != page and len(data) >= least
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", first[data] if revisit else None))
    assert sorted(map(tuple, warc.read_archives(manifest).collect())) == expected
    for path in manifest.select("archive").toPandas()["archive"]:
        with gzip.open(path) as archive:
            assert archive.read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(table, str(tmp_path / "none"))).count() == 0
