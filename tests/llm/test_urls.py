"""Url verdicts: parts and rules by hand-worked cases, reputations against sampling."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import urls

# Made-up addresses for the tests.
ADDRESSES = [None, "", "no scheme", "HTTP://WWW.Example.ORG/En/1?x=/es/#y", "http://example.org/es/a", "x://badexample.org/es/",
             "http://example.org/en/12", "http://example.org", "http://a.com/fr/1", "http://a.com/de/1", "http://com/de/", "a://b://c/d",
             "http://É.com#/de/", "http://a.net/de/\n?q", "https://a.com/x"]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = [r for r in urls.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(ADDRESSES)] * 2, "page_id long, url string, host string, n int")
    outcomes = spark.createDataFrame([], "host string, n long, bad long")
    found = urls.judge_urls(pages, outcomes).collect()
    assert len(found) == 2 * len(ADDRESSES)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == expected(ADDRESSES[r.page_id])
    assert urls.judge_urls(pages.limit(0), outcomes).count() == 0


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "b.shop.co.uk": ("shop.co.uk", "co.uk"), "disco.uk": ("disco.uk", "uk"),
             "u@x.org:8080": ("x.org", "org"), "10.0.0.1": ("10.0.0.1", ""), "localhost": ("localhost", "localhost"), "": ("", "")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = table.select("host", urls.domain_of(F.col("host")).alias("d"), urls.suffix_of(F.col("host")).alias("s")).collect()
    assert {r.host: (r.d, r.s) for r in found} == hosts


@pytest.mark.parametrize("limit", [0.02, 0.3, 0.5, 0.9])
def test_share_above_equals_sampling(limit):
    rng = np.random.default_rng(1)
    a, b = np.array([0.3, 1, 2, 30, 4, 900]), np.array([0.8, 1, 9, 20, 0.5, 2100])
    sampled = (rng.beta(a, b, (200_000, 6)) > limit).mean(0)
    assert np.abs(urls.share_above(a, b, limit) - sampled).max() < 0.006
    assert urls.share_above([3.0], [2.0], 0.5)[0] == pytest.approx(11 / 16)


def test_hosts_borrow_from_their_domain(spark):
    rows = [(f"h{i}.good.com", 40, i % 3) for i in range(20)] + [(f"h{i}.bad.com", 40, 36 + i % 4) for i in range(20)]
    rows += [("new.bad.com", 1, 1), ("new.good.com", 1, 1), ("lone.net", 1, 1), ("none.bad.com", 0, 0)]
    outcomes = spark.createDataFrame(rows, "host string, n long, bad long")
    risk = {r.host: r.risk for r in urls.host_reputation(outcomes).collect()}
    assert len(risk) == len(rows)
    assert risk["new.bad.com"] > 0.95 and risk["none.bad.com"] > 0.95 and risk["h3.bad.com"] > 0.95
    assert risk["new.good.com"] < 0.05 and 0.05 < risk["lone.net"] < 0.95
    pages = spark.createDataFrame([(1, "http://none.bad.com/x"), (2, "http://new.good.com/x"), (3, "http://none.bad.com/fr/")],
                                  "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, outcomes).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_outcomes_follow_the_main_text(spark):
    # Made-up pages and texts for the test.
    documents = spark.createDataFrame(
        [(1, "short\nthe good long line & more", "x"), (2, "a bad and rather long line", "x"), (3, None, "x"), (4, "", "x"),
         (5, "unlabelled text of some length", "x")], "doc_id long, text string, host string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, None), (3, 0, 0), (4, None, 1), (6, 0, 0)], "doc_id long, quality int, toxic int")
    html = ["<p>short<script>var x = 'a long piece of code, longer than any text on the page';</script><p>the good long line &amp; more</p>",
            "<b>a bad and rather long line</b>", "", None, "<p>unlabelled text of some length</p>"]
    pages = spark.createDataFrame([(i, f"http://h{i % 2}.com/", h, 1) for i, h in enumerate(html + html[1:2] * 4)],
                                  "page_id long, url string, html string, bad int")
    found = {r.host: (r.n, r.bad) for r in urls.host_outcomes(pages, documents, labels).collect()}
    assert found == {"h0.com": (3, 2), "h1.com": (3, 3)}
