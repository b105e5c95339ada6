"""Judge urls by written rules and, where none fits, by the reputation of their host.

A host's reputation comes from pages whose outcome is known, because their main text is that of
a labelled document.  Few hosts have many such pages, so a host's
share of bad pages is shrunk towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all
pages.  How strongly is read off the data: the less the groups of a level
differ, the more pages it takes to move one away from the level above.  A host is blocked
when its share of bad pages is almost surely over a limit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint

#: Hosts with a larger share of bad pages are unwanted.
BAD_SHARE = 0.5
#: A host is blocked if it is unwanted with at least this probability.
CERTAINTY = 0.95


class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) for a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url):
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url):
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def suffix_of(host):
    """The last label of a host without port, or the last two such as ``co.uk``; empty for a numeric address."""
    site = F.regexp_extract(host, r"([^@:]*)(:\d*)?$", 1)
    suffix = F.regexp_extract(site, r"(?<![^.])((?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)$", 1)
    return F.when(site.rlike(r"^[\d.]*$"), F.lit("")).otherwise(suffix)


def domain_of(host):
    """The registered domain: the suffix and the label before it; a numeric address is one by itself."""
    site, suffix = F.regexp_extract(host, r"([^@:]*)(:\d*)?$", 1), suffix_of(host)
    return (F.when(suffix == "", site).when(suffix.contains("."), F.substring_index(site, ".", -3))
            .otherwise(F.substring_index(site, ".", -2)))


def fitting_rule(host, path, rules=RULES):
    """The longest rule that fits, as a struct of rule (host and path) and verdict; null if none does."""
    fits = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(own, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _text_key(pieces):
    """Hash of the letters and digits of the longest piece of a text; null if it has none."""
    longest = F.aggregate(pieces, F.lit(""), lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(a))
    letters = F.regexp_replace(longest, r"(?:&\w+;|[^\p{L}\p{N}])+", "")
    return F.when(letters != "", F.xxhash64(letters))


def host_outcomes(pages, documents, labels):
    """(host, n, bad) for every host of ``pages``: its pages with a known outcome, and how many of them are bad.

    A page has the outcome of the labelled documents whose longest line is the page's longest passage.  A
    document is bad if its label says poor quality (0) or toxic (1); a text is, if half of its documents are.
    """
    bad = (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int")
    labelled = labels.where("quality is not null or toxic is not null").select("doc_id", bad.alias("bad"))
    texts = (documents.select("doc_id", _text_key(F.split("text", "\n")).alias("key")).where("key is not null")
             .join(labelled, "doc_id").groupBy("key").agg((F.avg("bad") >= 0.5).alias("bad")))
    # Every passage follows a tag; scripts and styles aren't text.
    parts = F.filter(F.split("html", "<"), lambda part: ~part.rlike("^(?i)(script|style)"))
    passages = F.transform(parts, lambda part: F.substring_index(part, ">", -1))
    # Counted before the join, so that a passage of very many pages is one row for each host.
    seen = pages.select(host_of("url").alias("host"), _text_key(passages).alias("key")).groupBy("host", "key").count()
    known = F.when(F.col("bad").isNotNull(), F.col("count")).otherwise(0)
    return seen.join(texts, "key", "left").groupBy("host").agg(
        F.sum(known).alias("n"), F.sum(F.when(F.col("bad"), F.col("count")).otherwise(0)).alias("bad"))


def _strength(groups, above):
    """How many pages the prior of a level is worth: the less its groups differ within those ``above``, the more."""
    mean = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    gap = F.col("n") * (F.col("bad") / F.col("n") - mean) ** 2 / (mean * (1 - mean))
    seen = groups.where("n > 0").agg(F.sum(gap).alias("gap"), F.count("*").alias("groups"), F.sum("n").alias("n"),
                                     F.countDistinct(above).alias("above")).first()
    free = seen.groups - seen.above
    if not free:  # nothing to compare
        return 1.0
    alike = (seen.gap - free) / max(seen.n - seen.groups, 1)
    return 1 / min(max(alike, 1e-4), 0.99) - 1


def posteriors(outcomes):
    """(host, n, bad, a, b): each host's share of bad pages has a beta distribution with parameters a and b.

    The prior of a group is what its siblings show about the group above, so no page counts twice.
    """
    hosts = outcomes.select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"),
                            F.lit("").alias("all"), "n", "bad")
    # Before any page is seen, the share may be anything: one good and one bad page.
    parents = hosts.groupBy("all").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.lit(0.5).alias("mean"),
                                       F.lit(2.0).alias("weight"))
    for level, above in (("suffix", "all"), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(level, above).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(parents, above)
        siblings = F.col("all_n") - F.col("n") + F.col("weight")
        mean = (F.col("all_bad") - F.col("bad") + F.col("weight") * F.col("mean")) / siblings
        groups = groups.select(level, "n", "bad", mean.alias("mean"), (1 / (1 / F.lit(_strength(groups, above)) + 1 / siblings)).alias("weight"))
        parents = groups.withColumnsRenamed({"n": "all_n", "bad": "all_bad"})
    return groups.select("host", "n", "bad", (F.col("bad") + F.col("weight") * F.col("mean")).alias("a"),
                         (F.col("n") - F.col("bad") + F.col("weight") * (1 - F.col("mean"))).alias("b"))


def share_above(a, b, limit):
    """Probability that a beta-distributed share exceeds ``limit``, for arrays of parameters, by a continued fraction."""
    a, b = np.asarray(a, float), np.asarray(b, float)
    swap = limit > (a + 1) / (a + b + 2)  # the fraction converges fast below the mean only
    p, q, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - limit, limit)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(p + q) - log_gamma(p) - log_gamma(q) + p * np.log(x) + q * np.log1p(-x)) / p
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / np.maximum(1 - (p + q) * x / (p + 1), tiny)
    value = d.copy()
    for m in range(1, 2000):
        for step in (m * (q - m) * x / ((p + 2 * m - 1) * (p + 2 * m)),
                     -(p + m) * (p + q + m) * x / ((p + 2 * m) * (p + 2 * m + 1))):
            d, c = 1 + step * d, 1 + step / c
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = np.where(np.abs(c) < tiny, tiny, c)
            value *= d * c
        if np.all(np.abs(d * c - 1) < 1e-12):
            break
    below = front * value
    return np.clip(np.where(swap, below, 1 - below), 0, 1)


def host_reputation(outcomes, bad_share=BAD_SHARE):
    """(host, risk): the probability that more than ``bad_share`` of a host's pages are bad."""
    @F.pandas_udf("double")
    def risk(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(share_above(a, b, bad_share))

    return posteriors(outcomes).select("host", risk("a", "b").alias("risk"))


def judge_urls(pages, outcomes, rules=RULES, certainty=CERTAINTY):
    """One row per page: page_id, host, path, rule, verdict and risk.

    ``outcomes`` has host, n and bad.  The longest fitting rule decides, else the host's risk; a host without a row in
    ``outcomes`` is allowed.  ``rules`` is a short written list.  Urls that are null or lack ``://`` have an
    empty host and path and share one reputation.  Repeated rows stay; an empty table gives no rows.
    """
    judged = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = judged.join(host_reputation(outcomes), "host", "left")
    fits = judged.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("risk") >= certainty, "block").otherwise("allow")
    return fits.select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                       F.coalesce("fits.verdict", learned).alias("verdict"), "risk")


def page_verdicts(spark, data_dir):
    """Verdict on the url of every page; outcomes come from the labelled documents that pages carry."""
    pages, documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("pages", "documents", "labels"))
    return judge_urls(pages, checkpoint(host_outcomes(pages, documents, labels), "hosts"))
