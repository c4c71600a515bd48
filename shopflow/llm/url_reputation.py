"""Judging urls by explicit rules and, where no rule fits, by the reputation of their host.

Pages with a known outcome (readable or not) are counted per host.  A host with
few pages says little by itself, so its rate is shrunk towards its registered
domain's, which is shrunk towards its suffix's, which is shrunk towards the
rate of all pages: beta-binomial priors whose strength is estimated from how much
the groups of each level really differ.  A host is blocked only if even the upper
bound of its posterior rate is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.tables import read_table, store

# Public suffixes of two labels that hosts are commonly registered under.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for urls on ``host`` or a subdomain of it whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


DEFAULT_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without ``://``."""
    after = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct of the longest fitting rule's text and verdict, or null.  The rules are a short list that people keep."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in reversed(longest_first):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        choice = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(choice)
    return choice


def registered_domain(host: Column) -> Column:
    two = "|".join(s.replace(".", r"\.") for s in TWO_LABEL_SUFFIXES)
    name = F.regexp_extract(host, rf"([^.]+\.(?:{two}|[^.]+))$", 1)
    return F.when(name == "", host).otherwise(name)


def readable_page(html: Column) -> Column:
    """A page's outcome, judged by its content: at least 100 letters, and at most one run of symbols for every 25.

    Letters and digits of all scripts count, and a sign that stands for a syllable or
    a word counts as three.  Null without html.
    """
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    letters = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", "")
    signs = F.regexp_replace(letters, r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]+", "")
    size = F.length(letters) + 2 * F.length(signs)
    noisy = F.regexp_count(text, F.lit(r"[[^\s\p{Z}\p{L}\p{M}\p{N}\p{P}]#%&*/@\[\\\]{}]{2,}"))
    return (size >= 100) & (noisy * 25 <= size)


def _strength(groups: DataFrame) -> float:
    """How many pages a prior is worth, by the method of moments from rows of (good, pages).

    Groups that differ no more than chance would make them give a strong prior,
    groups that truly differ a weak one; kept between 2 and 1000.
    """
    rate = F.sum("good") / F.sum("pages")
    s = groups.agg(rate.alias("m"), F.sum("pages").alias("n"), F.count("*").alias("k"), F.sum(F.col("good") * F.col("good") / F.col("pages")).alias("q")).first()
    if not s["n"] or s["k"] < 2 or not 0 < s["m"] < 1:
        return 1000.0
    noise = s["m"] * (1 - s["m"])
    between = (s["q"] - s["n"] * s["m"] ** 2 - (s["k"] - 1) * noise) / s["n"]
    return min(1000.0, max(2.0, noise / between - 1)) if between > 0 else 1000.0


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """``host``, ``pages``, ``good``, ``rate`` and ``upper`` from rows of (host, good).

    ``rate`` is the posterior mean of the share of good pages and ``upper`` its
    upper bound at two standard deviations.  Rows without an outcome are left out
    of the counts; a host without any takes its domain's rate.  Pages are summed
    before they are shuffled, so a host may hold any share of them.
    """
    good = F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0))
    hosts = store(outcomes.groupBy("host").agg(good.alias("good"), F.count("good").alias("pages")), "host-outcomes")
    hosts = hosts.withColumn("domain", registered_domain(F.col("host")))
    # A domain has one suffix, whether a host is the domain itself or below it: hosts would be repeated otherwise.
    hosts = hosts.withColumn("suffix", F.regexp_extract("domain", r"^[^.]+\.(.*)$", 1))
    totals = [F.sum("good").alias("good"), F.sum("pages").alias("pages")]
    domains, suffixes = hosts.groupBy("suffix", "domain").agg(*totals), hosts.groupBy("suffix").agg(*totals)
    whole = hosts.agg(*totals).first()
    overall = ((whole["good"] or 0) + 1) / ((whole["pages"] or 0) + 2)

    k = _strength(suffixes.filter("pages > 0"))
    suffixes = suffixes.select("suffix", ((F.col("good") + k * overall) / (F.col("pages") + k)).alias("suffix_rate"))
    k = _strength(domains.filter("pages > 0"))
    domains = domains.join(suffixes, "suffix").select("domain", ((F.col("good") + k * F.col("suffix_rate")) / (F.col("pages") + k)).alias("domain_rate"))
    k = _strength(hosts.filter("pages > 0"))
    rate = (F.col("good") + k * F.col("domain_rate")) / (F.col("pages") + k)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + k + 1))
    return hosts.join(domains, "domain").withColumn("rate", rate).select("host", "pages", "good", "rate", (F.col("rate") + 2 * deviation).alias("upper"))


def judge_urls(pages: DataFrame, reputations: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, least_rate: float = 0.5) -> DataFrame:
    """``pages`` rows (page_id, url) with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``rate``.

    The longest fitting rule decides.  Otherwise a url is blocked if ``upper`` of
    its host is below ``least_rate``, and allowed if not, or if the host is unknown.  A null url,
    or one without ``://``, has an empty host and path.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("choice", fitting_rule(F.col("host"), F.col("path"), rules))
    known = ruled.join(reputations.select("host", "rate", "upper"), "host", "left")
    by_host = F.when(F.col("upper") < least_rate, "block").otherwise("allow")
    return known.select("page_id", "host", "path", F.col("choice.rule").alias("rule"), F.coalesce("choice.verdict", by_host).alias("verdict"), "rate")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the url of every page, from the rules and from what all pages of its host were like."""
    pages = read_table(spark, folder, "pages")
    outcomes = pages.select(url_host(F.col("url")).alias("host"), readable_page(F.col("html")).alias("good"))
    return judge_urls(pages.select("page_id", "url"), host_reputations(outcomes))
