"""Allow or block pages by rules and by the reputation of their hosts.

Pages that a rule decides are the labelled outcomes from which the others are judged.
Few pages of a host may be labelled, so its rate of bad pages is estimated by empirical
Bayes: a host is assumed to be like its registered domain, a domain like its suffix, and
a suffix like all pages, each to the degree that the labels show such likeness.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.llm.storage import stored


class UrlRule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

#: Suffixes of two parts under which anyone can register a domain.
LONG_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
    "co.kr", "or.kr", "com.br", "com.cn", "com.tw", "com.mx", "com.ar", "com.tr", "co.in", "co.za", "co.il",
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path, query or fragment; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_reputation(outcomes: DataFrame, *, long_suffixes: tuple[str, ...] = ()) -> DataFrame:
    """``(host, rate, spread)``: the expected rate of bad pages and its standard deviation.

    ``outcomes(host, bad)`` has a row per page; ``bad`` is null where a page has no label.
    A suffix is the last part of a host, or one of ``long_suffixes`` such as ``co.uk``;
    the registered domain is one part longer.  Without any label all rates are one half.
    """
    parts = F.split("host", r"\.")
    size = F.lit(1)
    for suffix in long_suffixes:
        size = F.when(F.col("host").endswith(f".{suffix}"), suffix.count(".") + 1).otherwise(size)
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad").cast("int"), F.lit(0))).alias("k"))
    hosts = stored(hosts.select(
        "host", "n", "k", F.substring_index("host", ".", -1).alias("tld"), F.slice(parts, -F.least(F.size(parts), size + 1), 99).alias("parts"), size.alias("size")
    ).select(
        "host", "n", "k", F.array_join("parts", ".").alias("domain"), F.array_join(F.slice("parts", -F.least(F.size("parts"), F.col("size")), 99), ".").alias("suffix")
    ), "hosts")
    domains = stored(hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")), "domains")
    suffixes = stored(domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")), "suffixes")
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    mean = ((total["k"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    known = F.lit((total["n"] or 0) + 1.0)
    above = F.col("rate").alias("prior"), F.col("weight").alias("known")
    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(mean)).withColumn("known", known)).select("suffix", *above)
    domains = _shrunk(domains.join(stored(suffixes, "suffix-rates"), "suffix")).select("domain", *above)
    return _shrunk(hosts.join(stored(domains, "domain-rates"), "domain")).select("host", "rate", "spread")


def judge_pages(
    pages: DataFrame, reputation: DataFrame, *, rules: tuple[UrlRule, ...] = RULES, limit: float = 0.8, deviations: float = 1.645
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    A rule decides where one fits.  Elsewhere a page is blocked if its host's rate of bad
    pages is above ``limit`` even ``deviations`` standard deviations below its estimate,
    so a host is never blocked for want of labels.
    """
    rows = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    bad = reputation.select("host", (F.col("rate") - deviations * F.col("spread") > limit).alias("bad"))
    own = F.when(F.coalesce("bad", F.lit(False)), "block").otherwise("allow")
    return rows.join(stored(bad, "verdicts"), "host", "left").withColumn("found", rule_of(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict")
    )


def page_verdicts(pages: DataFrame, *, rules: tuple[UrlRule, ...] = RULES, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> DataFrame:
    """Judge all rows of ``pages(page_id, url)``, those without a rule by what the rules say of their host's other pages.

    A host with many blocked pages, or one that is new but of a domain with such hosts,
    loses its other pages too.  Null urls have an empty host, which no rule fits, and are
    allowed; repeated rows count and return each time; an empty table gives no rows.
    """
    parts = pages.select(host_of("url").alias("host"), path_of("url").alias("path"))
    outcomes = parts.select("host", (rule_of(F.col("host"), F.col("path"), rules)["verdict"] == "block").alias("bad"))
    return judge_pages(pages, host_reputation(outcomes, long_suffixes=long_suffixes), rules=rules)


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add the mean, deviation and weight of the beta posterior, given each group's ``n``, ``k`` and ``prior`` mean.

    The prior counts as many labels as fit the scatter of the groups' rates around it
    (method of moments for the beta-binomial), but no more than the ``known`` ones it rests on.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    scatter = F.sum(F.when(F.col("n") > 0, F.col("n") * (F.col("k") / F.col("n") - F.col("prior")) ** 2 - chance))
    moments = groups.agg(scatter.alias("excess"), F.sum(F.when(F.col("n") > 0, chance * (F.col("n") - 1))).alias("room")).first()
    likeness = (moments["excess"] or 0) / moments["room"] if moments["room"] else 0
    labels = 1 / min(max(likeness, 1e-4), 0.5) - 1
    labels = F.least(F.lit(float(labels)), "known")
    weight = F.col("n") + labels
    rate = (F.col("k") + labels * F.col("prior")) / weight
    return groups.withColumn("rate", rate).withColumn("weight", weight).withColumn("spread", F.sqrt(F.col("rate") * (1 - F.col("rate")) / (weight + 1)))
