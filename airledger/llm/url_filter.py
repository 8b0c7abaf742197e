"""Judging URLs by rules and by the reputation of their hosts, in built-in functions only.

A host's rate of bad pages is shrunk towards that of its registered domain, and the domain's towards its suffix's,
through beta-binomial priors whose strength is estimated from the data. A host is blocked only if even a cautious
bound on its rate is too high, so one bad page does not condemn a site, and a new host inherits from its domain.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import ascii_lower
from airledger.operators.skew import lookup_join
from airledger.scratch import materialize

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])$"
# Common public suffixes of more than one label. Any last label is a suffix too; pass a full list for real crawls.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)
HOST_LEVELS = ("suffix", "domain", "site")
# The strength of a prior, in pages: its range, and its value where no group has two labelled pages to tell it.
WEAKEST, STRONGEST, USUAL = 1.0, 1000.0, 10.0
# In estimating a strength, no group weighs more than one of this many pages, however large it is.
FULL_WEIGHT_PAGES = 50


class UrlRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lowered. Empty for null or without `://`."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`. Empty for null or without `://`."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """For each `host` among the `url`s of `pages`: the posterior mean `bad_rate` and its lower bound `bad_rate_low`.

    `outcomes` holds labelled pages as `url` and boolean `bad`. Each row counts, unless `bad` is null or there is no
    host. Ports, user names and a final dot do not make another site. Without outcomes, every rate is one half with a
    low bound. Pages are counted per host before anything is shuffled.
    """
    host = url_host(F.col("url")).alias("host")
    bad = F.col("bad").cast("boolean").cast("int")
    labelled = outcomes.select(host, bad.alias("bad")).where("host != ''")
    seen = pages.select(host, F.lit(None).cast("int").alias("bad")).union(labelled)
    counted = seen.groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if(F.col("bad") == 1).alias("bad")
    )
    hosts = materialize(counted.withColumns(_host_hierarchy(F.col("host"), suffixes)))

    n_pages, n_bad = (
        total or 0 for total in hosts.agg(F.sum("n"), F.sum("bad")).first()
    )
    overall = (n_bad + 0.5) / (n_pages + 1)
    parents = None
    keys = []
    for level in HOST_LEVELS:
        groups = hosts.groupBy(*keys, level).agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad")
        )
        if parents is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            # A group's prior is what its parent's other pages say, so that its own are not counted twice.
            others = (F.col("alpha") - F.col("bad")) / (F.col("weight") - F.col("n"))
            groups = (
                lookup_join(groups, parents, keys)
                .withColumn("prior", others)
                .drop("alpha", "weight")
            )
        groups, keys = materialize(groups), [*keys, level]
        strength = _prior_strength(groups)
        alpha = F.col("bad") + strength * F.col("prior")
        weight = F.col("n") + strength
        parents = groups.select(*keys, alpha.alias("alpha"), weight.alias("weight"))

    rate = F.col("alpha") / F.col("weight")
    low = rate - NormalDist().inv_cdf(confidence) * F.sqrt(
        rate * (1 - rate) / (F.col("weight") + 1)
    )
    rated = lookup_join(hosts, parents, keys)
    return rated.select(
        "host",
        "domain",
        rate.alias("bad_rate"),
        F.greatest(low, F.lit(0.0)).alias("bad_rate_low"),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Per row of `pages` (`page_id`, `url`): `host`, `path`, the `rule` that fits, the `verdict`, and the host's rates.

    Of the rules that fit, the longest wins, and of equally long ones the first. Without one, a page is blocked if its
    host's `bad_rate_low` exceeds `max_bad_rate`. A null or malformed URL has an empty host and path, and a host that
    `reputation` lacks is allowed. Rules are compiled into the plan, so they should number hundreds, not millions.
    """
    host, path = F.col("host"), F.col("path")
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    winner = F.coalesce(
        *fitting, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    parsed = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    rated = lookup_join(
        parsed, reputation.select("host", "bad_rate", "bad_rate_low"), ["host"], "left"
    )
    by_reputation = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(F.col("winner.verdict"), by_reputation).alias("verdict")
    judged = rated.withColumn("winner", winner)
    return judged.select(
        "page_id",
        host,
        path,
        F.col("winner.name").alias("rule"),
        verdict,
        "bad_rate",
        "bad_rate_low",
    )


def _host_hierarchy(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """A host's `site`, registered `domain` and public `suffix`. Addresses are their own domains under one suffix."""
    site = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    listed = [
        F.when(F.substring_index(site, ".", -depth).isin(*suffixes), depth)
        for depth in depths
    ]
    depth = F.coalesce(*listed, F.lit(1))
    is_address = site.rlike(IP_ADDRESS_PATTERN)

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return {
        "site": site,
        "domain": F.when(is_address, site).otherwise(last_labels(depth + 1)),
        "suffix": F.when(is_address, "[address]").otherwise(last_labels(depth)),
    }


def _prior_strength(groups: DataFrame) -> float:
    """The beta prior's alpha plus beta, by the method of moments: the more alike a group's pages are, the weaker."""
    n, bad, prior = (F.col(name).cast("double") for name in ("n", "bad", "prior"))
    covariance = ((bad - n * prior) ** 2 - bad * (1 - 2 * prior) - n * prior**2) / (
        n * (n - 1)
    )
    weight = F.least(n, F.lit(FULL_WEIGHT_PAGES)) - 1
    between, total = (
        groups.where("n > 1")
        .agg(F.sum(weight * covariance), F.sum(weight * prior * (1 - prior)))
        .first()
    )
    if not total:
        return USUAL
    return (
        min(max(total / between - 1, WEAKEST), STRONGEST) if between > 0 else STRONGEST
    )
