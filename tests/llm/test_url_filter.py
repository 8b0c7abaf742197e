import math
import random

import pytest

from airledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_reputation,
    classify_urls,
)
from tests.llm.support import collect_by_id

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]


def make_pages_df(spark, urls):
    rows = [(page_id, url, "clash", "clash") for page_id, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id long, url string, host string, verdict string"
    )


def make_url_labels_df(spark, counts):
    rows = [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n) in counts.items()
        for page in range(n)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://mixed.org/", None)], "url string, bad boolean"
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.com/de/http://x.net/": (
            "example.com",
            "/de/http://x.net/",
            "example.com/de/",
            BLOCK,
        ),
        "://É.internet/\n": ("É.internet", "/\n", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        f"http://{'a.' * 50_000}net/{'b' * 10**6}": (
            "a." * 50_000 + "net",
            "/" + "b" * 10**6,
            "net/",
            BLOCK,
        ),
        None: ("", "", None, ALLOW),
    }
    pages_df = make_pages_df(spark, [*expected, *expected])
    rows_by_id = collect_by_id(
        classify_urls(
            pages_df, host_reputation(pages_df, make_url_labels_df(spark, {})), RULES
        ),
        "page_id",
    )
    actual = [
        tuple(rows_by_id[n][name] for name in ("host", "path", "rule", "verdict"))
        for n in range(len(rows_by_id))
    ]
    assert actual == [*expected.values()] * 2


def test_hosts_inherit_domain_reputation_and_blocking_requires_evidence(
    spark, everything_is_hot
):
    counts = {f"h{n}.spam.co.uk": (19, 20) for n in range(3)} | {
        f"h{n}.fine.co.uk": (1, 20) for n in range(6)
    }
    counts |= {
        "unlucky.fine.co.uk": (1, 1),
        "rogue.fine.co.uk": (60, 60),
        "mixed.org": (11, 20),
    }
    expected_verdicts = {
        "h0.spam.co.uk": BLOCK,
        "user@h0.spam.co.uk.:8080": BLOCK,
        "rogue.fine.co.uk": BLOCK,
        "unlucky.fine.co.uk": ALLOW,
        "new.fine.co.uk": ALLOW,
        "mixed.org": ALLOW,
        "10.0.0.1": ALLOW,
    }
    pages_df = make_pages_df(
        spark, [f"http://{host}/" for host in [*expected_verdicts, "new.spam.co.uk"]]
    )
    reputation_df = host_reputation(pages_df, make_url_labels_df(spark, counts))
    rows_by_host = collect_by_id(classify_urls(pages_df, reputation_df), "host")
    assert {
        host: rows_by_host[host]["verdict"] for host in expected_verdicts
    } == expected_verdicts
    assert (
        rows_by_host["new.spam.co.uk"]["bad_rate"]
        > 0.8
        > 0.5
        > rows_by_host["new.fine.co.uk"]["bad_rate"]
    )
    assert rows_by_host["user@h0.spam.co.uk.:8080"]["bad_rate"] == pytest.approx(
        rows_by_host["h0.spam.co.uk"]["bad_rate"]
    )
    assert (
        collect_by_id(reputation_df, "host")["new.spam.co.uk"]["domain"] == "spam.co.uk"
    )


def reference_posteriors(
    counts: dict[str, tuple[int, int]],
) -> dict[str, tuple[float, float]]:
    """Return the Beta posterior (alpha, beta) for each host and its parent domains. Hosts must have three DNS labels.

    The prior strength at each level is estimated from the pairwise covariance of pages within a group.
    """
    global_rate = (sum(n_bad for n_bad, _ in counts.values()) + 0.5) / (
        sum(n for _, n in counts.values()) + 1
    )
    posteriors = {}
    for depth in (1, 2, 3):
        groups = {}
        priors = {}
        covariance_sum = 0
        variance_sum = 0
        for host, (n_bad, n) in counts.items():
            groups.setdefault(".".join(host.split(".")[-depth:]), []).extend(
                [1] * n_bad + [0] * (n - n_bad)
            )
        for domain, labels in groups.items():
            alpha, beta = posteriors.get(domain.partition(".")[2], (None, None))
            prior = priors[domain] = (
                global_rate
                if depth == 1
                else (alpha - sum(labels)) / (alpha + beta - len(labels))
            )
            if pair_products := [
                (x - prior) * (y - prior)
                for i, x in enumerate(labels)
                for y in labels[:i]
            ]:
                covariance_sum += (
                    (min(len(labels), 50) - 1) * sum(pair_products) / len(pair_products)
                )
                variance_sum += (min(len(labels), 50) - 1) * prior * (1 - prior)
        prior_strength = (
            min(max(variance_sum / covariance_sum - 1, 1), 1000)
            if covariance_sum > 0
            else 1000
        )
        for domain, labels in groups.items():
            posteriors[domain] = labels.count(1) + prior_strength * priors[
                domain
            ], labels.count(0) + prior_strength * (1 - priors[domain])
    return posteriors


def test_posteriors_and_verdicts_match_reference(spark):
    rng, counts = random.Random(0), {}
    for domain in range(12):
        rate, suffix = rng.betavariate(0.5, 0.5), rng.choice(["com", "org", "info"])
        for host, n in enumerate(rng.choices([0, 1, 3, 20, 70], k=4)):
            counts[f"h{host}.d{domain}.{suffix}"] = (
                sum(rng.random() < rate ** (1 + host / 2) for _ in range(n)),
                n,
            )
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in counts])
    expected = reference_posteriors(counts)
    rows_by_host = collect_by_id(
        classify_urls(
            pages_df, host_reputation(pages_df, make_url_labels_df(spark, counts))
        ),
        "host",
    )
    for host, row in rows_by_host.items():
        alpha, beta = expected[host]
        mean = alpha / (alpha + beta)
        lower_bound = max(
            mean - 1.6448536 * math.sqrt(mean * (1 - mean) / (alpha + beta + 1)), 0
        )
        assert (row["bad_rate"], row["bad_rate_low"]) == pytest.approx(
            (mean, lower_bound), abs=1e-6
        )
        assert row["verdict"] == (BLOCK if lower_bound > 0.5 else ALLOW)
    assert {row["verdict"] for row in rows_by_host.values()} == {ALLOW, BLOCK}


def test_empty_input(spark):
    empty_df = make_pages_df(spark, [])
    assert classify_urls(
        empty_df,
        host_reputation(empty_df, make_url_labels_df(spark, {}).limit(0)),
        RULES,
    ).isEmpty()
