"""All hosts and page outcomes in these tests are synthetic."""

import random
import re

import pytest

from strataweave.llm.queries import url_verdicts
from strataweave.llm.urls import UrlRule, compute_host_reputations, classify_urls
from strataweave.session import create_local_df
from tests.llm.corpus import lower_ascii, stored, with_conflicting_columns
from tests.support import assert_same_rows

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def apply_url_rules(url):
    parts = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host, path = lower_ascii(parts[1]), parts[2]

    def matches_rule(rule):
        domain, path_prefix = rule.split("/", 1)
        return (host == domain or host.endswith("." + domain)) and path.startswith(
            "/" + path_prefix
        )

    rule = max(filter(matches_rule, RULES), key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def create_page_outcomes_df(spark, host_counts):
    """Create one row per page from a mapping of host to (page count, bad page count)."""
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_pages, n_bad) in host_counts.items()
        for i in range(n_pages)
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, "url string, bad boolean")
    )


def test_report_applies_rules_without_blocking_benign_hosts(spark, corpus_dir):
    pages = stored(corpus_dir, "pages", "page_id", "url")
    expected = [(page_id, *apply_url_rules(url)) for page_id, url in pages]
    assert_same_rows(
        [row[:5] for row in url_verdicts(spark, corpus_dir).collect()], expected
    )


def test_reputation_requires_enough_samples_is_inherited_and_is_overridden_by_rules(
    spark, as_if_large
):
    host_counts = {f"h{i}.fine{i % 9}.test": (30, i % 4) for i in range(45)}
    host_counts |= {
        f"h{i}.{name}.co.uk": (30, 29) for i in range(8) for name in ("spam", "junk")
    }
    host_counts |= {
        "once.fine0.test": (1, 1),
        "rogue.fine1.test": (90, 88),
        "kind.junk.co.uk": (40, 2),
    }
    expected = {
        "new.spam.co.uk/a": "block",
        "user@new.spam.co.uk.:80/a": "block",
        "new.spam.co.uk/trusted/a": "allow",
        "kind.junk.co.uk/a": "allow",
        "once.fine0.test/a": "allow",
        "rogue.fine1.test/a": "block",
        "unheard.example/a": "allow",
        "192.0.2.1/a": "allow",
    }
    pages_df = create_local_df(
        spark, [(1, f"http://{url}") for url in expected], "page_id int, url string"
    )
    rules = [UrlRule("allow", "spam.co.uk", "/trusted/")]
    classified = classify_urls(
        pages_df, create_page_outcomes_df(spark, host_counts), rules
    ).collect()
    assert_same_rows(
        [(row.host + row.path, row.verdict) for row in classified], expected.items()
    )


def test_shrinkage_estimates_have_lower_error_than_observed_rates(spark):
    rng, true_rates = random.Random(0), {}
    for domain in range(40):
        mean = rng.betavariate(2, 4)
        for host in range(10):
            true_rates[f"h{host}.d{domain}.test"] = rng.betavariate(
                30 * mean, 30 * (1 - mean)
            )
    host_counts = {
        host: (8, sum(rng.random() < rate for _ in range(8)))
        for host, rate in true_rates.items()
    }
    reputations = compute_host_reputations(
        create_page_outcomes_df(spark, host_counts)
    ).collect()
    shrinkage_error = sum(
        (row.bad_rate - true_rates[row.host]) ** 2 for row in reputations
    )
    observed_error = sum(
        (row.host_bad / row.host_pages - true_rates[row.host]) ** 2
        for row in reputations
    )
    assert shrinkage_error < 0.4 * observed_error
    assert sum(
        row.bad_rate_bound > true_rates[row.host] for row in reputations
    ) < 0.05 * len(reputations)


def test_unknown_verdict_raises_value_error():
    with pytest.raises(ValueError, match="ignore"):
        UrlRule("ignore", "test")
