"""URL filtering by fixed rules and by the empirical-Bayes reputation of hosts. Built-ins only.

A host's share of bad pages has a beta prior around that of its registered domain, the domain's has
one around that of its public suffix, and the suffix's one around that of all pages. The weight of
each prior is estimated from how much the groups of that level really differ. A host is blocked only
if even the lower bound of its posterior is too high: one bad page blocks nothing, while a new host
under a thoroughly bad domain is blocked unseen.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.llm.columns import null_to_empty
from strataweave.llm.execution import salted_lookup, staged_work
from strataweave.sinks.scratch import materialize

# Common public suffixes of two labels. Any last label is a suffix too.
COMPOUND_SUFFIXES = tuple("""
    ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk
    com.mx com.sg com.tr com.tw com.ua edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk
    """.split())

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Each level with the one above it, from the top down.
_PARENT_LEVELS = {"suffix": "all", "domain": "suffix", "host": "domain"}
# The weight of a prior in pages: the least, the most, and where no group has siblings to go by.
_LEAST_WEIGHT = 2.0
_MOST_WEIGHT = 1000.0
_UNKNOWN_WEIGHT = 10.0


@dataclass(frozen=True)
class UrlRule:
    """A verdict, 'allow' or 'block', for a host and its subdomains under the start of a path."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule cannot {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host whose posterior mean less `deviations` standard ones exceeds `most_bad`."""

    most_bad: float = 0.5
    deviations: float = 2.0
    suffixes: Sequence[str] = COMPOUND_SUFFIXES


def url_host(url: str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1), _UPPER, _UPPER.lower()
    )


def url_path(url: str) -> Column:
    """What follows the host up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add `domain` and `suffix`, without user, port or final dot. An address is its own domain."""
    name = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index(name, ".", -count).isin(*suffixes)
        labels = F.when(is_listed, count).otherwise(labels)

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", name, F.lit("."), -count)

    is_address = name.rlike(r"^[\d.]+$|^\[")
    domain = F.when(is_address, name).otherwise(last_labels(labels + 1))
    suffix = F.when(is_address, "").otherwise(last_labels(labels))
    return hosts.withColumns({"domain": domain, "suffix": suffix})


def _count_columns(level: str) -> tuple[Column, Column]:
    return F.col(f"{level}_pages"), F.col(f"{level}_bad")


def _sum_host_counts(level: str) -> list[Column]:
    return [F.sum(f"host_{what}").alias(f"{level}_{what}") for what in ("pages", "bad")]


def _estimate_prior_weight(level: str) -> Column:
    """The beta-binomial's concentration by the method of moments, as an aggregate over hosts.

    It sets the spread of the groups around their parents against the spread due to chance alone.
    Each host stands for its own share of its group.
    """
    (pages, bad), (parent_pages, parent_bad) = _count_columns(level), _count_columns(
        _PARENT_LEVELS[level]
    )
    share = F.col("host_pages") / pages
    rate = parent_bad / parent_pages
    chance = rate * (1 - rate) * (1 - pages / parent_pages)
    excess = F.sum(share * (pages * (bad / pages - rate) ** 2 - chance))
    correlation = F.try_divide(excess, F.sum(share * (pages - 1) * chance))
    weight = 1 / F.greatest(correlation, F.lit(1 / (_MOST_WEIGHT + 1))) - 1
    return F.when(correlation.isNull(), _UNKNOWN_WEIGHT).otherwise(
        F.greatest(weight, F.lit(_LEAST_WEIGHT))
    )


def _compute_posterior(weights: dict[str, float]) -> tuple[Column, Column]:
    """The mean and the standard deviation of a host's share of bad pages.

    Each level is updated only with the pages outside the level below, so no page counts twice. A
    prior weighs less when its own mean is uncertain, as the variances of the two betas add up.
    """
    mean, weight = F.lit(0.5), F.lit(2.0)
    for level, parent in _PARENT_LEVELS.items():
        (pages, bad), (parent_pages, parent_bad) = _count_columns(
            level
        ), _count_columns(parent)
        known = weight + parent_pages - pages
        mean = (mean * weight + parent_bad - bad) / known
        weight = weights[level] / (1 + (weights[level] + 1) / known)
    pages, bad = _count_columns("host")
    mean = (mean * weight + bad) / (weight + pages)
    return mean, F.sqrt(mean * (1 - mean) / (weight + pages + 1))


def compute_host_reputations(
    outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Rate every host among `outcomes`, which are pages with a `url` and a boolean `bad`.

    Gives `host`, `domain`, `suffix`, the counts `host_pages` and `host_bad`, the posterior
    `bad_rate`, and its lower bound `bad_rate_bound`. A page whose `bad` is null only names its
    host; every other row counts, also a repeated one. With no outcome at all, the bound is 0.
    """
    counted = outcomes.groupBy(url_host("url").alias("host")).agg(
        F.count("bad").alias("host_pages"), F.count_if("bad").alias("host_bad")
    )
    with staged_work(outcomes.sparkSession) as scratch:
        hosts = scratch.materialize(_with_domain_and_suffix(counted, policy.suffixes))
        overall = hosts.agg(*_sum_host_counts("all")).fillna(0).first().asDict()
        for level in ("domain", "suffix"):
            groups = hosts.groupBy(level).agg(*_sum_host_counts(level))
            hosts = scratch.materialize(
                salted_lookup(hosts, groups, level, F.col("host"))
            )
        hosts = hosts.withColumns(
            {name: F.lit(count) for name, count in overall.items()}
        )

        estimates = (
            _estimate_prior_weight(level).alias(level) for level in _PARENT_LEVELS
        )
        mean, deviation = _compute_posterior(
            hosts.filter("host_pages > 0").agg(*estimates).first().asDict()
        )
        bound = F.greatest(mean - policy.deviations * deviation, F.lit(0.0))
        rates = (mean.alias("bad_rate"), bound.alias("bad_rate_bound"))
        return materialize(
            hosts.select("host", "domain", "suffix", *_count_columns("host"), *rates)
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The `name` and `verdict` of the longest rule that fits; among equals, a block wins."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    dotted_host = F.concat(F.lit("."), "host")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.verdict)):
        fits = dotted_host.endswith("." + rule.host) & F.col("path").startswith(
            rule.path
        )
        stated = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        found = F.when(fits, stated).otherwise(found)
    return found


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Per row of `pages` (`page_id`, `url`): its `host`, `path`, fitting `rule` and `verdict`.

    Without a fitting rule, the host's reputation from `outcomes` decides; its `bad_rate` and
    `bad_rate_bound` are given too. Null and malformed URLs share the empty host. Every row is
    judged, whatever its id and however often it is repeated.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    rated = compute_host_reputations(
        outcomes.select("url", "bad").unionByName(unlabelled), policy
    )
    rates = ("bad_rate", "bad_rate_bound")
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    page = F.struct("page_id", "path")
    joined = salted_lookup(parsed, rated.select("host", *rates), "host", page)
    by_reputation = F.when(
        F.col("bad_rate_bound") > policy.most_bad, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", by_reputation).alias("verdict")
    ruled = joined.withColumn("fit", _longest_matching_rule(rules))
    return ruled.select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"), verdict, *rates
    )
