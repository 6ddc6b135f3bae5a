"""Allow or block URLs using manual rules and host reputation.

Few pages per host are labelled, so a host's observed bad-page rate is noisy. Rates are therefore
estimated hierarchically: host, registered domain, public suffix, whole crawl. Each node's rate has
a beta prior centred on its parent's leave-one-out rate, and the prior strength at each level is
estimated from the variance between siblings. Only built-in functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from revloom.functions.expressions import or_empty, null_to_zero
from revloom.llm.documents import wrap_rows, unwrap_rows
from revloom.llm.lookups import LookupTable
from revloom.sources.scratch import snapshot

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Any other host's suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("site", "domain", "suffix", "crawl")

# Prior strength as a pseudo-count of labelled pages. The default applies if there are no siblings.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to pages.

    Pages must have ``url`` and ``is_bad`` (null if unlabelled). The longest matching rule takes
    precedence, and block rules win ties. If no rule matches, a page is blocked when its host's
    bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``. A confidence below 0.5
    uses an upper bound instead, which blocks hosts that are not known to be good.

    A URL that is null or lacks ``://`` gets ``''`` as its host and path. If no page is labelled,
    only rules can block. Duplicate rows are preserved and counted. Existing columns with the same
    names are overwritten.
    """
    reputations = compute_host_reputations(pages, confidence, suffixes)
    parsed = wrap_rows(pages, host=url_host("url"), path=url_path("url"))
    scored = LookupTable(reputations, ["site"], uses="n_pages").attach(
        parsed.withColumn("site", _normalize_host(col("host"))), spread_by="path"
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return unwrap_rows(
        scored.withColumn("fitting", _longest_matching_rule(rules)),
        host=col("host"),
        path=col("path"),
        rule=col("fitting.rule"),
        verdict=coalesce("fitting.verdict", reputation_verdict),
        bad_rate=col("bad_rate"),
        bad_rate_bound=col("bad_rate_bound"),
    )


def url_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(or_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(or_empty(url), "://[^/?#]*([^?#]*)", 1)


def compute_host_reputations(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``n_pages``, the posterior ``bad_rate`` and its lower ``bad_rate_bound`` per ``site``.

    A site is a host without user info, port or trailing dot. The bound uses a normal approximation
    with the posterior's mean and variance. The rate and bound are null if the input has no labels.
    """
    sites = pages.groupBy(_normalize_host(url_host("url")).alias("site")).agg(
        count("*").alias("n_uses"),
        count("is_bad").cast("double").alias("n"),
        count_if("is_bad").cast("double").alias("bad"),
    )
    nodes = snapshot(_with_ancestors(sites, suffixes), "sites").rows

    # Bottom-up pass: aggregate each level's counts into its parent level.
    levels = []
    for depth in range(1, len(_LEVELS)):
        strength = _estimate_prior_strength(nodes, _LEVELS[depth])
        # Pages within a node are correlated, so down-weight their contribution to the parent.
        weight = (strength + 1) / (strength + col("n"))
        nodes = nodes.withColumns(
            {"sent_n": weight * col("n"), "sent_bad": weight * col("bad")}
        )
        levels.append((nodes, strength))
        parents = nodes.groupBy(*_LEVELS[depth:]).agg(
            count("*").alias("n_uses"),
            F.sum("sent_n").alias("n"),
            F.sum("sent_bad").alias("bad"),
        )
        nodes = snapshot(parents, _LEVELS[depth]).rows

    # Top-down pass: compute posteriors, starting from the Jeffreys prior at the crawl level.
    posteriors = _with_posterior(
        nodes.filter("n > 0"), prior_rate=lit(0.5), strength=1.0
    )
    for (nodes, strength), (level, parent) in reversed(
        list(zip(levels, pairwise(_LEVELS)))
    ):
        lookup = LookupTable(
            posteriors.select(parent, "n_uses", "alpha", "total"), [parent], "n_uses"
        )
        # Exclude the node's own contribution from its prior to avoid double counting.
        prior_rate = (col("alpha") - col("sent_bad")) / (col("total") - col("sent_n"))
        posteriors = _with_posterior(
            lookup.attach(nodes, spread_by=level), prior_rate, strength
        )

    rate = col("alpha") / col("total")
    margin = NormalDist().inv_cdf(confidence) * sqrt(
        rate * (1 - rate) / (col("total") + 1)
    )
    bound = when(margin > rate, 0.0).otherwise(rate - margin)
    return posteriors.select(
        "site",
        col("n_uses").alias("n_pages"),
        rate.alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def _with_posterior(nodes: DataFrame, prior_rate: Column, strength: float) -> DataFrame:
    """Add the parameters of each node's posterior, Beta(``alpha``, ``total`` - ``alpha``)."""
    alpha = strength * prior_rate + col("bad")
    total = strength + col("n")
    return nodes.withColumns({"alpha": alpha, "total": total})


def _estimate_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Return the beta-binomial moment estimate (Kleinman, 1973), pooled over sibling groups."""
    n, n_bad = col("n"), col("bad")
    rate = F.sum(n_bad) / F.sum(n)
    variance = rate * (1 - rate)
    dof = count("*") - 1
    sum_of_squares = F.sum(n_bad * n_bad / n) - rate * F.sum(n_bad)
    group_stats = (
        nodes.filter(n > 0)
        .groupBy(parent_col)
        .agg(
            (sum_of_squares - variance * dof).alias("excess"),
            (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("most"),
        )
    )
    excess, max_excess = group_stats.agg(
        null_to_zero(F.sum("excess")), null_to_zero(F.sum("most"))
    ).first()
    if max_excess < 1e-6:
        return _DEFAULT_STRENGTH
    correlation = max(excess / max_excess, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_ancestors(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the ancestor columns. An IP address is its own domain and has the suffix ``''``."""

    def last_labels(n_labels: int) -> Column:
        return substring_index("site", ".", -n_labels)

    suffix, domain = last_labels(1), last_labels(2)
    for n_labels in sorted({known_suffix.count(".") + 1 for known_suffix in suffixes}):
        has_known_suffix = last_labels(n_labels).isin(*suffixes)
        suffix = when(has_known_suffix, last_labels(n_labels)).otherwise(suffix)
        domain = when(has_known_suffix, last_labels(n_labels + 1)).otherwise(domain)
    is_ip_address = col("site").rlike(r"^\[|^[0-9.]*\z")
    return sites.withColumns(
        {
            "domain": when(is_ip_address, col("site")).otherwise(domain),
            "suffix": when(is_ip_address, "").otherwise(suffix),
            "crawl": lit(""),
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    def priority(rule: UrlRule) -> tuple:
        return -len(str(rule)), rule.verdict != BLOCK, str(rule)

    no_match = lit(None).cast("struct<rule:string,verdict:string>")
    return coalesce(*map(match_rule, sorted(rules, key=priority)), no_match)
