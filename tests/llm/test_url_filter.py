"""Test URL rules against brute force, and reputations on hosts of known quality. URLs are synthetic."""

import random
import re
from collections import Counter

import numpy as np

from revloom.llm import queries
from revloom.llm.settings import URL_RULES
from revloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_host_reputations,
    classify_urls,
)
from tests.llm.corpus import (
    PYTHON_PLAN_MARKERS,
    create_df,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, measured_work, rows

PAGES_SCHEMA = "url string, is_bad boolean"


def match_url_rules(url):
    """Return a URL's host, path, longest matching rule and that rule's verdict."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(str(rule)), str(rule), rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def make_host_pages(host, n_bad=0, n_good=0):
    labels = [None] + [True] * n_bad + [False] * n_good
    return [(f"https://{host}/{i}", is_bad) for i, is_bad in enumerate(labels)]


def test_classifies_unlabeled_edge_case_urls_by_rules_only(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "x://a.COM/de/?q=/fr/",
    ]
    urls += [
        f"https://WWW.Example.org{path}"
        for path in ("/es", "/es/", "/en/12", "?/es/", "#/")
    ]
    urls += [
        "http://notexample.org/es/",
        "http://example.org:80/es/",
        "a://b://c.com/de/",
    ]
    urls += [
        "http://É.com/fr/\n#x",
        "http://telecom/de/",
        f"http://{'a.' * 50_000}com/de/",
        None,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(url, None) for url in urls], PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    expected = [
        (url, *match_url_rules(url)[:3], match_url_rules(url)[3] or ALLOW, "mine")
        for url in urls
    ]
    assert to_row_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict", "site")
    ) == Counter(expected)


def test_host_reputation_uses_domain_and_suffix_priors(spark, at_scale):
    pages = make_host_pages("hot.good0.net", 10, 400)
    for i in range(8):
        pages += make_host_pages(f"h{i}.spam.co.uk", 19, 1) + make_host_pages(
            f"www.junk{i}.biz", 19, 1
        )
        pages += make_host_pages(f"h{i}.good0.net", 1, 19) + make_host_pages(
            f"www.good{i}.net", 1, 19
        )
        pages += make_host_pages(f"www.shop{i}.co.uk", 1, 19)
    expected_verdicts = {
        ("unseen.spam.co.uk", 0, 0): BLOCK,
        ("user@h1.spam.co.uk.:8080", 0, 0): BLOCK,
        ("spared.spam.co.uk", 9, 0): ALLOW,
        ("unseen.co.uk", 0, 0): ALLOW,
        ("unseen.biz", 0, 0): BLOCK,
        ("reformed.biz", 0, 60): ALLOW,
        ("unlucky.good0.net", 2, 0): ALLOW,
        ("192.0.2.1", 0, 0): ALLOW,
    }
    pages += [page for case in expected_verdicts for page in make_host_pages(*case)]
    classified_df = classify_urls(
        create_df(spark, pages, PAGES_SCHEMA), [UrlRule(ALLOW, "spared.spam.co.uk")]
    )
    verdicts = rows(classified_df.select("host", "verdict"))
    assert len(verdicts) == len(pages)
    assert {
        case: dict(verdicts)[case[0]] for case in expected_verdicts
    } == expected_verdicts


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng = random.Random(1)
    true_by_host = {}
    observed_by_host = {}
    pages = []
    for domain in range(40):
        mean = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.com" for i in range(15)):
            true_by_host[host] = rng.betavariate(20 * mean, 20 * (1 - mean))
            n_bad = rng.binomialvariate(6, true_by_host[host])
            observed_by_host[host] = n_bad / 6
            pages += make_host_pages(host, n_bad, 6 - n_bad)
    hosts, _, estimated_rates, lower_bounds = zip(
        *rows(compute_host_reputations(create_df(spark, pages, PAGES_SCHEMA)))
    )
    true_rates, raw_rates = (
        np.array([rates[host] for host in hosts])
        for rates in (true_by_host, observed_by_host)
    )
    assert np.mean((estimated_rates - true_rates) ** 2) < 0.4 * np.mean(
        (raw_rates - true_rates) ** 2
    )
    assert 0.9 < np.mean(lower_bounds <= true_rates) < 0.995


def test_query_on_sample_data(spark, sample_dir):
    with measured_work(spark) as metrics:
        output_rows = queries.url_verdicts(spark, sample_dir).collect()
    assert not metrics.ran(*PYTHON_PLAN_MARKERS, "html")
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    rule_matches = [
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in output_rows
    ]
    assert Counter(rule_matches) == Counter(
        (page_id, *match_url_rules(url)) for page_id, url in pages
    )
    for row in output_rows:
        assert row.rule or row.verdict == (BLOCK if row.bad_rate_bound > 0.3 else ALLOW)
