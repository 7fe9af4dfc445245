"""Tests for host reputation and URL classification. All hosts are fictitious."""

import numpy as np
import pytest

from petrichor.llm.host_reputation import fit_reputation, classify_urls, label_pages
from petrichor.llm.queries import URL_RULES
from petrichor.sources.workspace import create_local_df
from tests.llm.builders import (
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    make_documents,
    collect_sorted,
)

# Host -> (bad page count, total page count).
HOST_COUNTS = {
    **{f"{name}.spam.co.uk": (38, 40) for name in "abcd"},
    **{f"{name}.fine.co.uk": (2, 40) for name in "abcd"},
    **{f"site{number}.test": (number % 3, 30) for number in range(20)},
    "lucky.spam.co.uk": (0, 1),
    "unlucky.fine.co.uk": (2, 2),
    "reformed.spam.co.uk": (3, 60),
    "10.0.0.1": (30, 30),
}


def make_url_outcomes(spark, counts):
    rows = [
        (f"http://{host}/", k < n_bad)
        for host, (n_bad, n) in counts.items()
        for k in range(n)
    ]
    edge_cases = [(None, True), ("no scheme", True), ("http://a.fine.co.uk/", None)]
    return create_local_df(spark, rows + edge_cases, "url string, bad boolean")


@pytest.fixture(scope="module")
def reputation(spark):
    return fit_reputation(make_url_outcomes(spark, HOST_COUNTS))


def collect_url_verdicts(spark, reputation, urls, rules=None):
    pages_df = create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    return collect_sorted(classify_urls(pages_df, reputation, rules), "page_id")


def test_hosts_with_few_labels_shrink_toward_parent_domain(spark, reputation):
    expected = {
        "a.spam.co.uk": "block",
        "me@A.spam.co.uk.:8080": "block",
        "lucky.spam.co.uk": "allow",
        "reformed.spam.co.uk": "allow",
        "unlucky.fine.co.uk": "allow",
        "10.0.0.1": "block",
        "unseen.spam.co.uk": "allow",
        "unseen.fine.co.uk": "allow",
        "unseen.invalid": "allow",
    }
    rows_by_host = dict(
        zip(
            expected,
            collect_url_verdicts(
                spark, reputation, [f"https://{host}" for host in expected]
            ),
        )
    )
    assert {host: row.verdict for host, row in rows_by_host.items()} == expected
    bad_share = {host: row.bad_share for host, row in rows_by_host.items()}
    assert (
        bad_share["unseen.spam.co.uk"]
        > bad_share["unseen.invalid"]
        > bad_share["unseen.fine.co.uk"]
    )
    assert (
        bad_share["unseen.spam.co.uk"]
        > bad_share["lucky.spam.co.uk"]
        > bad_share["reformed.spam.co.uk"]
    )
    assert all(0 <= row.bound < row.bad_share < 1 for row in rows_by_host.values())


def test_fit_recovers_prior_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(0)
    true_share = rng.beta(3, 7, 400)
    counts = {
        f"h{n}.one.test": (n_bad, 25)
        for n, n_bad in enumerate(rng.binomial(25, true_share))
    }
    reputation_df = fit_reputation(make_url_outcomes(spark, counts)).where(
        "level = 'host' AND NOT unseen"
    )
    hosts = reputation_df.toPandas().set_index("name").loc[list(counts)]
    prior_strength = 1 / np.polyfit(hosts["n_bad"], hosts["bad_share"], 1)[0] - 25
    assert prior_strength == pytest.approx(10, rel=0.25)
    assert (hosts["bound"] < true_share).mean() == pytest.approx(0.95, abs=0.03)
    errors = [
        np.std(estimate - true_share)
        for estimate in (hosts["bad_share"], hosts["n_bad"] / 25)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_longest_matching_rule_takes_precedence(spark, reputation):
    expected = {
        "http://W.Example.NET/en/A?b/c#d": (
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://dotnet/": ("dotnet", "/", None, "allow"),
        "x://É.example.com/de/://a": (
            "É.example.com",
            "/de/://a",
            "example.com/de/",
            "block",
        ),
        "://a.org/fr/\n": ("a.org", "/fr/\n", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(spark, reputation, expected, URL_RULES)
    assert [row[1:5] for row in rows] == list(expected.values())


def test_pages_inherit_labels_from_matching_documents(spark):
    texts = [
        'Tom & "Jerry"\nrun <far>',
        "Fine prose.",
        "Fine prose.",
        "No label.",
        "",
        None,
    ]
    labels = [(0, 1, 0), (1, 1, 0), (2, None, 1), (4, 0, 0), (5, 0, 0), (None, 0, 0)]
    escaped_html = "<p>Tom &amp; &quot;Jerry&quot;<br>run &lt;far&gt;"
    articles = [escaped_html, "<b>Fine</b> prose.", "No label.", ""]
    pages = [
        (n, str(n), f"<nav>Menu</nav><article><h1>Title</h1>{article}</article>Footer")
        for n, article in enumerate(articles)
    ]
    labelled_df = label_pages(
        create_local_df(spark, [*pages, (9, "9", None)], PAGES_SCHEMA),
        make_documents(spark, texts),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    assert sorted(labelled_df.collect()) == [("0", False), ("1", True)]
