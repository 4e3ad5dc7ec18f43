"""Tests for URL rules and host reputation. All hosts are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cinetally.llm.page_labels import label_pages
from cinetally.llm.queries import URL_RULE_MATCHES_SQL, URL_RULES, url_verdicts
from cinetally.llm.url_filter import (
    beta_lower_bound,
    filter_urls,
    estimate_prior_strength,
)
from tests.helpers import assert_same_rows, force_shuffle_joins, rows_of
from tests.llm.corpus import assert_columns_match_sql, make_docs_df, make_df


def make_pages_df(spark, rows):
    return make_df(spark, "page_id bigint, url string, bad boolean", rows)


def test_url_verdicts_match_sql_on_sample_pages(spark, larger_tables):
    verdicts_df = url_verdicts(spark, larger_tables)
    assert_columns_match_sql(verdicts_df, URL_RULE_MATCHES_SQL, larger_tables)
    assert 0.05 < verdicts_df.agg(avg("bad_share")).first()[0] < 0.4


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.example.com/en/#top": ("a.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None),
        "ftp://net/fr/": ("net", "/fr/", "net/fr/"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None),
        f"http://10.0.0.1/{'x' * 100_000}": ("10.0.0.1", f"/{'x' * 100_000}", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES} | {
        None: "allow"
    }
    rows = [(page_id, url, None) for url in expected for page_id in (None, 1, 1)]
    verdicts_df = filter_urls(make_pages_df(spark, rows), URL_RULES)
    assert_same_rows(
        [row[:5] for row in rows_of(verdicts_df)],
        [
            (page_id, *expected[url], verdict_by_rule[expected[url][2]])
            for page_id, url, _ in rows
        ],
    )
    assert rows_of(filter_urls(make_pages_df(spark, []), URL_RULES)) == []


@pytest.mark.parametrize("salted", [False, True])
def test_hosts_inherit_domain_prior_until_they_have_enough_labels(
    spark, monkeypatch, salted
):
    if salted:
        force_shuffle_joins(monkeypatch)
    label_counts = {f"h{i}.farm.co.uk": (19, 20) for i in range(8)}
    label_counts |= {f"h{i}.fine{i % 4}.co.uk": (1, 20) for i in range(24)}
    label_counts |= {"honest.farm.co.uk": (1, 60), "hacked.fine0.co.uk": (900, 1000)}
    label_counts |= {"unlucky.fine1.co.uk": (1, 1), "young.farm.co.uk": (3, 3)}
    rows = [
        (1, f"http://{host}/", i < k)
        for host, (k, n) in label_counts.items()
        for i in range(n)
    ]
    unlabelled_hosts = ["new.farm.co.uk", "new.fine0.co.uk", "me@h0.farm.co.uk.:8080"]
    rows += [(1, f"http://{host}/", None) for host in unlabelled_hosts]
    verdicts_df = (
        filter_urls(make_pages_df(spark, rows))
        .select("host", "verdict", "bad_share")
        .distinct()
    )
    verdicts = {
        host: (verdict, bad_share) for host, verdict, bad_share in rows_of(verdicts_df)
    }
    assert {host for host, (verdict, _) in verdicts.items() if verdict == "block"} == {
        *(f"h{i}.farm.co.uk" for i in range(8)),
        "me@h0.farm.co.uk.:8080",
        "young.farm.co.uk",
        "hacked.fine0.co.uk",
    }
    assert verdicts["new.farm.co.uk"][1] > 0.7 and verdicts["new.fine0.co.uk"][1] < 0.3


@pytest.mark.parametrize("strength", [5, 40])
def test_estimated_prior_strength_approximates_true_value(spark, strength):
    rng, rows = random.Random(strength), []
    for i in range(3000):
        mean, n = (0.2, 0.6)[i % 2], rng.randrange(1, 60)
        rate = rng.betavariate(strength * mean, strength * (1 - mean))
        rows.append((i % 2, n, sum(rng.random() < rate for _ in range(n))))
    host_counts_df = spark.createDataFrame(rows, "domain int, n int, k int")
    assert estimate_prior_strength(host_counts_df, "domain") == pytest.approx(
        strength, rel=0.2
    )


def test_beta_lower_bound_approximates_true_quantile(spark):
    shapes = [(a, b) for a in (0.01, 1.0, 3.0, 20.0, 900.0) for b in (1.0, 4.0, 150.0)]
    bound_col = beta_lower_bound(col("a"), col("b"), 0.95)
    rng = np.random.default_rng(0)
    for a, b, actual in rows_of(
        spark.createDataFrame(shapes, ["a", "b"]).select("*", bound_col)
    ):
        assert actual == pytest.approx(
            np.quantile(rng.beta(a, b, 200_000), 0.05), abs=0.01
        )


def test_pages_are_labelled_from_documents_with_matching_text(spark):
    render_html = "<nav>x</nav><article><h1>Head</h1><p>{}</p></article>".format
    bodies = ["A &amp;lt; b</p><p>c", "Fine", "Unlabelled", ""]
    pages = [
        *((page_id, "u", render_html(text)) for page_id, text in enumerate(bodies)),
        (None, None, None),
    ]
    docs = [
        (1, "A &lt; b\nc"),
        (2, "A &lt; b c"),
        (3, "Fine"),
        (4, "Unlabelled"),
        (5, None),
    ]
    labels = [(1, 1, 0), (2, None, 1), (3, 1, None), (4, None, None), (5, 0, 0)]
    labelled_df = label_pages(
        make_df(spark, "page_id bigint, url string, html string", pages),
        make_docs_df(spark, docs),
        make_df(spark, "doc_id bigint, quality int, toxic int", labels),
    )
    actual = dict(rows_of(labelled_df.select("page_id", "bad")))
    assert actual == {0: True, 1: False, 2: None, 3: None, None: None}
