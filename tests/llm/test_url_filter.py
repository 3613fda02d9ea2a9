from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, substring_index

from shelfindex.llm.boosting import N_BINS, BoostedTrees, BoostingParams
from shelfindex.llm.queries import URL_RULES, classify_urls
from shelfindex.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlFilter,
    _lexical_features,
    _parse_urls,
    _with_features,
    label_by_rules,
)
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import read_stored_rows, table

CASES = {
    "https://shop.com/x": ("shop.com", "/x", "com/", ALLOW),
    "https://M.Example.COM/en/1?a=/b#c": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://net/es/a://b/": ("net", "/es/a://b/", "net/es/", BLOCK),
    "http://É.net/fr/line\nbreak": ("É.net", "/fr/line\nbreak", "net/fr/", BLOCK),
    "http://example.com?next=/en/": ("example.com", "", None, ALLOW),
    "http://a.net:8080/es/": ("a.net:8080", "/es/", None, ALLOW),
    "http://a.org/" + "a.b/" * 50_000: ("a.org", "/" + "a.b/" * 50_000, None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_labelled_df(spark, rows):
    return table(spark, rows, "url string, blocked boolean")


def made_up_url(seed: int) -> tuple[str, bool]:
    """Generate a synthetic ``(url, blocked)`` example.

    Blocked URLs have a long random token, many query parameters, or a ``.invalid`` host with a deep path.
    """
    rng = random.Random(seed)
    suffix = rng.choice(["example", "test", "invalid"])
    depth = rng.randint(1, 6)
    token = rng.randbytes(rng.choice([0] * 5 + [24])).hex()
    n_parameters = rng.choice([0, 0, 1, 1, 2, 6])
    url = f"https://site.{suffix}{'/page' * depth}{token}?{'&'.join(['k=v'] * n_parameters)}"
    return url, bool(token) or n_parameters > 2 or (suffix == "invalid" and depth > 3)


def reference_split_url(url: str | None) -> tuple[str, str]:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    return host.encode().lower().decode(), slash + path


def reference_verdict(url: str | None, default_verdict: str) -> tuple:
    host, path = reference_split_url(url)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else default_verdict


def reference_features(
    url: str, suffix_counts: dict[tuple[str, str], tuple[int, int]]
) -> list[int]:
    (host, path), query = (
        reference_split_url(url),
        url.partition("#")[0].partition("?")[2],
    )
    host_labels = [label for label in host.split(".") if label]
    last_segment = path.rpartition("/")[2]
    parameters = [parameter for parameter in query.split("&") if parameter]
    features = [
        5 * math.log2(len(url) + 1),
        8 * math.log2(len(host) + 1),
        len(host_labels),
        sum(map(bool, path.split("/"))),
        40 * (sum(map(url.count, "0123456789")) / (len(url) or 1)),
        8
        * sum(
            -count / len(url) * math.log2(count / len(url))
            for count in Counter(url).values()
        ),
        len(parameters),
        sum(bool(parameter.partition("=")[2]) for parameter in parameters),
    ]
    extension = last_segment.rpartition(".")[2].lower() if "." in last_segment else ""
    for key in (
        ("host_suffix", "".join(host_labels[-1:]).partition(":")[0]),
        ("path_suffix", extension),
    ):
        n_urls, n_blocked = suffix_counts.get(key, (0, 0))
        features += [20 * (n_blocked + 10) / (n_urls + 20) + 0.5, math.log2(n_urls + 1)]
    return [min(math.floor(value), N_BINS - 1) for value in features]


def test_lexical_features_match_reference(spark):
    suffix_counts = {
        ("host_suffix", "net"): (90, 80),
        ("host_suffix", "test"): (5, 0),
        ("path_suffix", "exe"): (40, 39),
    }
    urls = [url or "" for url in CASES] + [made_up_url(seed)[0] for seed in range(40)]
    urls += ["ftp://1.2.3.NET./a//b.tar.EXE?x&y=&&z=1=2#f?g=1", "http://a.test/v1.2/"]
    counts = [(*key, *totals) for key, totals in suffix_counts.items()]
    counts = make_dataframe(
        spark, "kind string, suffix string, n_urls bigint, n_blocked bigint", counts
    )
    features_df = _with_features(
        _parse_urls(make_dataframe(spark, "url string", zip(urls))), counts
    ).select("url", *_lexical_features())
    assert_rows_equal(
        features_df, [(url, *reference_features(url, suffix_counts)) for url in urls]
    )


def test_untrained_filter_applies_rules_and_allows_unmatched_urls(spark):
    untrained_filter = UrlFilter.fit(make_labelled_df(spark, [("http://a.b/", None)]))
    urls = [*CASES, "https://shop.com/x"]
    verdicts_df = untrained_filter.judge(
        table(spark, zip(urls), "url string"), URL_RULES
    )
    expected = [(url, *CASES[url], "extra") for url in urls]
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "entropy"),
        expected,
    )
    assert untrained_filter.judge(table(spark, [], "url string")).count() == 0

    tied_rules = [
        UrlRule(BLOCK, "b", "/xy"),
        UrlRule(ALLOW, "a.b"),
        UrlRule(ALLOW, "c"),
        UrlRule(BLOCK, "c"),
    ]
    labels_df = label_by_rules(
        table(spark, zip(["x://a.b/xy", "x://c/", "x://d/"]), "url string"), tied_rules
    )
    assert_rows_equal(labels_df, [("x://a.b/xy", False), ("x://c/", True)])


def test_held_out_accuracy(spark):
    url_filter = UrlFilter.fit(
        make_labelled_df(spark, [*map(made_up_url, range(2000)), (None, False)])
    )
    verdicts_df = url_filter.judge(
        make_labelled_df(spark, map(made_up_url, range(2000, 2500)))
    )
    assert verdicts_df.filter((col("verdict") == BLOCK) != col("blocked")).count() <= 5


def test_decision_stump_matches_hand_computed_values(spark):
    rows = [(0, 7, False)] * 4 + [(1, 7, False)] * 2 + [(5, 7, True)] * 6
    training_df = table(spark, rows, "x int, constant int, y boolean")
    model = BoostedTrees.fit(
        training_df,
        ["constant", "x"],
        "y",
        BoostingParams(n_trees=1, depth=1, learning_rate=1.0),
    )
    assert model.trees[0].splits == {1: ("x", 3)}
    # Each leaf has a gradient magnitude of 6 * 0.5 and a Hessian of 6 * 0.25, to which L2 regularization adds 1.
    assert training_df.filter("y").select(model.probability()).first()[
        0
    ] == pytest.approx(1 / (1 + math.exp(-3 / 2.5)))


def test_classify_urls_covers_every_page_without_python_udfs(spark, sample_dir):
    verdicts_df = classify_urls(spark, sample_dir)
    urls = dict(read_stored_rows(sample_dir, "pages", "page_id", "url"))
    verdict_rows = verdicts_df.collect()
    predictions = {
        row.page_id: BLOCK if row.block_probability > 0.5 else ALLOW
        for row in verdict_rows
    }
    expected = [
        (page_id, *reference_verdict(url, predictions[page_id]))
        for page_id, url in urls.items()
    ]
    assert_rows_equal([row[:5] for row in verdict_rows], expected)
    outcomes = set(map(tuple, verdicts_df.select("rule", "verdict").collect()))
    assert outcomes - {(None, ALLOW), (None, BLOCK)} <= {
        (rule.name, rule.verdict) for rule in URL_RULES
    }
    # Every .net URL that matches a rule is blocked, and no .org URL matches a rule.
    unmatched_by_tld_df = (
        verdicts_df.filter("rule IS NULL")
        .groupBy(substring_index("host", ".", -1))
        .avg("block_probability")
    )
    probabilities = dict(unmatched_by_tld_df.collect())
    assert probabilities["net"] > probabilities["org"] + 0.1
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
