"""Test URL verdicts against a reference rule matcher and n-gram model. All URLs are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, stored
from tests.support.comparison import to_multiset
from tests.support.sessions import get_executed_plan, create_df, settings, written_plans
from vulnlake.llm.queries import URL_RULES, url_verdicts
from vulnlake.llm.url_filter import filter_urls, create_rules_df

RESULT_COLUMNS = ["host", "path", "rule", "verdict", "log_ratio", "block_probability"]
EDGE_CASE_URLS = (
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/?q=a://b.net/es/#top",
    "https://a.www.example.com/en",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://example.com:80/en/",
    "https://example.com./en/",
    "https://İÉ.net/fr/😀\n\x02?x",
    "https://x.net?/es/",
    "https://x.net/es#/",
    "http://" + "a." * 30_000 + "net/es/" + "é" * 100_000,
)


def split_url(url):
    _, separator, rest = (url or "").partition("://")
    host, path, query = re.match(r"([^/?#]*)([^?#]*)([^#]*)", rest).groups()
    host = host.encode().lower().decode()
    return host, path, host + path + query if separator else url or ""


def find_matching_rule(url, rules):
    host, path, _ = split_url(url)
    matches = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches, default=(0, None, None))[1:]


def iter_ngram_contexts(text):
    padded = "\x02" * 4 + text + "\x03"
    for i in range(4, len(padded)):
        yield [padded[i - order : i] for order in range(5)], padded[i]


def fit_reference_model(texts):
    counts_by_context = defaultdict(Counter)
    for text in texts:
        for contexts, character in iter_ngram_contexts(text):
            for context in contexts:
                counts_by_context[context][character] += 1

    def mean_log_probability(text):
        total = 0
        for contexts, character in iter_ngram_contexts(text):
            probability = 1 / 128
            for counts in map(counts_by_context.__getitem__, contexts):
                if (context_count := counts.total()) >= 2:
                    probability = (counts[character] + len(counts) * probability) / (
                        context_count + len(counts)
                    )
            total += math.log(probability)
        return total / (len(text) + 1)

    return mean_log_probability


def run_url_filter(spark, urls, rules):
    pages_df = create_df(
        spark, "page_id long, url string", list(enumerate(urls))
    ).repartition(3)
    return (
        filter_urls(pages_df, create_rules_df(spark, rules))
        .toArrow()
        .sort_by("page_id")
        .to_pylist()
    )


def assert_matches_reference(rows, urls):
    allow_model, block_model = (
        fit_reference_model(
            split_url(url)[2]
            for url in set(urls)
            if find_matching_rule(url, URL_RULES)[0] == label
        )
        for label in ("allow", "block")
    )
    for row, url in zip(rows, urls, strict=True):
        (host, path, text), (rule_verdict, rule) = split_url(url), find_matching_rule(
            url, URL_RULES
        )
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert [row[name] for name in RESULT_COLUMNS[:4]] == [
            host,
            path,
            rule,
            rule_verdict or model_verdict,
        ]
        assert row["log_ratio"] == pytest.approx(
            block_model(text) - allow_model(text), abs=1e-8
        )


def test_sample_matches_reference_using_only_native_sql(spark, sample_dir):
    with written_plans() as plans:
        result_df = url_verdicts(spark, sample_dir)
    rows = result_df.toArrow().sort_by("page_id").to_pylist()
    assert_matches_reference(
        rows, [page["url"] for page in stored(sample_dir, "pages")]
    )
    plans.append(get_executed_plan(result_df))
    assert not re.search(
        "Python|InArrow|ExistingRDD|NestedLoop|Cartesian", "".join(plans)
    )


def test_handles_edge_case_and_duplicate_urls_with_auto_broadcast_disabled(
    spark, sample_dir
):
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        *(page["url"] for page in stored(sample_dir, "pages")),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference(run_url_filter(spark, urls, URL_RULES), urls)


def test_classifies_unlisted_hosts_by_similarity_to_listed_hosts(spark):
    rng = random.Random(1)
    keywords = {
        "allow": ["docs", "library", "news"],
        "block": ["casino", "jackpot", "pills"],
    }

    def make_site(index):
        verdict = "block" if index % 4 == 0 else "allow"
        return (
            verdict,
            f"{rng.choice(keywords[verdict])}-{generate_text(index, 1)}.example",
            "/",
        )

    sites = [make_site(i) for i in range(600)]
    urls = [
        f"https://{host}/{generate_text(-i, 1 + i % 3)}"
        for i, (_, host, _) in enumerate(sites)
    ]
    rows = run_url_filter(spark, urls, sites[:300])
    unlisted = [(row, site[0]) for row, site in zip(rows, sites) if row["rule"] is None]
    assert len(unlisted) > 250
    assert sum(row["verdict"] == verdict for row, verdict in unlisted) > 0.97 * len(
        unlisted
    )
    block_probability_sum = sum(row["block_probability"] for row, _ in unlisted)
    assert block_probability_sum == pytest.approx(len(unlisted) / 4, rel=0.15)


def test_handles_tied_and_invalid_rules(spark):
    rules = [
        ("allow", "A.test", "/x"),
        ("block", "a.test", "/x"),
        ("allow", "b.test", "/"),
        ("block", "test", "/yz"),
        ("block", "c.test", None),
        ("maybe", "d.test", "/"),
        ("block", None, "/"),
        (None, "d.test", "/"),
    ]
    urls = [
        "x://a.test/x",
        "x://b.test/yz",
        "x://b.test/y",
        "x://c.test",
        "x://d.test/",
        None,
    ]
    assert [
        (row["rule"], row["verdict"]) for row in run_url_filter(spark, urls, rules)
    ] == [
        ("a.test/x", "block"),
        ("test/yz", "block"),
        ("b.test/", "allow"),
        ("c.test", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_preserves_input_rows_and_extra_columns(spark):
    extra_columns = [
        "text",
        "gram",
        "_judgement",
        "_route",
        "column_0",
        "text_no",
        "a.b",
        "c`d",
    ]
    input_rows = [(1, "http://a.com/"), (1, "http://a.com/"), (None, None)]
    pages_df = create_df(spark, "page_id long, url string", input_rows)
    wide_df = pages_df.select(
        "*", *(F.lit(name).alias(name) for name in (*extra_columns, "HOST", "rule"))
    )
    result = filter_urls(wide_df, create_rules_df(spark, [])).toArrow()
    assert result.column_names == ["page_id", "url", *extra_columns, *RESULT_COLUMNS]
    assert to_multiset(result.select(["page_id", "url"])) == Counter(input_rows)
    projected = result.select([*extra_columns, "verdict", "block_probability"])
    assert to_multiset(projected) == {(*extra_columns, "allow", 0.5): 3}

    empty_df = filter_urls(pages_df.limit(0), create_rules_df(spark, URL_RULES))
    assert (empty_df.columns[2:], empty_df.count()) == (RESULT_COLUMNS, 0)
