"""Tests for the Bloom filter cascade and URL filtering against brute force. All URLs are synthetic."""

import re
from itertools import product

import pytest

from graphweft.llm import jobs
from graphweft.llm.bloom_cascade import BloomCascade
from graphweft.llm.url_filter import filter_urls
from tests.llm.support import (
    assert_rows_pass_through,
    create_df,
    lower_ascii,
    query_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"
TIED_RULES = [
    ("a.org", "/e", "allow"),
    ("org", "/en/", "block"),
    ("a.org", "/e", "block"),
]
RULES = [*jobs.URL_RULES, *TIED_RULES]
BLOCKED_DOMAINS = ["bad.net", "example.com"]
HOSTS = "com xcom example.com WWW.Example.com a.www.example.com myexample.com a.com:80".split()
HOSTS += [
    "bad.net",
    "x.bad.net",
    "notbad.net",
    "a.org",
    "b.org",
    "É.net",
    "net.",
    ".com",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/es/1?q=/fr/",
    "?x=/en/",
    "#/en/",
    "/fr/é\n#top",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    None,
    "",
    "example.com/en/",
    "a://b://example.com/en/",
    f"x://{'a.' * 50_000}com/",
]


def by_every_rule(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    is_blocklisted = any(
        f".{host}".endswith(f".{domain}") for domain in BLOCKED_DOMAINS
    )
    _, _, verdict, rule = max(
        matching_rules, default=(0, 0, "block" if is_blocklisted else "allow", None)
    )
    return url, host, path, rule, verdict


def test_cascade_is_exact_for_keys_in_universe(spark):
    ids_df = spark.range(300_000)
    universe_df = ids_df.selectExpr(
        "id % 10 = 0 AS listed", "unhex(md5(string(id))) AS key"
    )
    cascade = BloomCascade.build(
        universe_df.where("listed"), universe_df, max_bytes=1 << 20
    )
    batch = universe_df.toArrow().combine_chunks().to_batches()[0]
    assert len(cascade.levels) >= 3
    assert cascade.contains(batch["key"]).tolist() == batch["listed"].to_pylist()
    assert (
        BloomCascade.build(universe_df.where("listed"), universe_df, max_bytes=1000)
        is None
    )


@pytest.mark.parametrize("max_cascade_bytes", [1 << 20, 0])
def test_applies_longest_matching_rule_and_falls_back_to_blocklist(
    spark, capsys, max_cascade_bytes
):
    pages_df = with_conflicting_columns(
        create_df(spark, "url STRING", [(url,) for url in URLS]), "key", "offer"
    )
    ignored_rules = [
        (None, "/", "block"),
        ("com", "/en", "maybe"),
        ("com", "/en", None),
        RULES[0],
    ]
    rules_df = create_df(spark, RULE_SCHEMA, RULES + ignored_rules)
    blocklist_df = create_df(
        spark, "host STRING", [(host,) for host in [*BLOCKED_DOMAINS, None, ""]]
    )
    result_df = filter_urls(
        pages_df, rules_df, blocklist_df, max_cascade_bytes=max_cascade_bytes
    )
    assert_same_rows(
        result_df["url", "host", "path", "rule", "verdict"], map(by_every_rule, URLS)
    )
    assert_rows_pass_through(pages_df, result_df)
    result_df.explain()
    assert ("Join" in capsys.readouterr().out) == (max_cascade_bytes == 0)


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    pages_df = create_df(
        spark, "url STRING, verdict STRING", [("http://example.com/en/", "mine")]
    )
    assert (
        filter_urls(pages_df, create_df(spark, RULE_SCHEMA, [])).first().verdict
        == "allow"
    )
    assert filter_urls(
        pages_df.limit(0), create_df(spark, RULE_SCHEMA, RULES)
    ).isEmpty()


def test_job_matches_reference_sql(spark, medium):
    expected = query_rows(medium.dir, jobs.URL_VERDICTS_SQL)
    assert_same_rows(jobs.url_verdicts(spark, medium.dir), expected)
