"""Test URL rules against SQL, and verdict propagation via redirects and canonical links. All sites are fictional."""

import random
from importlib.resources import files

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.corpus import PAGES, write_data_dir, stored, table, with_extra_columns
from tests.tables import collect_sorted_rows
from wattwarden.llm.queries import URL_RULES, page_url_verdicts
from wattwarden.llm.url_filter import (
    extract_header_aliases,
    filter_urls,
    create_rule_table,
)
from wattwarden.llm.urls import canonicalize_url

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?/en/",
    ),
    *(
        "http://notexample.com/en/",
        "http://a.www.example.com/en/x",
        "http://example.com:80/en/",
        "x://net/es/#a://b",
    ),
    *(
        "http://É.NET/fr/\nx",
        "http://a.net/ES/",
        "HTTP://WWW.Example.COM/en/",
        "http://" + "a." * 50_000 + "net/fr/",
    ),
]


def canonical(target):
    return f"<head><LINK href='{target}' REL='Canonical'></head>"


def test_rules_match_reference_sql(spark, small_dir, tmp_path):
    rows = [
        *(tuple(page.values()) for page in stored(small_dir, "pages")),
        *((None, url) for url in EDGE_CASE_URLS * 2),
    ]
    data_dir = write_data_dir(tmp_path, "pages", table(PAGES, rows))
    result = page_url_verdicts(spark, data_dir)
    reference_sql = (
        files("wattwarden.llm") / "sql" / "url_rule_matches.sql"
    ).read_text()
    assert_matches_sql(
        result.select("page_id", "host", "path", "rule"), reference_sql, data_dir
    )
    verdicts = {
        (None, "allow"),
        *((host + path, verdict) for verdict, host, path in URL_RULES),
    }
    assert set(collect_sorted_rows(result, "rule", "verdict")) == verdicts


def test_verdicts_propagate_to_aliases(spark, no_broadcasts):
    cases = {
        ("http://a.org/1", canonical("//bad.net/es/1")): ("block", None, "net/es/"),
        ("http://a.org/x/2", '<meta http-equiv="Refresh" content="0; URL=\'../1\'">'): (
            "block",
            None,
            "net/es/",
        ),
        ("HTTP://A.org:80/1?utm_source=x#top", None): ("block", None, "net/es/"),
        ("http://short.org/?a=1&copy=2", ""): ("block", None, "net/es/"),
        (
            "http://b.org/",
            '<base href="http://short.org/">' + canonical("?a=1&copy=2"),
        ): ("block", None, "net/es/"),
        ("http://bad.net/fr/2", canonical("http://target.org/")): (
            "block",
            "net/fr/",
            None,
        ),
        ("http://target.org/", canonical("/")): ("block", None, "net/fr/"),
        ("http://bad.net/fr/3", canonical("http://mixed.org/")): (
            "block",
            "net/fr/",
            None,
        ),
        ("http://good.com/3", canonical("http://mixed.org/")): ("allow", "com/", None),
        ("http://mixed.org/", canonical("http://bad.net/fr/3")): (
            "allow",
            None,
            "com/",
        ),
        ("http://c.org/", f"<!-- {canonical('http://bad.net/es/1')} -->"): (
            "allow",
            None,
            None,
        ),
        ("http://d.org/", canonical("http://[broken")): ("allow", None, None),
        (None, canonical("http://bad.net/es/1")): ("allow", None, None),
    }
    redirects = [
        ("http://short.org/?copy=2&a=1", "http://hop.org/"),
        ("http://hop.org", "http://a.org/x/2"),
        (None, "x"),
    ]
    pages = spark.createDataFrame(
        table(PAGES, [(page_id, *page) for page_id, page in enumerate(cases)])
    )
    result = filter_urls(
        with_extra_columns(pages, "host", "rule", "verdict", "targets"),
        create_rule_table(spark, URL_RULES),
        spark.createDataFrame(redirects, "source string, location string"),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "page_id", "verdict", "rule", "inherited_rule"
        )
    ] == list(cases.values())


def test_rule_tie_breaking_null_fields_and_invalid_verdict(spark):
    rules = [
        ("block", "A.org", "/"),
        ("allow", "a.org", "/"),
        ("block", "b.org", None),
        ("block", None, "/"),
    ]
    pages = spark.createDataFrame(
        table(PAGES, enumerate(["http://a.org/", "http://b.org", "http://c.org/"]))
    )
    result = collect_sorted_rows(
        filter_urls(pages, create_rule_table(spark, rules)),
        "page_id",
        "rule",
        "verdict",
    )
    assert result == [(0, "a.org/", "allow"), (1, "b.org", "block"), (2, None, "allow")]
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        filter_urls(pages, create_rule_table(spark, [("deny", "a.org", "/")]))


def test_rules_skewed_by_host_match_brute_force(spark, no_broadcasts):
    rng = random.Random(0)

    def generate_host_and_path(depth):
        host = rng.choice(["org", "b.org", *["a.b.org"] * 6, "ab.org"])
        return host, "".join(rng.choices(["/x", "/y", "/xy"], k=depth))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(rng.randint(2, 5)))
        for _ in range(300)
    ]
    rules += [("block", "a.b.or", "g/x")]
    url_parts = [generate_host_and_path(rng.randint(0, 6)) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(None, "allow"))[-2:]))
    pages = spark.createDataFrame(
        table(PAGES, enumerate(f"http://{host}{path}" for host, path in url_parts))
    )
    assert (
        collect_sorted_rows(
            filter_urls(pages, create_rule_table(spark, rules)),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )


def test_extracts_aliases_from_response_headers(spark):
    responses = [
        ("http://a.org/x/1", 301, [("LOCATION", "../2")]),
        (
            "http://a.org/2",
            200,
            [
                ("Link", "</next>; rel=next"),
                ("link", '<//bad.net/es/>; rel="index Canonical"'),
            ],
        ),
        ("http://a.org/3", 302, [("Location", "/2")]),
        (
            "http://a.org/4",
            200,
            [("Location", "/2"), ("Link", '</2>; rel="canonical-ish"')],
        ),
        ("http://a.org/5", 308, [("Location", "http://[broken")]),
        ("http://a.org/6", None, None),
        (None, 301, [("Location", "http://a.org/2")]),
    ]
    schema = "target_uri string, status int, headers array<struct<name: string, value: string>>"
    records = with_extra_columns(
        spark.createDataFrame(responses, schema), "url", "target"
    )
    aliases = extract_header_aliases(records)
    assert collect_sorted_rows(aliases) == [
        ("http://a.org/2", "http://bad.net/es/"),
        ("http://a.org/x/1", "http://a.org/2"),
    ]
    assert ("http://a.org/3", "http://a.org/2") in collect_sorted_rows(
        extract_header_aliases(records, [302])
    )
    assert not extract_header_aliases(records.limit(0)).collect()
    pages = spark.createDataFrame(
        table(PAGES, [(1, "http://a.org/x/1"), (3, "http://a.org/3")])
    )
    result = filter_urls(pages, create_rule_table(spark, URL_RULES), aliases)
    assert collect_sorted_rows(result, "page_id", "verdict") == [
        (1, "block"),
        (3, "allow"),
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert not filter_urls(
        spark.createDataFrame(table(PAGES, [])), create_rule_table(spark, [])
    ).collect()


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://A.org:443?b=2&utm_medium=x&a=1#f": "https://a.org/?a=1&b=2",
        "http://a.org:443/Path?": "http://a.org:443/Path",
        "http://a.org/#?x=1": "http://a.org/",
        "/relative?u=http://a.org/": None,
        "http:///path": None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert (
        dict(collect_sorted_rows(urls.select("url", canonicalize_url(F.col("url")))))
        == cases
    )
