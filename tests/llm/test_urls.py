"""Test URL filtering against a brute-force reference. All URLs are synthetic."""

import random
import re
from unittest import mock

from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerspark.llm import queries, urls
from ledgerspark.llm.urls import filter_urls, build_rule_table
from tests.llm.support import (
    plan,
    runs_python,
    count_shuffled_rows,
    table,
    with_placeholder_columns,
)
from tests.support import settings, tuples

PAGES_SCHEMA = "page_id long, url string"


def evaluate_url_rules(url, rules, default="allow"):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(suffix + prefix),
            verdict == "block",
            len(suffix),
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[-2:] if matching_rules else (None, default)),
    )


def assert_matches_reference(spark, page_urls, rules, default="allow"):
    result_df = filter_urls(
        table(spark, enumerate(page_urls), PAGES_SCHEMA),
        build_rule_table(spark, rules),
        default,
    )
    assert tuples(result_df) == [
        (n, url, *evaluate_url_rules(url, rules, default))
        for n, url in enumerate(page_urls)
    ]


def random_case(seed):
    rng = random.Random(seed)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("aé/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    return ["http://" + "".join(generate_host_and_path()) for _ in range(500)], rules


def test_handles_edge_case_urls(spark):
    page_urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "://org/",
            "http:///es/",
            "http://example.org",
            "http://example.org?/es/",
        ],
        *[
            "HTTP://WWW.Example.ORG/es/",
            "http://example.org/ES/",
            "http://notexample.org/es/",
            "http://É.com/de/ü",
        ],
        *[
            "http://example.org/en/1",
            "http://example.org/en/19#x",
            "http://example.org/en/2?u=://a.com/de/",
        ],
        *[
            "http://example.org:80/es/",
            "http://example.org./es/",
            "http://..com/fr/\nx",
            "http://com/de",
        ],
        "http://" + "sub." * 20_000 + "example.org/es/" + "x" * 200_000,
    ]
    assert_matches_reference(spark, page_urls * 2, queries.URL_RULES)


def test_random_rules_with_ties_match_reference_without_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference(spark, *random_case(1), default="block")


def test_unmatched_pages_are_not_shuffled(spark):
    pages = spark.range(20_000).selectExpr(
        "id AS page_id", "concat('http://www.site', id, '.test/a') AS url"
    )
    rules = spark.range(0, 20_000, 40).selectExpr(
        "'block' AS verdict", "concat('site', id, '.test') AS host", "'/' AS path"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = filter_urls(pages, rules)
        assert 0 < count_shuffled_rows(result_df) < 1200
        assert tuples(result_df, "page_id", "verdict") == [
            (n, "allow" if n % 40 else "block") for n in range(20_000)
        ]


def test_full_digest_resolves_hash_prefix_collisions(spark):
    with mock.patch.object(
        urls, "_hash_prefix", lambda expression: pmod(xxhash64(expression), lit(2))
    ):
        assert_matches_reference(spark, *random_case(2))


def test_handles_edge_case_rules_column_name_collisions_and_empty_tables(spark):
    pages = with_placeholder_columns(
        table(spark, [(None, "http://a.net"), (1, "http://b.net/x")], PAGES_SCHEMA),
        "host",
        "rule",
        "winner",
    )
    rule_rows = [
        ("block", "A.net", None),
        ("block", "A.net", None),
        ("block", None, "/"),
        (None, "b.net", "/"),
        ("ban", "net", "/"),
    ]
    rules = build_rule_table(spark, rule_rows)
    assert tuples(filter_urls(pages, rules).drop("url")) == [
        (None, "winner", "a.net", "", "a.net", "block"),
        (1, "winner", "b.net", "/x", None, "allow"),
    ]
    assert (
        tuples(filter_urls(pages, build_rule_table(spark, [])), "rule", "verdict")
        == [(None, "allow")] * 2
    )
    assert filter_urls(pages.limit(0), rules).isEmpty()


def test_query_classifies_sample_urls_without_python_udfs(spark, data_dir):
    pages = tuples(queries.read_table(spark, data_dir, "pages"), "page_id", "url")
    result_df = queries.url_verdicts(spark, data_dir)
    assert tuples(result_df) == [
        (page_id, *evaluate_url_rules(url, queries.URL_RULES)) for page_id, url in pages
    ]
    assert not runs_python(result_df)
    assert "Broadcast" not in plan(result_df)
