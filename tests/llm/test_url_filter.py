"""Tests for URL rules, checked against brute-force matching. All hosts are synthetic."""

import random
import re
import time

from tests.llm.support import with_extra_columns
from tests.support import LARGE_TABLE_CONF, settings
from veilframe.llm.url_filter import (
    UrlRule,
    candidate_rules,
    find_candidate_rules,
    apply_url_rules,
    rules_to_df,
)
from veilframe.plans.shaping import create_local_df


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def fits(pattern, host, path):
    def wildcard_to_regex(part):
        return ".*".join(map(re.escape, part.split("*")))

    host_pattern, slash, rest = pattern.partition("/")
    path_regex = wildcard_to_regex(slash + rest.removesuffix("$")) + (
        r"\Z" if rest.endswith("$") else ""
    )
    return re.fullmatch(
        rf"(?s)(.*\.)?{wildcard_to_regex(host_pattern.lower())}", host
    ) and re.match(f"(?s){path_regex}", path)


def test_random_rules_match_brute_force(spark):
    rng = random.Random(2)

    def random_string(fragments, max_fragments):
        return "".join(rng.choices(fragments.split(), k=rng.randint(0, max_fragments)))

    def random_path(fragments, max_fragments):
        return rng.choice(["", "/" + random_string(fragments, max_fragments)])

    patterns = [
        random_string("a B ab . . - *", 4) + random_path("a B / . * $ + ( \\", 4)
        for _ in range(250)
    ]
    rules = [
        UrlRule(pattern, rng.choice(["allow", "block"]), rng.choice([0, 0, 1]))
        for pattern in patterns
    ]
    rules = [rule for rule in rules if rule.pattern.strip("*/")]
    host_paths = [
        (random_string("a b ab . . -", 5), random_path("a B / . $ + ( \\", 5))
        for _ in range(1500)
    ]
    host_paths += host_paths[:1] * 700
    with settings(spark, LARGE_TABLE_CONF):
        pages = make_pages_df(
            spark, [f"x://{host.upper()}{path}?a/b#a" for host, path in host_paths]
        )
        actual = sorted(
            apply_url_rules(
                pages, rules_to_df(spark, rules), default="unknown"
            ).collect()
        )
    expected = {}
    for host_path in set(host_paths):
        matches = [
            (priority, len(text), verdict, text)
            for text, verdict, priority in rules
            if fits(text, *host_path)
        ]
        expected[host_path] = max(matches, default=(0, 0, "unknown", None))[2:]
    assert [(row.host, row.path, row.verdict, row.rule) for row in actual] == [
        (*p, *expected[p]) for p in host_paths
    ]
    assert len(set(expected.values())) > 30


def test_rules_are_indexed_by_rarest_token(spark):
    addresses = create_local_df(
        spark, [[f"site{n}.example.com/news/"] for n in range(200)], "address string"
    )
    tokens = {
        "site7.example.com": "site7",
        "example.com/sport/": "sport",
        "com/spo": "com",
        "*site*": "",
    }
    index = find_candidate_rules(
        rules_to_df(spark, [UrlRule(pattern, "block") for pattern in tokens]), addresses
    )
    assert dict(index.select("pattern", "token").collect()) == tokens
    candidate_counts = dict(
        candidate_rules(addresses, index).groupBy("pattern").count().collect()
    )
    assert candidate_counts == {"site7.example.com": 1, "com/spo": 200, "*site*": 200}


def test_edge_case_urls_and_rules(spark):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/en/": ("", "", None),
        "HTTP://WWW.Example.COM/en/x?u=a://b/c": (
            "www.example.com",
            "/en/x",
            "example.com/en/",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", None),
        "http://badexample.com/en/": ("badexample.com", "/en/", None),
        "http://É.example.com#/en/": ("É.example.com", "", None),
        "http://other.org/example.com/en/": ("other.org", "/example.com/en/", None),
    }
    rules = [("example.com/en/", "block", None)] * 2 + [
        (None, "block", 9),
        ("*", None, 9),
    ]
    pages = with_extra_columns(
        make_pages_df(spark, cases), "HOST", "verdict", "_address", "token"
    )
    actual = apply_url_rules(pages.union(pages), rules_to_df(spark, rules)).collect()
    assert (
        len(actual) == 2 * len(cases)
        and {row.url: (row.host, row.path, row.rule) for row in actual} == cases
    )
    assert all(
        row.verdict == ("block" if row.rule else "allow") and row._address == "mine"
        for row in actual
    )
    assert apply_url_rules(pages.limit(0), rules_to_df(spark, rules)).collect() == []
    assert apply_url_rules(pages, rules_to_df(spark, [])).filter(
        "verdict = 'allow'"
    ).count() == len(cases)


def test_adversarial_urls_match_in_linear_time(spark):
    rules = rules_to_df(
        spark, [UrlRule("*a*a*a*a*b", "block"), UrlRule("*/*a*a*a*a*b$", "block")]
    )
    start_time = time.monotonic()
    actual = apply_url_rules(
        make_pages_df(spark, ["x://" + "a." * 100_000, "x://c/" + "a" * 200_000]), rules
    ).collect()
    assert [row.verdict for row in actual] == [
        "allow"
    ] * 2 and time.monotonic() - start_time < 60
