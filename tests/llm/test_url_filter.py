"""Test URL rules against hand-written cases and the token index against brute-force matching."""

import random
import re

from pyspark.sql.functions import col, isnotnull, lit, when

from heliolake.llm.url_filter import (
    STANDARD_RULES,
    find_candidate_rules,
    classify_urls,
    create_rule_table,
    url_verdicts,
)
from heliolake.sql_text import load_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sample_folder

# Synthetic URLs mapped to their expected (host, path, rule, verdict, pattern).
CASES = {
    "HTTP://A.Example.ORG/en/12?#": (
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
        None,
    ),
    "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow", None),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow", None),
    "http://casino.org/": ("casino.org", "/", "org/", "allow", None),
    "http://casino.org?a=/": ("casino.org", "", None, "block", "casino"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow", None),
    "http://a.net/b.com/de/?u=http://org/": (
        "a.net",
        "/b.com/de/",
        None,
        "allow",
        None,
    ),
    "http://É.roads.net/ads": ("É.roads.net", "/ads", None, "allow", None),
    "http://adult-education.net/": (
        "adult-education.net",
        "/",
        None,
        "allow",
        "adult-education",
    ),
    "http://a.net/ADS/x/y.gif": ("a.net", "/ADS/x/y.gif", None, "block", "/ads/*.gif"),
    "casino.org/": ("", "", None, "allow", None),
    "x://com/de/"
    + "a/" * 50_000: ("com", "/de/" + "a/" * 50_000, "com/de/", "block", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
}


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_standard_rules_handle_edge_case_and_duplicate_urls(spark, either_join):
    urls_df = make_urls_df(spark, [*CASES] * 2).withColumns(
        {"rule": lit(1), "address": lit(2)}
    )
    classified_df = classify_urls(urls_df, create_rule_table(spark, STANDARD_RULES))
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "pattern"
    ).collect()
    assert (
        len(actual) == 2 * len(CASES) and {row[0]: row[1:] for row in actual} == CASES
    )
    assert collect_sorted_rows(classified_df.select("address").distinct()) == [(2,)]


def test_token_index_matches_brute_force(spark):
    rng = random.Random(1)

    def make_text(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))

    def matches(rule, url):
        boundaries = [r"\b" if char.isalnum() else "" for char in (rule[0], rule[-1])]
        return re.search(
            ".*".join(map(re.escape, rule.split("*"))).join(boundaries),
            url,
            re.IGNORECASE,
        )

    patterns = {make_text(["ab", "c", "D", "/", ".", "*", "?"], 6) for _ in range(150)}
    urls = {make_text(["ab", "C", "d", "/", ".", "?"], 9) for _ in range(400)}
    rules_df = create_rule_table(
        spark, [("url", "block", pattern) for pattern in patterns]
    )
    longest_matches = {
        url: max(
            (p for p in patterns if matches(p, url)),
            key=lambda p: (len(p), p),
            default=None,
        )
        for url in urls
    }
    assert (
        dict(
            collect_sorted_rows(
                classify_urls(make_urls_df(spark, urls), rules_df), "url", "pattern"
            )
        )
        == longest_matches
    )


def test_candidate_rules_are_joined_on_their_rarest_token(spark):
    rule_expr = "'s' || id || '.com/' AS rule"
    rules_df = spark.range(3000).selectExpr(
        "'site' AS kind", "'block' AS action", rule_expr
    )
    urls_df = spark.range(2000, 5000).selectExpr(
        "'http://s' || id || '.com/' AS address"
    )
    assert find_candidate_rules(urls_df, rules_df).count() == 1000


def test_handles_invalid_rules_and_empty_input(spark):
    rules = [("site", "allow", None), ("site", None, "org")]
    rules += [("odd", "allow", "a"), ("url", "allow", "")]
    for rules_df in (create_rule_table(spark, rules), create_rule_table(spark, [])):
        classified_df = classify_urls(
            make_urls_df(spark, ["http://a.org/"]), rules_df, default="block"
        )
        assert collect_sorted_rows(classified_df, "rule", "verdict") == [
            (None, "block")
        ]
    assert (
        classify_urls(
            make_urls_df(spark, []), create_rule_table(spark, STANDARD_RULES)
        ).count()
        == 0
    )


def test_sample_site_verdicts_match_sql(spark):
    folder = sample_folder("sf0.01")
    site_verdict = when(isnotnull("rule"), col("verdict"))
    actual_df = (
        url_verdicts(spark, folder).withColumn("verdict", site_verdict).drop("pattern")
    )
    assert_same_rows(actual_df, run_sql(load_sql("site_verdicts"), folder))
