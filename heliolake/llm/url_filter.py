"""URL filtering with arbitrarily large sets of allow and block rules.

Evaluating every rule's regex against every URL would not scale. Instead, an inverted index keys each
rule by one token that any matching URL must contain, choosing the least frequent among the URLs.
Each URL is then tested only against the rules indexed by its tokens.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    format_string,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from heliolake.functions.literals import typed_literal
from heliolake.llm.frames import pack_rows, read_corpus, unpack_rows
from heliolake.operators.joins import lookup_join
from heliolake.sources.scratch import materialize

# The standard rules, as (kind, action, rule). Individually reviewed sites come first.
SITE_RULES = [
    ("site", "allow", "org/"),
    ("site", "block", "example.org/es/"),
    ("site", "block", "example.org/en/1"),
    ("site", "allow", "com/fr/"),
    ("site", "block", "com/de/"),
]
# Keywords in the hostnames of gambling, drug, adult, spam and advertising sites.
_BLOCKED_HOST_KEYWORDS = (
    """bets betting casino casinos poker slots pills viagra adult porn xxx
    spam phishing malware warez ads adserver doubleclick tracker""".split()
)
# Patterns for URLs with no prose content.
_BLOCKED_URL_PATTERNS = (
    "/wp-admin/ /wp-login.php /cgi-bin/ /ads/*.gif add-to-cart= phpsessid=".split()
)
STANDARD_RULES = [
    *SITE_RULES,
    *[("host", "block", keyword) for keyword in _BLOCKED_HOST_KEYWORDS],
    ("host", "allow", "adult-education"),
    *[("url", "block", pattern) for pattern in _BLOCKED_URL_PATTERNS],
]

_TOKEN_PATTERN = "[a-z0-9]+"
# Excludes tokens adjacent to a wildcard, which may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![a-z0-9*])[a-z0-9]++(?![*])"
# Every URL has this token, so a rule with no other token is evaluated against all URLs.
_CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of rules. Read large rule sets from files instead."""
    records = [dict(zip(("kind", "action", "rule"), rule)) for rule in rules]
    rules_literal = typed_literal(
        records, "array<struct<kind: string, action: string, rule: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rules_literal))


def classify_urls(
    df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, ``verdict`` and the applied ``rule`` or ``pattern``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to ``?`` or ``#``. Both are empty without ``://``, and a null URL is treated as empty.

    Each row of ``rules_df`` has an ``action`` (allow or block), a ``rule`` and its ``kind``:

    - ``site``: a host, including its subdomains, followed by a path prefix.
    - ``host`` or ``url``: a case-insensitive pattern matched anywhere in the host or URL. A match
      cannot start or end inside an alphanumeric token, except at a ``*`` wildcard.

    Site rules take precedence over patterns, then longer rules over shorter, then block over allow.
    If nothing matches, the verdict is ``default``. Rules with a null or unknown field are ignored.
    Each distinct URL is evaluated once, and all input rows are preserved.
    """
    packed_df = pack_rows(df, address=coalesce("url", lit("")))
    urls_df = materialize(packed_df.select("address").distinct())
    candidates_df = find_candidate_rules(urls_df, rules_df).withColumns(
        _parse_url(col("address"))
    )
    match_target = (
        "CASE kind WHEN 'site' THEN host || path WHEN 'host' THEN host ELSE address END"
    )
    precedence = (
        "struct(kind = 'site' AS is_site, length(rule) AS length, action, rule)"
    )
    best_matches_df = (
        candidates_df.filter(regexp_instr(expr(match_target), col("regex")) > 0)
        .groupBy("address")
        .agg(F.max(expr(precedence)).alias("winner"))
    )
    best_match = col("winner")
    return unpack_rows(
        lookup_join(packed_df, materialize(best_matches_df), ["address"], "left"),
        *[part.alias(name) for name, part in _parse_url(col("address")).items()],
        when(best_match["is_site"], best_match["rule"]).alias("rule"),
        coalesce(best_match["action"], lit(default)).alias("verdict"),
        when(~best_match["is_site"], best_match["rule"]).alias("pattern"),
    )


def find_candidate_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each ``address`` in a materialized DataFrame to the rules indexed by its tokens."""
    url_tokens_df = urls_df.withColumn(
        "token", explode(_tokenize(col("address"), _TOKEN_PATTERN))
    )
    rule_tokens_df = materialize(
        _compile_rules(rules_df).withColumn("token", explode("tokens")).drop("tokens")
    )
    rule_counts_df = materialize(
        rule_tokens_df.groupBy("token").agg(count("*").alias("n_rules"))
    )
    url_counts_df = (
        lookup_join(url_tokens_df, rule_counts_df, ["token"], "semi")
        .groupBy("token")
        .count()
    )
    token_stats_df = materialize(
        rule_counts_df.join(url_counts_df, "token", "left").fillna({"count": 0})
    )
    selectivity_key = struct("count", "n_rules", -length("token"), "token")
    index_df = (
        lookup_join(rule_tokens_df, token_stats_df, ["token"])
        .groupBy("kind", "action", "rule", "regex")
        .agg(min_by("token", selectivity_key).alias("token"))
    )
    return lookup_join(url_tokens_df, materialize(index_df), ["token"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the standard rules."""
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, create_rule_table(spark, STANDARD_RULES)).drop("url")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_url(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _tokenize(text: Column, pattern: str) -> Column:
    tokens = regexp_extract_all(_ascii_lower(text), lit(pattern), 0)
    return array_union(tokens, array(lit(_CATCH_ALL_TOKEN)))


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Return each distinct valid rule with its ``regex`` and the ``tokens`` a match must contain."""

    def escape_regex(text: Column) -> Column:
        return regexp_replace(text, r"\p{Punct}", r"\\$0")

    def build_boundary(condition_regex: str, lookaround: str) -> Column:
        return when(rule.rlike(condition_regex), lookaround).otherwise("")

    rule = col("rule")
    is_site = col("kind") == "site"
    site_parts = _parse_url(concat(lit("://"), rule))
    site_regex = format_string(
        r"\A([^/]*\.)?%s(?![^/])%s", *map(escape_regex, site_parts.values())
    )
    pattern_regex = concat(
        lit("(?is)"),
        build_boundary(r"\A\p{Alnum}", r"(?<!\p{Alnum})"),
        replace(escape_regex(rule), lit(r"\*"), lit(".*")),
        build_boundary(r"\p{Alnum}\z", r"(?!\p{Alnum})"),
    )
    has_path_prefix = is_site & (site_parts["path"] != "")
    wildcard_pattern = when(
        has_path_prefix, concat(*site_parts.values(), lit("*"))
    ).otherwise(rule)
    is_valid = "kind IN ('site', 'host', 'url') AND action IN ('allow', 'block') AND rule != ''"
    return (
        rules_df.select("kind", "action", "rule")
        .filter(is_valid)
        .distinct()
        .withColumn("regex", when(is_site, site_regex).otherwise(pattern_regex))
        .withColumn("tokens", _tokenize(wildcard_pattern, _WHOLE_TOKEN_PATTERN))
    )
