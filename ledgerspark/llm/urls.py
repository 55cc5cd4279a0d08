"""URL filtering by hashed host-suffix and path-prefix expressions.

A rule matches a host, its subdomains and every path with a given prefix. This is a non-equi condition,
and testing every rule against every URL would require a cross join. Instead, each URL is expanded into
the lookup expressions that a matching rule could have. These are equi-joined to the rules on the first
four bytes of their SHA-256 digests, and only the hits are verified against the full digest.

A blocklist matches few pages in a crawl. Bloom filters rule out the rest at scan time, so neither
their expressions nor their contents are shuffled.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from ledgerspark.functions.binding import compute_once
from ledgerspark.llm.columns import nested_literal, row_as_struct
from ledgerspark.operators.joins import lookup_join, build_key_prefilter
from ledgerspark.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a short list of (verdict, host, path) tuples."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rules_array = nested_literal(
        records, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Match each page's ``url`` against ``rules`` (verdict, host, path), a table of any size.

    Adds ``host``, ``path``, the best matching ``rule`` (its host and path concatenated) and its ``verdict``,
    replacing existing columns with these names. The host runs from the first "://" to "/", "?" or "#" and is
    ASCII-lowercased; the path runs from there to "?" or "#". No other normalization is applied.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, then block over allow, then the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``. This also applies to URLs that are null or have no "://", whose host and path are empty.

    Every page is preserved, including duplicates, and either table may be empty. A rule with a null path matches
    every path. Rules with no host or with a verdict other than allow or block are ignored.
    """
    parsed_df = pages.select(
        row_as_struct(pages, ["host", "path", "rule", "verdict"]),
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    best_matches = _find_best_matching_rules(
        parsed_df.select("host", "path"), _build_rule_index(rules)
    )
    location_hash = xxhash64("host", "path")
    keyed_df = compute_once(parsed_df, location=location_hash)
    is_candidate = build_key_prefilter(
        best_matches.select(location_hash.alias("location"))
    )
    # Use a sort-merge join: matches grow with the pages, and URLs compress too well to broadcast based on file size.
    joined_df = lookup_join(
        keyed_df.where(is_candidate),
        best_matches.hint("merge"),
        ["host", "path"],
        "left",
    )
    verdict = (
        when(col("winner").isNull(), default)
        .when(col("winner.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return joined_df.unionByName(
        keyed_df.where(~is_candidate), allowMissingColumns=True
    ).select(
        "row.*",
        "host",
        "path",
        col("winner.expression").alias("rule"),
        verdict.alias("verdict"),
    )


def _find_best_matching_rules(locations: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Return each distinct (host, path) that matches a rule, with the highest-precedence rule as ``winner``."""
    candidates = (
        _build_lookup_expressions(locations, rule_index)
        .where(build_key_prefilter(rule_index.select("prefix")))
        .distinct()
    )
    return materialize(
        lookup_join(candidates, rule_index, ["prefix"])
        .select("host", "path", "expression", explode("rules").alias("rule"))
        .where(col("rule.digest") == _digest(col("expression")))
        .groupBy("host", "path")
        .agg(
            F.max(
                struct(length("expression"), "rule.blocks", "rule.labels", "expression")
            ).alias("winner")
        )
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Group valid rules by hash ``prefix``, collecting the few distinct ``rules`` that share each one."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    rule = struct(
        _digest(concat(host, path)).alias("digest"),
        (col("verdict") == BLOCK).alias("blocks"),
        _label_count(host).alias("labels"),
        length(path).alias("path_length"),
    )
    by_prefix = rules.where(is_valid).groupBy(
        _hash_prefix(concat(host, path)).alias("prefix")
    )
    return materialize(by_prefix.agg(collect_set(rule).alias("rules")))


def _build_lookup_expressions(locations: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Expand each location into one host-suffix and path-prefix expression per applicable rule shape.

    A shape is a (host label count, path length) pair. The longest rule bounds the number of shapes, and
    therefore the number of expressions, regardless of URL length.
    """
    shapes = (
        rule_index.select(inline("rules"))
        .select("labels", "path_length")
        .distinct()
        .collect()
    )
    applicable_shapes = F.filter(
        nested_literal(
            [shape.asDict() for shape in shapes],
            "array<struct<labels: int, path_length: int>>",
        ),
        lambda shape: (shape.labels <= col("host_labels"))
        & (shape.path_length <= length("path")),
    )
    expression = expr(
        "concat(substring_index(host, '.', -labels), left(path, path_length))"
    )
    return (
        locations.withColumn("host_labels", _label_count(col("host")))
        .select("host", "path", inline(applicable_shapes))
        .select("host", "path", expression.alias("expression"))
        .transform(compute_once, prefix=_hash_prefix(col("expression")))
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _label_count(host: Column) -> Column:
    return size(split(host, r"\."))


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(expression: Column) -> Column:
    return conv(substring(sha2(expression, 256), 1, 8), 16, 10).cast("long")
