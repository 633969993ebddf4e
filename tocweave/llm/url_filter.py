"""Allow and block rules for URLs, matched as hashed host and path expressions.

A URL is expanded into every host suffix joined with every directory prefix of
its path. A rule is found by an equality join on a short prefix of the
expression's SHA-256 digest and confirmed by the full digest, so the work per
URL does not depend on the number of rules. URLs with the same host and path are
looked up once. All steps are built-in Spark
functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_HEX_DIGITS = 8

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host with A to Z lower-cased, and its path; both empty for NULL or without ://."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _host_suffixes(host: Column, most_labels: int) -> Column:
    labels = F.split(host, r"\.")
    sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))
    return F.transform(sizes, lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _directories(path: Column, most_slashes: int) -> Column:
    """The prefixes of a path that end in a slash, and the empty one."""
    parts = F.split(path, "/")
    sizes = F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_slashes)))
    return F.transform(
        sizes, lambda n: F.when(n > 0, F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))).otherwise("")
    )


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Adds host, path, rule and verdict to every row.

    `rules` has host, path and verdict. A rule fits its host and all subdomains
    if the URL's path starts with the rule's path. The rule with the longest host
    and path together wins; on equal lengths the one with the longer host, then
    block before allow. A URL that no rule fits has a NULL rule and the default
    verdict; so has a NULL or malformed URL, whose host and path are empty.
    Rules with a NULL host count as host "", with a NULL path as path "". Repeated
    rows stay, each judged on its own, and columns that already have one of the
    four names are replaced.
    """
    rule_host = F.translate(F.coalesce("host", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rule_path = F.coalesce("path", F.lit(""))
    keyed = rules.select(
        rule_host.alias("_rule_host"),
        rule_path.alias("_rule_path"),
        F.col("verdict").alias("_rule_verdict"),
        F.sha2(F.concat(rule_host, F.lit("\n"), F.regexp_extract(rule_path, r"^(?s:.*)/", 0)), 256).alias("_digest"),
    ).withColumn("_prefix", F.substring("_digest", 1, PREFIX_HEX_DIGITS))
    # No URL needs expressions with more labels or slashes than any rule has.
    most = keyed.agg(
        F.max(F.size(F.split("_rule_host", r"\."))), F.max(F.size(F.split("_rule_path", "/")) - 1)
    ).first()

    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(url))
    parsed = urls.select(*kept, host.alias("host"), path.alias("path"))
    expressions = F.flatten(
        F.transform(
            _host_suffixes(F.col("host"), most[0] or 1),
            lambda h: F.transform(_directories(F.col("path"), most[1] or 0), lambda p: F.concat(h, F.lit("\n"), p)),
        )
    )
    looked_up = (
        parsed.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(expressions).alias("_expression"))
        .withColumn("_expression", F.sha2("_expression", 256))
        .withColumn("_short", F.substring("_expression", 1, PREFIX_HEX_DIGITS))
    )
    fits = (
        (F.col("_short") == F.col("_prefix"))
        & (F.col("_expression") == F.col("_digest"))
        & F.col("path").startswith(F.col("_rule_path"))
    )
    order = F.struct(
        (F.length("_rule_host") + F.length("_rule_path")).alias("length"),
        F.length("_rule_host").alias("host_length"),
        (F.col("_rule_verdict") == "block").alias("blocks"),
        F.concat("_rule_host", "_rule_path").alias("rule"),
        F.col("_rule_verdict").alias("verdict"),
    )
    best = looked_up.join(keyed, fits).groupBy("host", "path").agg(F.max(order).alias("_best"))
    return (
        parsed.join(best, ["host", "path"], "left")
        .select(*kept, "host", "path", "_best")
        .withColumn("rule", F.col("_best.rule"))
        .withColumn("verdict", F.coalesce("_best.verdict", F.lit(default)))
        .drop("_best")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every page's URL under RULES."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
