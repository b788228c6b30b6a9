"""Judging urls by host and path rules.

A url is expanded into its host suffixes and the directories above its path,
a rule into its host and the directory that holds its path.  Both meet in an
equi-join on the first digits of a digest; the full digest then confirms the
rule.  Rules are looked up, never compared one by one, so lists of millions of
rules cost one shuffle join and short lists are broadcast by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty when there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path between the host and ``?`` or ``#``; empty when there is no host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _short(text: Column) -> Column:
    return F.substring(_digest(text), 1, _PREFIX_DIGITS)


def _suffixes(host: Column, most: int) -> Column:
    """The last 1, 2, ... labels of a host, up to ``most`` of them."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.least(n, F.lit(most))),
                       lambda k: F.array_join(F.slice(labels, n - k + 1, k), "."))


def _folders(path: Column, most: int) -> Column:
    """'' and the prefixes of a path that end in its first, second, ... slash."""
    parts = F.split(path, "/")
    slashes = F.least(F.size(parts) - 1, F.lit(most))
    return F.transform(F.sequence(F.lit(0), slashes), lambda k: F.when(k == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))))


def compile_rules(rules: DataFrame) -> DataFrame:
    """Rules (rule string such as ``example.com/en/``, verdict string) with their
    digests.  Rules without a host and null rules or verdicts are left out."""
    host = F.translate(F.regexp_extract("rule", r"(?s)^([^/]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1)
    folder = F.regexp_extract(path, r"(?s)^(.*/)?", 1)
    return (rules.where((host != "") & F.col("verdict").isNotNull())
            .select("rule", "verdict", F.length(host).alias("host_length"), F.length(path).alias("path_length"),
                    F.size(F.split(host, r"\.")).alias("labels"), (F.size(F.split(path, "/")) - 1).alias("slashes"),
                    _digest(F.concat(host, path)).alias("digest"), _short(F.concat(host, folder)).alias("prefix")))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every row of ``urls`` (page_id, url) with host, path, rule and verdict.

    A rule fits its host and all subdomains when the url's path starts with
    the rule's path.  The longest fitting rule decides; among equally long
    ones the longer host, then ``block``.  Urls without a fitting rule, null
    urls included, get a null rule and the ``default`` verdict.  Repeated rows
    stay repeated, and an empty table gives an empty result.
    """
    compiled = compile_rules(rules)
    most = compiled.agg(F.max("labels"), F.max("slashes")).first()  # two numbers bound the expansion
    parts = urls.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("_row"))
    expressions = F.flatten(F.transform(_suffixes(F.col("host"), most[0] or 1), lambda suffix: F.transform(
        _folders(F.col("path"), most[1] or 0),
        lambda folder: F.struct(suffix.alias("suffix"), _short(F.concat(suffix, folder)).alias("prefix")))))
    tried = parts.withColumn("_try", F.explode(expressions)).select("*", F.col("_try.suffix"), F.col("_try.prefix"))
    fits = F.col("digest") == _digest(F.concat("suffix", F.expr("substring(path, 1, path_length)")))
    found = F.when(fits, F.struct(
        (F.col("host_length") + F.col("path_length")).alias("length"), "host_length",
        (F.col("verdict") == "block").alias("strict"), "rule", "verdict"))
    return (tried.join(compiled.drop("labels", "slashes"), "prefix", "left")
            .groupBy("_row", "page_id", "host", "path").agg(F.max(found).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
