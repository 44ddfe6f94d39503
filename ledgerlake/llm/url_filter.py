"""URL allow and block rules, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8  # hex digits that the equi-join compares before the full digest


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without a ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """A path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _pieces(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark))) + 1


def _suffixes(host: Column, deepest: int) -> Column:
    """The host and its parent domains, down to ``deepest`` labels."""
    return F.transform(F.sequence(F.lit(1), F.lit(deepest)), lambda i: F.call_function("substring_index", host, F.lit("."), -i))


def _prefixes(path: Column, deepest: int) -> Column:
    """The folders that hold the path, down to ``deepest`` slashes, and the empty prefix."""
    upto = lambda i: F.concat(F.call_function("substring_index", path, F.lit("/"), i), F.lit("/"))
    cut = F.transform(F.sequence(F.lit(1), F.lit(deepest)), upto)
    return F.array_append(F.filter(cut, lambda x: F.startswith(path, x)), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give each page the verdict of the longest rule that fits its url.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains when
    the url's path starts with the rule's.  Of rules of equal length ``block`` wins; a url
    that no rule fits, a null one included, gets ``default`` and a null rule.  Each url is
    expanded to the depth of the deepest rule only, since nothing deeper can match.
    Returns one row per row of ``pages``: page_id, host, path, rule, verdict.
    """
    keyed = rules.select(
        F.lower("host").alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    ).withColumn("rule_digest", F.sha2(F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path"))), 256))
    labels, slashes = keyed.agg(F.max(_pieces(F.col("rule_host"), ".")), F.max(_pieces(F.col("rule_path"), "/"))).first()

    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    places = rows.select("host", "path").distinct()
    expressions = (
        places.withColumn("suffix", F.explode(F.array_distinct(_suffixes(F.col("host"), labels or 1))))
        .withColumn("prefix", F.explode(F.array_distinct(_prefixes(F.col("path"), slashes or 1))))
        .withColumn("digest", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256))
    )
    short = lambda name: F.substring(name, 1, HASH_PREFIX)
    fits = expressions.join(keyed, short("digest") == short("rule_digest")).filter(
        (F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path"))
    )
    name = F.concat("rule_host", "rule_path")
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length(name).alias("length"), F.col("rule_verdict").alias("verdict"), name.alias("rule"))).alias("best")
    )
    return rows.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
