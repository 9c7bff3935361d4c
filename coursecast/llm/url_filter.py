"""URL filtering by host and path rules.

A URL is expanded into expressions: each suffix of its host with each leading part
of its path that ends in a slash. Expressions meet rules in an equality join on a
few bytes of their hash; full digests and the whole path of the rule confirm a
match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.common import ascii_lower

PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join uses
RULE_SCHEMA = "host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return host, F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The leading part of a path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _up_to(text: Column, mark: str, count: Column) -> Column:
    """A text before its ``count``-th mark, or after it when counted from the end."""
    return F.call_function("substring_index", text, F.lit(mark), count)


def _leading_parts(path: Column, depth: int) -> Column:
    """The empty part and the parts of a path that end in its first ``depth`` slashes."""
    ends = F.sequence(F.lit(0), F.least(F.lit(depth), F.length(path) - F.length(F.translate(path, "/", ""))))
    return F.transform(ends, lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(_up_to(path, "/", n), F.lit("/"))))


def _host_suffixes(host: Column, labels: int) -> Column:
    """The last 1 to ``labels`` labels of a host; just the empty one for an empty host."""
    dots = F.length(host) - F.length(F.translate(host, ".", ""))
    return F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), dots + 1)), lambda n: _up_to(host, ".", -n))


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(``key``, ``host``, ``path``, ``rule``, ``verdict``) of every URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest rule wins,
    among equally long ones a blocking one. Without a rule, ``rule`` is NULL and
    the verdict is ``default``. NULL URLs have an empty host and path. Every row
    gives one row, repeated keys included: URLs are judged once each and joined
    back. No expression deeper than the deepest rule is made, since it fits none.
    """
    rules = rules.select(*(F.coalesce(F.col(c), F.lit("")).alias(f"_{c}") for c in ("host", "path", "verdict")))
    depth = rules.agg(
        F.max(F.size(F.split("_host", r"\."))), F.max(F.length("_path") - F.length(F.translate("_path", "/", "")))
    ).first()
    labels, slashes = (value or 0 for value in depth)
    host, path = host_and_path(F.col(url))
    pages = urls.select(key, host.alias("host"), path.alias("path"))
    digest = lambda a, b: F.sha2(F.concat(a, F.lit("\n"), b), 256)
    rules = rules.withColumn("_digest", digest(F.col("_host"), _folder(F.col("_path"))))
    rules = rules.withColumn("_short", F.substring("_digest", 1, PREFIX_DIGITS))
    places = pages.select("host", "path").distinct()
    expressions = places.withColumn("_suffix", F.explode(_host_suffixes(F.col("host"), max(labels, 1))))
    expressions = expressions.withColumn("_part", F.explode(_leading_parts(F.col("path"), slashes)))
    expressions = expressions.select("host", "path", digest(F.col("_suffix"), F.col("_part")).alias("_found"))
    expressions = expressions.withColumn("_short", F.substring("_found", 1, PREFIX_DIGITS))
    name = F.concat("_host", "_path")
    best = F.max_by(F.struct(name.alias("rule"), F.col("_verdict").alias("verdict")), F.struct(F.length(name), F.col("_verdict"), name))
    judged = (
        expressions.join(rules, "_short")
        .where((F.col("_found") == F.col("_digest")) & F.startswith("path", "_path"))
        .groupBy("host", "path")
        .agg(best.alias("_best"))
    )
    return pages.join(judged, ["host", "path"], "left").select(
        key, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )
