"""Allowing and blocking web pages by rules on hosts and paths.

Every URL is expanded into its host suffixes times its path prefixes, every rule is
one such expression, and both are joined on the first 32 bits of the expression's
SHA-256. The few matches are confirmed on the full digest and on the rule's whole
path, and the longest rule wins. The work grows with the URLs, not with URLs times rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.session import configure_session

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict for each URL: that of the longest rule that fits, else ``default``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. ``rules`` has
    ``rule`` (a host, then a path from its first slash on) and ``verdict``. A rule fits
    its host and all subdomains where the URL's path starts with the rule's path; of
    equally long rules the one with the longer host wins. Returns a row per page:
    ``page_id``, ``host`` (A-Z in lower case), ``path``, ``rule`` (null if none fits)
    and ``verdict``. Null URLs and URLs without ``://`` have an empty host and path and
    get the default. Rules with a null field are ignored, repeated rules count once.
    """
    configure_session(pages.sparkSession)
    slash = F.expr("CASE WHEN instr(rule, '/') = 0 THEN length(rule) + 1 ELSE instr(rule, '/') END")
    rules = rules.where("rule is not null and verdict is not null").select("rule", "verdict").withColumn("_at", slash)
    rules = rules.select(
        "rule", "verdict",
        F.translate(F.expr("left(rule, _at - 1)"), UPPER, LOWER).alias("rule_host"),
        F.expr("substring(rule, _at)").alias("rule_path"),
    ).withColumn("folder", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0))
    # No URL needs longer expressions than the longest rule has, which bounds odd URLs with thousands of parts.
    labels, depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")))).first()
    rules = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("folder"))).withColumn("short", _short(F.col("digest")))

    pages = pages.select("page_id", F.translate(url_part(F.col("url"), 1), UPPER, LOWER).alias("host"), url_part(F.col("url"), 2).alias("path"))
    key = F.xxhash64("host", "path")
    suffixes = F.expr(f"transform(sequence(1, least({labels or 1}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))")
    prefixes = F.expr(f"transform(sequence(0, least({(depth or 1) - 1}, size(split(path, '/')) - 1)), n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))")
    expressions = (
        pages.where("host <> ''").select("page_id", "path", key.alias("_key"), F.explode(suffixes).alias("_host"), prefixes.alias("_prefixes"))
        .select("page_id", "path", "_key", "_host", F.explode("_prefixes").alias("_prefix"))
        .withColumn("_digest", _digest(F.col("_host"), F.col("_prefix")))
    )
    fits = (F.col("_digest") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    best = F.max(F.struct(F.length("rule").alias("a"), F.length("rule_host").alias("b"), "rule", "verdict")).alias("best")
    found = expressions.join(rules, _short(F.col("_digest")) == F.col("short")).where(fits).groupBy("page_id", "_key").agg(best)
    found = found.withColumnRenamed("page_id", "_page")
    return pages.join(found, F.col("page_id").eqNullSafe(F.col("_page")) & (key == F.col("_key")), "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
