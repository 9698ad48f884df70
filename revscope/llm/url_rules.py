"""Allow and block rules for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import store

#: Hexadecimal digits of a digest that the first, cheap comparison uses.
SHORT_DIGITS = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], default: str = "allow") -> DataFrame:
    """Give every row of ``pages`` the most specific rule that fits its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. The longest rule
    (host and path together) wins; of equally long ones the longer host, then block.
    Each URL is expanded into its host suffixes joined with the path prefixes whose
    lengths occur among the rules. These meet the rules on a short digest, and the
    full digest confirms the match.

    Returns the ``keep`` columns, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits), one row per input row. Null URLs and an
    empty rule table are fine; rules with a null host or path never fit.
    """
    rules = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict"
    ).where("rule is not null")
    # at most one value per possible path length, however many rules there are
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())
    rules = rules.select("*", F.sha2("rule", 256).alias("digest")).withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    rules = store(rules, "url-rules")  # Spark then knows their size, and moves no URL when they are few

    host, path = split_url(F.col("url"))
    urls = pages.select(*keep, host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("_row"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    asked = urls.select("*", F.explode_outer(expressions).alias("_expression"))
    asked = asked.select("*", F.sha2("_expression", 256).alias("_digest"))
    best = F.max(F.when(F.col("_digest") == F.col("digest"), F.struct(
        (F.col("host_length") + F.col("path_length")).alias("length"), "host_length", F.col("r.verdict").alias("verdict"), "rule")))
    judged = (
        asked.alias("u").join(rules.alias("r"), F.substring("_digest", 1, SHORT_DIGITS) == F.col("short"), "left")
        .groupBy("_row", *[F.col(f"u.{c}") for c in [*keep, "host", "path"]]).agg(best.alias("best"))
    )
    return judged.select(*keep, "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
