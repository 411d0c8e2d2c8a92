"""URL filter rules, looked up by their rarest token.

A rule is a regular expression over ``host/path`` with the literal words that any
match must contain. Running every rule on every URL would cost rules times URLs, so
each rule is filed under the one of its words that the fewest URLs contain. A URL's
words fetch the rules filed under them, and only those expressions run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hosts that are blocked for what a part of their name says.
BLOCKED_NAMES = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "torrent", "warez", "xxx")


def words(text: str) -> list[str]:
    return sorted(set(re.findall("[a-z0-9]+", text.lower())))


def prefix_rule(address: str, verdict: str) -> dict:
    """A rule for a host, its subdomains and the paths that start as ``address`` does after its first slash.

    The path must end in a slash, so that its last word is whole in every match.
    """
    host, slash, path = address.partition("/")
    if not slash or path and not path.endswith("/"):
        raise ValueError(f"a rule's path ends in a slash: {address}")
    pattern = rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}"
    return {"rule": address, "verdict": verdict, "pattern": pattern, "words": words(address), "rank": len(address)}


def name_rule(name: str, verdict: str) -> dict:
    """A rule for hosts that have ``name`` between dots and hyphens; any prefix rule outranks it."""
    return {"rule": None, "verdict": verdict, "pattern": rf"^([^/]*[.-])?{re.escape(name)}[.-][^/]*(/|$)",
            "words": words(name), "rank": 0}


def rule_table(spark: SparkSession, rules: list[dict]) -> DataFrame:
    """Rules as a table with columns ``rule``, ``verdict``, ``pattern``, ``words`` and ``rank``.

    Lists of many thousand rules are best written once and read from there.
    """
    columns = ("rule", "verdict", "pattern", "words", "rank")
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rules],
                                 "rule string, verdict string, pattern string, words array<string>, rank int")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    Of the rules that match, the one of the highest ``rank`` decides, then the
    alphabetically first ``rule`` and ``verdict``. Without any the verdict is allow. A
    URL that is null or has no ``://`` has an empty host and path, which no rule with
    words matches. Repeated rows get the same verdict. A rule without words is run
    on every URL. Only ``page_id`` and ``url`` are read.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = parsed.select("host", "path").distinct()
    address = F.concat("host", "path")
    # Every address also has the empty word, under which rules without words are filed.
    split = F.array_distinct(F.array_append(F.split(F.lower(address), "[^a-z0-9]+"), F.lit("")))
    found = places.select("host", "path", F.explode(split).alias("word"))

    filed = rules.select("*", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(""))))
                         .alias("word"))
    uses = found.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    rarest = (filed.join(uses, "word", "left").groupBy("pattern", "rule", "verdict", "rank")
              .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)), "word")).getField("word").alias("word")))

    matches = found.join(rarest, "word").filter(F.expr("concat(host, path) rlike pattern"))
    best = (matches.groupBy("host", "path")
            .agg(F.min(F.struct((-F.col("rank")).alias("order"), "rule", "verdict")).alias("best"))
            .select(F.col("host").alias("at_host"), F.col("path").alias("at_path"), "best"))
    return (parsed.join(best, (F.col("host") == F.col("at_host")) & (F.col("path") == F.col("at_path")), "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
