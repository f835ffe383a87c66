"""Allow and block rules over hosts and paths.

A rule such as ``example.net/en/`` holds for a host, its subdomains and every
path that starts with its own.  Each URL is expanded into the expressions that
a rule could have: ends of the host, each with beginnings of the path.  They
meet the rules in an equi-join on a short hash prefix, so a list of millions of
rules works as well as one of four; the full digest then confirms a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host ends of up to ``labels`` labels, each with the path up to each of its first ``folders`` slashes."""
    names, steps = F.split(host, r"\."), F.split(path, "/")
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda k: F.array_join(F.slice(names, F.size(names) - k + 1, k), "."),
    )
    starts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(folders))),
        lambda k: F.concat(F.array_join(F.slice(steps, F.lit(1), k), "/"), F.lit("/")),
    )
    return F.flatten(F.transform(ends, lambda e: F.transform(starts, lambda s: F.concat(e, s))))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The host, path, deciding rule and verdict of every page.

    ``rules`` has ``rule`` (a host and a path that ends in a slash) and
    ``verdict`` (``allow`` or ``block``).  The longest fitting rule decides;
    of equally long ones that with the longer host, then ``block``.  A page
    that no rule fits is allowed, as is one with a null url or none with
    ``://``, whose host and path are empty.  One row per input row; repeated
    urls are judged once; other columns are ignored.
    """
    host_part = F.substring_index("rule", "/", 1)
    size = rules.select(
        F.coalesce(F.max(F.size(F.split(host_part, r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule", "/")) - 1), F.lit(0)).alias("folders"),
        F.coalesce(F.bool_and(F.col("rule").endswith("/")), F.lit(True)).alias("whole"),
    ).first()
    if not size.whole:
        raise ValueError("every rule must end in a slash")
    known = rules.select(
        F.sha2("rule", 256).alias("full"),
        F.struct(F.length("rule"), F.length(host_part), F.col("verdict") == "block", "rule", "verdict").alias("found"),
    ).withColumn("prefix", F.substring("full", 1, 8))

    read = pages.select("page_id", "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    urls = read.where("host != '' and path != ''").select("url", "host", "path").distinct()
    if size.labels:
        asked = urls.select("url", F.explode(_expressions(F.col("host"), F.col("path"), size.labels, size.folders)).alias("e"))
    else:
        asked = urls.select("url", F.lit("").alias("e"))
    asked = asked.select("url", F.sha2("e", 256).alias("digest")).withColumn("start", F.substring("digest", 1, 8))
    fits = asked.join(known, (F.col("start") == F.col("prefix")) & (F.col("digest") == F.col("full")))
    best = fits.groupBy("url").agg(F.max("found").alias("best"))
    return read.join(best, "url", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
