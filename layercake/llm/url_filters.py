"""Allow or block URLs by host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import ascii_lower, in_order, with_outputs


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sort_key(labels: Column, path: Column) -> Column:
    """Reversed host labels, then the path: every URL under a rule starts with the rule's key."""
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("."), path), "UTF-8")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule covers its host and all subdomains
    where the path starts with the rule's path; of several, the one with the longest text
    (then the longest host) wins. Without one, ``rule`` is NULL and the verdict is ``default``.

    As sort keys, rules are intervals that nest or do not meet. One sweep over rules and pages
    in key order keeps the stack of open rules: its height is the number of intervals opened
    minus those closed, and its top is the rule opened last at that height. A page takes part
    once for each host suffix as long as some rule's host.

    A NULL or malformed URL has an empty host and path. Repeated pages keep their own rows;
    of rules repeated with different verdicts the alphabetically last holds (block over
    allow). Rules with a NULL part are ignored. Input columns named like an output are replaced.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    # Label counts of the rules' hosts: a handful of numbers, however many rules there are.
    depths = sorted(r[0] for r in rules.select(F.size(_labels(F.col("host")))).distinct().collect())

    found = pages.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    found = found.select("*", F.monotonically_increasing_id().alias("id"), _labels(F.col("host")).alias("labels"))
    suffixes = F.filter(F.array(*[F.lit(d) for d in depths]).cast("array<int>"), lambda d: d <= F.size("labels"))
    asked = found.select("*", F.explode_outer(suffixes).alias("depth")).select(
        F.coalesce(_sort_key(F.slice("labels", 1, F.col("depth")), F.col("path")), F.lit(b"")).alias("key"),
        F.lit(2).alias("kind"), F.lit(0).alias("step"), F.lit(None).cast("struct<size:int,host_size:int,rule:string,verdict:string>").alias("opens"),
        F.when(F.coalesce("depth", F.lit(depths[0] if depths else 0)) == (depths[0] if depths else 0), F.col("row")).alias("row"),
        "id", "host", "path",
    )
    rule_text = F.concat("host", "path")
    opened = rules.select(
        _sort_key(_labels(F.col("host")), F.col("path")).alias("key"),
        F.struct(F.length(rule_text).alias("size"), F.length("host").alias("host_size"), rule_text.alias("rule"), "verdict").alias("opens"),
    )
    nothing = [F.lit(None).cast(asked.schema[c].dataType).alias(c) for c in ("row", "id", "host", "path")]
    opens = opened.select("key", F.lit(1).alias("kind"), F.lit(1).alias("step"), "opens", *nothing)
    # No UTF-8 text holds the byte FF, so this key follows everything that starts with the rule's.
    closes = opened.select(
        F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(0).alias("kind"), F.lit(-1).alias("step"),
        F.lit(None).cast(asked.schema["opens"].dataType).alias("opens"), *nothing)
    events = in_order(asked.unionByName(opens).unionByName(closes), "key", "kind")

    # Height of the stack at each event; what earlier partitions left open is one number each.
    order = [F.col("key"), F.col("kind"), F.col("tie")]
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left_open = events.groupBy("part").agg(F.sum("step").alias("step")).select(
        "part", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("left_open"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = events.select("*", F.sum("step").over(so_far).alias("height")).join(F.broadcast(left_open), "part").withColumn(
        "height", F.col("height") + F.col("left_open"))

    # Top of the stack: the rule opened last at this height, in this partition or an earlier one.
    at_height = Window.partitionBy("height").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inherited = height.groupBy("part", "height").agg(
        F.max(F.when(F.col("kind") == 1, F.struct("key", "opens"))).alias("last")).select(
        "part", "height", F.max("last").over(at_height)["opens"].alias("inherited"))
    same_height = Window.partitionBy("part", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = height.withColumn("top", F.last("opens", ignorenulls=True).over(same_height)).where("kind = 2").join(
        inherited, ["part", "height"], "left")
    top = F.when(F.col("height") > 0, F.coalesce("top", "inherited"))

    best = swept.groupBy("id").agg(
        F.max(top).alias("best"), F.first("row", ignorenulls=True).alias("row"), F.first("host").alias("host"), F.first("path").alias("path"))
    out = best.select(
        "row", "host", "path", F.col("best")["rule"].alias("rule"), F.coalesce(F.col("best")["verdict"], F.lit(default)).alias("verdict"))
    return with_outputs("row", out, ["host", "path", "rule", "verdict"], pages)
