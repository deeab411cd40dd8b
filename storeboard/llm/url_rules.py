"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the beginning of a path; it holds for the host and all its
subdomains.  A URL is looked up once for each of its host's domains.  With the labels of
the host reversed and the path behind it, rules and lookups become keys in one order, in
which a rule covers the interval of all keys that begin with its own.

Rules and lookups are sorted together and swept in that order.  Intervals nest, so the
rules open at a place form a stack.  A running sum of opened and closed intervals is its
height, and the rule on top is the last one that was opened at this height.

The order is cut into ranges of about equal size, which are swept in parallel.  Rules that
were opened before a range and still hold at its beginning are found by the prefixes of
its first key and join its stack.  So a host with very many pages or rules is spread over
as many tasks as it fills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard.llm.tables import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: No UTF-8 text holds this byte, so it ends an interval behind every longer key.
END = b"\xff"
OPEN, LOOKUP, CLOSE = 0, 1, 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z as a-z) and the path of a URL; both are empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def range_key(host: Column, path: Column) -> Column:
    """Reversed labels of the host, a slash that no host holds, and the path, as bytes."""
    return F.concat_ws("/", F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), path).cast("binary")


def domains(host: Column) -> Column:
    """The host and each of its parent domains."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def innermost(lookups: DataFrame, rules: DataFrame) -> DataFrame:
    """Lookups that a rule covers, with the longest such rule.

    ``lookups`` has the columns ``key``, ``host`` and ``path``; ``rules`` has ``key`` and
    ``rule``, each key once.
    """
    nothing, none = F.lit(None).cast(rules.schema["rule"].dataType), F.lit(None).cast("string")
    rows = lookups.select("key", F.lit(LOOKUP).alias("kind"), "host", "path", nothing.alias("rule"))
    rows = rows.union(rules.select("key", F.lit(OPEN), none, none, "rule"))
    rows = rows.union(rules.select(F.concat("key", F.lit(END)), F.lit(CLOSE), none, none, nothing))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The host splits a key that very many hosts look up, such as the front page of a top-level domain.
    dealt = store(rows.repartitionByRange(parts, "key", "kind", "host").withColumn("part", F.spark_partition_id()), "url_ranges")

    first = dealt.groupBy("part").agg(F.min("key").alias("first"))
    opened = dealt.filter(F.col("kind") == OPEN).select("key", "rule", F.col("part").alias("opened_in"))
    lengths = opened.agg(F.collect_set(F.length("key"))).scalar()  # no more than the longest rule has bytes
    prefixes = first.select("part", "first", F.explode(lengths).alias("n")).filter(F.length("first") >= F.col("n"))
    prefixes = prefixes.select("part", F.substring("first", F.lit(1), F.col("n")).alias("key"))
    carried = prefixes.join(opened, "key").filter("opened_in < part").select("key", F.lit(OPEN).alias("kind"), none.alias("host"), none.alias("path"), "rule", "part")

    sweep = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    change = F.when(F.col("kind") == OPEN, 1).when(F.col("kind") == CLOSE, -1).otherwise(0)
    stack = dealt.union(carried).withColumn("height", F.sum(change).over(sweep))
    level = Window.partitionBy("part", "height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    top = stack.withColumn("rule", F.last("rule", ignorenulls=True).over(level))
    return top.filter((F.col("kind") == LOOKUP) & (F.col("height") > 0)).select("host", "path", "rule")


def judged(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits the URLs of its
    host and of all subdomains whose path begins with the rule's.  The longest fitting rule
    (host and path together, then host) decides and is returned as ``rule``; without one
    ``rule`` is null and the verdict is ``default``.

    A null URL and one without ``://`` have an empty host and path, which no rule fits.
    Repeated rows are judged alike.  Of rules that are equal but for their verdict, ``block``
    wins.  Rules with a null column or an empty host are left out.  Without rules every row
    gets the default; an empty table gives an empty result.  Input columns that are named
    like a new one are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule_host = F.translate("host", UPPER, LOWER)
    rules = rules.filter("host <> '' and path is not null and verdict is not null").groupBy(rule_host.alias("host"), "path")
    rules = rules.agg(F.min_by("verdict", F.col("verdict") != "block").alias("verdict")).select(
        range_key(F.col("host"), F.col("path")).alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"), "verdict",
        ).alias("rule"),
    )
    urls = rows.select("host", "path").distinct().filter("host <> ''")
    lookups = urls.select("host", "path", F.explode(domains(F.col("host"))).alias("domain"))
    lookups = lookups.select("host", "path", range_key(F.col("domain"), F.col("path")).alias("key"))
    found = innermost(lookups, rules).groupBy("host", "path").agg(F.max("rule").alias("found"))
    found = found.select(F.col("host").alias("found_host"), F.col("path").alias("found_path"), "found.rule", "found.verdict")
    both = rows.join(found, (F.col("host") == F.col("found_host")) & (F.col("path") == F.col("found_path")), "left")
    return both.select(*[F.col(f"`{c}`") for c in kept], "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
