"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source starts with the same expected number of copies, the
source's target over its size.  The whole part is taken for sure; the fractions are
rounded against each other: of two documents one passes expected words to the other,
in a random direction with the expectation kept, until one of them is at 0 or 1.  The
other goes on to meet the next.  Groups of documents leave one open document each,
these meet in groups again, and so on up a tree of a few levels; the last open
document of a source is rounded to the nearest number.  A source thus misses its target
by half a document at most, whatever its size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard.llm.tables import store, word_count

FAN_IN = 64
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source`` and ``source_size``.

    ``share`` of the total is dealt by weight; what a source can't take, because its
    target stops at ``most`` times its size, goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("full", F.col("source_size") * F.lit(float(most))).withColumn("limit", F.col("full") / F.col("weight"))
    # Sources fill up in order of their limit per weight.  The rate left for the others rises with
    # each that is full and falls behind the first that isn't: the highest one holds for all.
    order, every = Window.orderBy("limit", "source"), Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = weighed.withColumn("own_rate", left / open_weight)
    rate = F.max("own_rate").over(every)
    return rated.withColumn("target", F.least("full", F.col("weight") * rate)).select("source", "source_size", "target")


def meet(state: Column, new: Column) -> Column:
    """Two open documents pass words until one is settled; the other stays open."""
    old = state["open"]
    a, b = old["part"], new["part"]
    ratio = new["size"] / old["size"]
    up, down = F.least(1 - a, b * ratio), F.least(a, (1 - b) * ratio)
    chance = (F.pmod(F.xxhash64(old["key"], new["key"]), F.lit(1 << 30)) + 0.5) / (1 << 30)
    rises = chance * (up + down) < down

    def after(old_settles: Column, old_value: int, new_value: int, old_part: Column, new_part: Column) -> Column:
        settled = F.when(old_settles, done(old, F.lit(old_value))).otherwise(done(new, F.lit(new_value)))
        stays = F.when(old_settles, opened(new, new_part)).otherwise(opened(old, old_part))
        return F.struct(stays.alias("open"), F.array_append(state["done"], settled).alias("done"))

    risen = after(1 - a <= b * ratio, 1, 0, a + b * ratio, b - (1 - a) / ratio)
    fallen = after(a <= (1 - b) * ratio, 0, 1, a - (1 - b) * ratio, b + a / ratio)
    return F.when(rises, risen).otherwise(fallen)


def opened(x: Column, part: Column) -> Column:
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
    return F.struct(x["key"].alias("key"), x["id"].alias("id"), x["size"].alias("size"), bounded.alias("part"))


def done(x: Column, extra: Column) -> Column:
    return F.struct(x["id"].alias("id"), extra.cast("int").alias("extra"))


def rounded(items: DataFrame, most_items: int) -> DataFrame:
    """(source, id, extra) for items (source, source_items, id, size, part): each part as 0 or 1."""
    key = F.xxhash64("id", "source")
    level = items.select("source", "source_items", F.struct(key.alias("key"), "id", F.col("size").cast("double").alias("size"), "part").alias("item"))
    settled, reach = None, 1
    for turn in range(max(1, math.ceil(math.log(max(most_items, 2), FAN_IN)))):
        reach *= FAN_IN
        groups = F.ceil(F.col("source_items") / F.lit(reach))
        met = level.groupBy("source", "source_items", F.pmod(F.xxhash64("item.key", F.lit(turn)), groups).alias("g")).agg(F.array_sort(F.collect_list("item")).alias("items"))
        nothing = F.array().cast("array<struct<id:bigint,extra:int>>")
        start = F.struct(opened(F.col("items")[0], F.col("items")[0]["part"]).alias("open"), nothing.alias("done"))
        result = F.aggregate(F.slice("items", F.lit(2), F.greatest(F.size("items") - 1, F.lit(0))), start, meet)
        met = store(met.select("source", "source_items", result.alias("x")), "rounding")
        out = met.select("source", F.explode("x.done").alias("y")).select("source", "y.*")
        settled = out if settled is None else settled.union(out)
        level = met.select("source", "source_items", F.col("x.open").alias("item"))
    last = level.select("source", "item.id", F.round("item.part").cast("int").alias("extra"))
    return settled.union(last)


def mixed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
) -> DataFrame:
    """How often each document goes into the mix.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share``
    of all words; none gets more than ``most`` times its own words.  Returns one row per
    input row: the id column, ``source``, ``size`` (words, separated by ASCII white space),
    ``source_size``, ``target`` and ``copies``.

    Null and empty texts have size 0 and are taken as often as their source's expected
    copies, rounded.  Rows that repeat an id within a source are rounded as one document.
    The same table always gives the same mix.  An empty table gives an empty result.
    """
    rows = store(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(totals, share, most, weights).withColumn("expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "targets")
    whole = F.floor("expected")
    named = targets.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"), (F.col("expected") - whole).alias("part"))
    items = rows.filter("size > 0").groupBy("source", "id").agg(F.sum("size").alias("size"))
    counts = items.groupBy("source").agg(F.count("*").alias("source_items"))
    most_items = counts.agg(F.max("source_items")).first()[0] or 0
    counted = named.join(counts, F.col("of").eqNullSafe(F.col("source"))).select("of", "part", "source_items")
    items = items.join(counted, F.col("source").eqNullSafe(F.col("of"))).filter("part > 0").select("source", "source_items", "id", "size", "part")
    extra = rounded(items, most_items).select(F.col("source").alias("s"), F.col("id").alias("i"), "extra")
    out = rows.join(named, F.col("source").eqNullSafe(F.col("of")))
    out = out.join(extra, F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i")), "left")
    copies = F.col("whole") + F.coalesce("extra", F.when(F.col("size") == 0, F.round("part")), F.lit(0))
    return out.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.cast("int").alias("copies"))
