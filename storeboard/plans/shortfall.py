"""Where revenue falls short of its targets: the fewest slices that explain most of it.

Targets and sales are summed in Spark to one row per channel, country and category.  The
number of these parts depends on how many names there are and not on the number of shops or
sales, so one task can search their combinations.
"""

from __future__ import annotations

import datetime as dt
import heapq
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.functions import periods
from storeboard.plans import planning
from storeboard.plans.kpis import real_sales

COLUMNS = ["channel", "country_code", "prod_cat"]
SLICES = "channel string, country_code string, prod_cat string, shortfall double"


def parts_of(sales: DataFrame, scenarios: DataFrame, products: DataFrame, shops: DataFrame, targets: DataFrame,
             season_weights: DataFrame, as_of: dt.date) -> DataFrame:
    """Planned minus actual revenue, year to date, of each channel, country and category."""
    period = periods.year_to_date(as_of)
    place = shops.select("shop_id", "channel", "country_code")
    daily = planning.daily_targets(targets.where((F.col("year") == as_of.year) & (F.col("measure") == "revenue")), season_weights)
    planned = daily.where(period.contains()).groupBy("shop_id").agg(F.sum("amount").alias("planned")).join(place, "shop_id") \
        .groupBy("channel", "country_code").agg(F.sum("planned").alias("planned"))
    weights = products.groupBy("prod_cat").agg(F.coalesce(F.sum("mix_weight"), F.lit(0.0)).alias("w"))
    split = weights.select("prod_cat", F.try_divide("w", weights.agg(F.sum("w")).scalar()).alias("part"))
    # One row per category on the right: as few as there are names of categories.
    planned = planned.select("channel", "country_code", "planned", F.explode(split.agg(F.collect_list(F.struct("*"))).scalar()).alias("s"))
    planned = planned.select(*COLUMNS[:2], "s.prod_cat", (F.col("planned") * F.col("s.part")).alias("shortfall"))

    per_product = real_sales(sales, scenarios, period, ["revenue"]).groupBy("shop_id", "prod_id").agg(F.sum("revenue").alias("revenue"))
    per_shop = per_product.join(products.select("prod_id", "prod_cat"), "prod_id").groupBy("shop_id", "prod_cat").agg(F.sum("revenue").alias("revenue"))
    actual = per_shop.join(place, "shop_id").groupBy(*COLUMNS).agg((-F.sum("revenue").cast("double")).alias("shortfall"))
    return planned.union(actual).groupBy(*COLUMNS).agg(F.coalesce(F.sum("shortfall"), F.lit(0.0)).alias("shortfall"))


def text_order(names: tuple) -> tuple:
    return tuple((name is None, name or "") for name in names)


def slices_of(parts: dict[tuple, float]) -> list[tuple[tuple, frozenset]]:
    """(names, parts with a shortfall) of the slices in which no part is ahead of its plan.

    A None in the names leaves a column open.  Slices that another one replaces at no loss are left out."""
    members: dict[tuple, set] = {}
    for part in parts:
        for names in product(*((name, None) for name in part)):
            members.setdefault(names, set()).add(part)
    found: dict[frozenset, tuple] = {}
    for names, inside in members.items():
        short = frozenset(p for p in inside if parts[p] > 0)
        if short and all(parts[p] >= 0 for p in inside):
            rank = (-names.count(None), text_order(names))
            if short not in found or rank < found[short][0]:
                found[short] = (rank, names)
    kept = []
    for short, (rank, names) in found.items():
        if not any(short < other and better < rank for other, (better, _) in found.items()):
            kept.append((names, short))
    return kept


def fewest_slices(parts: dict[tuple, float], share: float) -> list[tuple]:
    """The fewest slices that hold ``share`` of all shortfalls.

    Ties go to the set that holds most, to the cent, then to the one with most open columns,
    then to the first in text order.  Sets grow one slice at a time, the most promising first:
    a set is worth what it holds plus the largest gains that the slices after it could add,
    and sets that can't beat the best one are never grown."""
    wanted = share * sum(x for x in parts.values() if x > 0)
    slices = slices_of(parts)
    worth = {names: sum(parts[p] for p in short) for names, short in slices}
    slices.sort(key=lambda s: (-worth[s[0]], text_order(s[0])))
    if not slices:
        return []

    def bound(covered: frozenset, start: int, more: int) -> float:
        gains = (sum(parts[p] for p in short - covered) for _, short in slices[start:])
        return sum(heapq.nlargest(more, gains))

    for size in range(1, len(slices) + 1):
        best = None
        heap = [(-bound(frozenset(), 0, size), 0, frozenset(), (), 0.0)]
        while heap:
            limit, start, covered, chosen, held = heapq.heappop(heap)
            if -limit < wanted - 0.005 or (best is not None and round(-limit, 2) < -best[0]):
                break
            if len(chosen) == size:
                if held >= wanted - 1e-6:
                    names = [slices[i][0] for i in chosen]
                    rank = (-round(held, 2), -sum(n.count(None) for n in names), sorted(map(text_order, names)), names)
                    best = rank if best is None else min(best, rank)
                continue
            for i in range(start, len(slices) - (size - len(chosen)) + 1):
                now = covered | slices[i][1]
                value = sum(parts[p] for p in now)
                upper = value + bound(now, i + 1, size - len(chosen) - 1)
                if upper >= wanted - 0.005 and (best is None or round(upper, 2) >= -best[0]):
                    heapq.heappush(heap, (-upper, i + 1, now, (*chosen, i), value))
        if best is not None:
            return best[3]
    return []


def shortfall_slices(parts: DataFrame, share: float = 0.8) -> DataFrame:
    """The fewest combinations of channel, country and category behind ``share`` of the shortfall.

    ``parts`` comes from :func:`parts_of`.  A NULL column stands for all its values; no slice
    holds a part that is ahead of its plan.  Without any shortfall there are no rows."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        amounts = {tuple(r[:-1]): float(r[-1]) for r in rows[[*COLUMNS, "shortfall"]].itertuples(index=False)}
        found = []
        for names in fewest_slices(amounts, share):
            inside = [x for part, x in amounts.items() if all(n is None or n == p for n, p in zip(names, part))]
            found.append((*names, sum(inside)))
        return pd.DataFrame(found, columns=[*COLUMNS, "shortfall"])

    return parts.groupBy().applyInPandas(search, SLICES)
