"""Top-down planning: annual targets spread over days, products and funnel
stages.

The seasonal model: the share of a year that falls on a day is
``M[month]/SM x W[week]/SW x D[slot]/SD``, where the week is the week of the
month (``(dom-1) div 7 + 1``) and the slot the day within that week
(``(dom-1) mod 7 + 1``), never the weekday.  Week five keeps its full weight in
``SW`` although it has at most three days, so a year's shares sum to less than
one; :func:`conserved_shares` rescales them when the plan must add up.

Scale: the calendar and the share table are bounded by the number of seasonal
profiles (a fixed-size table) times the target years times 366 days, so the
share table is broadcast.  Targets grow with the chain and stay distributed;
each target expands to its 365 or 366 days inside the broadcast join, so the
expansion runs in parallel on every partition of the target table.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.operators import stages as stage_ops
from storeboard.operators.current import current_targets

KINDS = {"month": 12, "week": 5, "slot": 7}


def calendar_of_years(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Every day of each year in ``years``: day, year, month, week, slot."""
    y = F.col(year_col)
    days = years.where(y.isNotNull()).select(y.cast("int").alias("year")).distinct().select(
        "year", F.explode(F.sequence(F.make_date(F.col("year"), F.lit(1), F.lit(1)),
                                     F.make_date(F.col("year"), F.lit(12), F.lit(31)))).alias("day")
    )
    dom = F.dayofmonth("day")
    return days.select(
        "day", "year", F.month("day").alias("month"),
        (F.floor((dom - 1) / 7) + 1).cast("int").alias("week"),
        (F.pmod(dom - 1, F.lit(7)) + 1).cast("int").alias("slot"),
    )


def plan_calendar(targets: DataFrame) -> DataFrame:
    """The planning calendar of every year named by a target row."""
    return calendar_of_years(targets.select("year"))


def seasonal_shares(calendar: DataFrame, season_weights: DataFrame) -> DataFrame:
    """``(profile, day, year, share)`` for every profile and calendar day.

    A missing weight counts as zero; a profile whose weights of one kind sum
    to zero (or are absent) gets NULL shares."""
    w = season_weights.dropDuplicates(["profile", "kind", "position"]).select("profile", "kind", "position", "weight")
    sums = w.groupBy("profile").pivot("kind", list(KINDS)).agg(F.sum("weight"))
    profiles = F.broadcast(sums.select("profile", *[F.col(k).alias(f"s_{k}") for k in KINDS]))
    grid = profiles.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    days = calendar.join(grid, "month")
    for kind, col in (("month", "month"), ("week", "week"), ("slot", "slot")):
        kw = F.broadcast(w.where(F.col("kind") == kind).select(
            "profile", F.col("position").alias(col), F.col("weight").alias(f"w_{kind}")))
        days = days.join(kw, ["profile", col], "left")
    share = F.lit(1.0)
    for kind in KINDS:
        frac = F.try_divide(F.coalesce(F.col(f"w_{kind}"), F.lit(0.0)), F.col(f"s_{kind}"))
        frac = F.when(F.col(f"s_{kind}") != 0, frac)
        share = share * frac
    return days.select("profile", "day", "year", share.alias("share"))


def conserved_shares(shares: DataFrame) -> DataFrame:
    """Shares rescaled so that each profile's shares of a year sum to one."""
    w = Window.partitionBy("profile", "year")
    total = F.sum("share").over(w)
    return shares.select("profile", "day", "year", F.when(total != 0, F.col("share") / total).alias("share_conserved"))


def daily_targets(targets: DataFrame, season_weights: DataFrame) -> DataFrame:
    """Every current target spread over the days of its year by its profile:
    ``amount = target x share`` in floating point, unrounded.

    The targets are few bytes before they are spread and some hundred times as many
    after, so they are dealt out over all tasks first."""
    cur = current_targets(targets)
    shares = seasonal_shares(plan_calendar(cur), season_weights)
    # An explicit number keeps adaptive execution from joining the small parts into one task again.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = cur.repartition(tasks, "shop_id").join(F.broadcast(shares), ["profile", "year"], "inner")
    return joined.select(
        "shop_id", "measure", "day", "target_id",
        (F.col("amount").cast("double") * F.col("share")).alias("amount"),
    )


def product_mix(daily: DataFrame, products: DataFrame, year: int, carry: list[str] = ()) -> DataFrame:
    """Chain-wide planned revenue per product and day of ``year``.

    ``R(d)`` (all shops' revenue targets of the day) has one row per day and is
    broadcast; the catalogue is spread over the cluster before each row is
    expanded over the year's days, so only the short rows are shuffled.  ``revenue = R(d) x w / sum(w)``."""
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    days = F.sequence(F.lit(start), F.lit(end))
    per_day = daily.where((F.col("measure") == "revenue") & F.col("day").between(F.lit(start), F.lit(end))) \
        .groupBy("day").agg(F.sum("amount").alias("r"))
    calendar = daily.sparkSession.range(1).select(F.explode(days).alias("day"))
    r = calendar.join(per_day, "day", "left").select("day", F.coalesce(F.col("r"), F.lit(0.0)).alias("r"))
    weight = F.coalesce(F.col("mix_weight"), F.lit(0.0))
    total = products.agg(F.sum(weight)).scalar()
    # An explicit number keeps adaptive execution from joining the small parts into one task again.
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = products.select("prod_id", weight.alias("w"), *carry).repartition(tasks, "prod_id")
    expanded = spread.select("prod_id", "w", *carry, F.explode(days).alias("day"))
    out = expanded.join(F.broadcast(r), "day")
    revenue = F.when(total != 0, F.col("r") * F.col("w") / total)
    return out.select("day", "prod_id", revenue.alias("revenue"), *carry)


def units_and_price(mix: DataFrame) -> DataFrame:
    """Planned units (``ceil`` of revenue / list price, the quotient first
    rounded to 6 places), the unit price that keeps revenue exact, and the list
    cost.  Zero revenue gives zero units and a NULL price."""
    lp = F.col("list_price").cast("double")
    ok = lp.isNotNull() & (lp != 0) & F.col("revenue").isNotNull()
    units = F.when(ok, F.ceil(F.round(F.col("revenue") / lp, 6))).cast("long")
    return mix.select("day", "prod_id", "revenue", units.alias("units"), "list_cost") \
        .select("day", "prod_id", "revenue", "units",
                F.when(F.col("units") != 0, F.col("revenue") / F.col("units")).alias("price"),
                F.col("list_cost").alias("cost"))


def whole_units(mix: DataFrame) -> DataFrame:
    """Whole units per product and day that add up to the product's rounded year total.

    ``mix`` has ``day``, ``prod_id``, ``revenue`` and ``list_price``.  Each day's units are
    rounded down, and the units missing from the year go to the days with the largest
    remainders, the earlier first.  Without a price or revenue units are NULL."""
    price = F.col("list_price").cast("double")
    exact = F.when(price != 0, F.round(F.col("revenue") / price, 6)).cast("decimal(28,6)")
    rows = mix.select("day", "prod_id", exact.alias("exact")).withColumn("whole", F.floor("exact"))
    of_product = Window.partitionBy("prod_id")
    missing = F.round(F.sum("exact").over(of_product), 0) - F.sum("whole").over(of_product)
    rank = F.row_number().over(of_product.orderBy((F.col("exact") - F.col("whole")).desc_nulls_last(), "day"))
    units = F.col("whole") + F.when(rank <= missing, 1).otherwise(0)
    return rows.select("day", "prod_id", units.cast("long").alias("units"))


def round_half_up(x: Column) -> Column:
    """Nearest integer, halves up, after a 6-place guard against float noise."""
    return F.floor(F.round(x, 6) + F.lit(0.5)).cast("long")


def plan_funnel(daily: DataFrame, funnel_stages: DataFrame) -> DataFrame:
    """Daily visit targets carried through the stage tree, one column per
    site counter; a stage the tree does not name stays NULL."""
    stages = stage_ops.read_stages(funnel_stages)
    visits = daily.where(F.col("measure") == "visits").select("shop_id", "day", F.col("amount").alias("_v"))
    exprs = stage_ops.projected_stages(F.col("_v"), stages)
    cols = [
        (round_half_up(exprs[c]) if c in exprs else F.lit(None).cast("long")).alias(c)
        for c in schemas.SITE_COUNTERS
    ]
    return visits.select("shop_id", "day", *cols)


def reforecast_remaining(targets: DataFrame, season_weights: DataFrame, actual_by_shop: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """What is left of each shop's revenue target of T's year, after actual
    revenue to T, spread over the days after T by the target's profile."""
    year = as_of.year
    cur = current_targets(targets).where((F.col("year") == year) & (F.col("measure") == "revenue"))
    cal = calendar_of_years(cur.sparkSession.range(1).select(F.lit(year).alias("year")))
    rest = seasonal_shares(cal, season_weights).where(F.col("day") > F.lit(as_of))
    w = Window.partitionBy("profile")
    rest = rest.select("profile", "day", F.when(F.sum("share").over(w) != 0,
                                                F.col("share") / F.sum("share").over(w)).alias("frac"))
    left = cur.join(actual_by_shop, "shop_id", "left").select(
        "shop_id", "profile",
        (F.col("amount").cast("double") - F.coalesce(F.col("actual").cast("double"), F.lit(0.0))).alias("remaining"),
    )
    out = left.join(F.broadcast(rest), "profile")
    return out.select("shop_id", "day", (F.col("remaining") * F.col("frac")).alias("amount"))


def shop_products_monthly(targets: DataFrame, season_weights: DataFrame, products: DataFrame,
                          sold: DataFrame, year: int) -> DataFrame:
    """Planned revenue and units per shop, product and month of ``year``.

    ``sold`` holds each shop's revenue per product (``shop_id``, ``prod_id``,
    ``sold``) of the year before.  Its positive rows are the shop's mix, by which
    the seasonal amount of each month is split; a shop without one has no rows."""
    calendar = calendar_of_years(targets.sparkSession.range(1).select(F.lit(year).alias("year")))
    shares = seasonal_shares(calendar, season_weights).groupBy("profile", F.trunc("day", "month").alias("month")).agg(
        F.sum("share").alias("share"))
    target = current_targets(targets.where((F.col("year") == year) & (F.col("measure") == "revenue")))
    mix = sold.where(F.col("sold") > 0)
    total = mix.groupBy("shop_id").agg(F.sum("sold").alias("total"))
    plan = target.join(total, "shop_id").select("shop_id", "profile", "amount", "total")
    priced = mix.join(products.select("prod_id", "list_price"), "prod_id", "left")
    rows = priced.join(plan, "shop_id").join(F.broadcast(shares), "profile")  # twelve rows a profile
    amount = F.col("amount").cast("double") * F.col("share")
    revenue = amount * F.col("sold").cast("double") / F.col("total").cast("double")
    price = F.col("list_price").cast("double")
    units = F.when(price != 0, F.ceil(F.round(F.col("revenue") / price, 6))).cast("long")
    return rows.select("shop_id", "month", "prod_id", revenue.alias("revenue"), "list_price") \
        .select("shop_id", "month", "prod_id", "revenue", units.alias("units"))


#: Totals with negative days may have no fit; this many rounds tell.
MOST_ROUNDS = 20_000


def fitted_weights(days: pd.DataFrame) -> pd.DataFrame:
    """Month, week and slot weights whose products reproduce the totals of ``days``.

    ``days`` has one profile's revenue of every day of a year.  The weights of each
    kind in turn are scaled to their totals until all of them fit (iterative
    proportional fitting).  They are NULL if any total isn't positive.  Raises a ValueError
    if the totals have no fit."""
    places = {kind: days[kind].to_numpy() - 1 for kind in KINDS}
    amounts = days["amount"].to_numpy(dtype=float)
    totals = {kind: np.bincount(places[kind], amounts, size) for kind, size in KINDS.items()}
    weights = {kind: np.full(size, np.nan) for kind, size in KINDS.items()}
    if all((t > 0).all() for t in totals.values()):
        weights = {kind: np.ones(size) for kind, size in KINDS.items()}
        for _ in range(MOST_ROUNDS):
            off = 0.0
            for kind, size in KINDS.items():
                fitted = np.prod([weights[k][places[k]] for k in KINDS], axis=0)
                scale = totals[kind] / np.bincount(places[kind], fitted, size)
                weights[kind] *= scale
                off = max(off, np.abs(scale - 1).max())
            if off < 1e-13:
                break
        else:
            raise ValueError(f"no weights fit the revenue of profile {days['profile'].iloc[0]}")
    return pd.DataFrame([
        (days["profile"].iloc[0], kind, i + 1, None if np.isnan(w) else w / weights[kind].sum())
        for kind in KINDS for i, w in enumerate(weights[kind])
    ], columns=["profile", "kind", "position", "learned"])


def season_weights_from_actuals(targets: DataFrame, season_weights: DataFrame, revenue: DataFrame, year: int) -> DataFrame:
    """Seasonal weights learned from the actual revenue of ``year``, beside the planned ones.

    ``revenue`` holds actual revenue per shop and day (``shop_id``, ``day``,
    ``revenue``).  Shops are summed by the profile of their revenue target first, so
    a profile's model is fitted to one row per day."""
    target = current_targets(targets.where((F.col("year") == year) & (F.col("measure") == "revenue")))
    profiles = target.select("profile", "year").distinct()
    per_day = revenue.join(target.select("shop_id", "profile"), "shop_id").groupBy("profile", "day").agg(
        F.sum("revenue").cast("double").alias("revenue"))
    calendar = calendar_of_years(targets.sparkSession.range(1).select(F.lit(year).alias("year")))
    days = profiles.join(F.broadcast(calendar), "year").join(per_day, ["profile", "day"], "left").select(
        "profile", *KINDS, F.coalesce("revenue", F.lit(0.0)).alias("amount"))
    learned = days.groupBy("profile").applyInPandas(fitted_weights, "profile string, kind string, position int, learned double")
    planned = season_weights.dropDuplicates(["profile", "kind", "position"])
    sums = planned.groupBy("profile", "kind").agg(F.sum("weight").alias("total"))
    both = learned.join(F.broadcast(planned.select("profile", "kind", "position", "weight")), ["profile", "kind", "position"], "left") \
        .join(F.broadcast(sums), ["profile", "kind"], "left")
    share = F.when(F.col("total") != 0, F.coalesce("weight", F.lit(0.0)) / F.col("total"))
    return both.select("profile", "kind", "position", "learned", share.alias("planned"))
