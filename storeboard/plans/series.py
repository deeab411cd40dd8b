"""Each shop's daily revenue as a series: forecasts, level shifts and missing days.

Facts are summed per shop and day first.  A series has a row per day, so it fits into one
task however many products a shop sells; the shops are spread over the cluster.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.operators.current import current_sales, scenario_rows
from storeboard.plans.kpis import REAL

WEEK = 7


def revenue_series(sales: DataFrame, scenarios: DataFrame, as_of: dt.date) -> DataFrame:
    """(shop_id, day, revenue) of actual sales up to ``as_of``; days without revenue count as 0."""
    rows = current_sales(sales.select(*schemas.SALES_KEY, "loaded_at", "batch_id", "revenue"),
                         where=F.col("day") <= F.lit(as_of), scenarios=scenario_rows(scenarios, REAL))
    return rows.groupBy("shop_id", "day").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))


def filled(days: pd.DataFrame, as_of: dt.date) -> tuple[dt.date, np.ndarray]:
    """The first day of a shop's series and its revenue of every day from there to ``as_of``."""
    first = min(days["day"])
    values = np.zeros((as_of - first).days + 1)
    values[[(day - first).days for day in days["day"]]] = days["revenue"]
    return first, values


def seasonal_forecast(values: np.ndarray, ahead: int, weight: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """(forecast, band) of the ``ahead`` days after a series with a weekly season.

    Level and season follow each day's error by ``weight`` (exponential smoothing).  The band is
    the root mean square error of all forecasts made equally far ahead within the series."""
    n = len(values)
    levels, seasons = np.zeros(n), np.zeros((n, WEEK))
    level = values[:WEEK].mean()
    season = values[:WEEK] - level
    levels[WEEK - 1], seasons[WEEK - 1] = level, season
    for t in range(WEEK, n):
        error = values[t] - level - season[t % WEEK]
        level += weight * error
        season[t % WEEK] += weight * error
        levels[t], seasons[t] = level, season
    forecast, band = np.zeros(ahead), np.full(ahead, np.nan)
    for h in range(1, ahead + 1):
        forecast[h - 1] = level + season[(n - 1 + h) % WEEK]
        made = np.arange(WEEK - 1, n - h)
        if len(made):
            errors = values[made + h] - levels[made] - seasons[made, (made + h) % WEEK]
            band[h - 1] = np.sqrt(np.mean(errors**2))
    return forecast, band


def shop_revenue_forecast(sales: DataFrame, scenarios: DataFrame, as_of: dt.date, ahead: int = 30) -> DataFrame:
    """Each shop's daily revenue for the next ``ahead`` days with an error band from past forecasts."""
    def forecast(days: pd.DataFrame) -> pd.DataFrame:
        _, values = filled(days, as_of)
        if len(values) < WEEK:
            return pd.DataFrame([], columns=["shop_id", "day", "forecast", "band"])
        expected, band = seasonal_forecast(values, ahead)
        coming = [as_of + dt.timedelta(days=h) for h in range(1, ahead + 1)]
        return pd.DataFrame({"shop_id": days["shop_id"].iloc[0], "day": coming, "forecast": expected, "band": band})

    rows = revenue_series(sales, scenarios, as_of).groupBy("shop_id").applyInPandas(forecast, "shop_id long, day date, forecast double, band double")
    band = F.nanvl("band", F.lit(None).cast("double"))
    return rows.select("shop_id", "day", "forecast", band.alias("band"), (F.col("forecast") - band).alias("low"), (F.col("forecast") + band).alias("high"))


def level_runs(values: np.ndarray, least: int = 14) -> list[tuple[int, int]]:
    """Runs (begin, end) of at least ``least`` days in which the values keep a level.

    The runs have the least sum of squared distances from their means plus a price for each
    run, which grows with the noise from day to day.  Ties go to fewer runs."""
    n = len(values)
    if n < 2 * least:
        return [(0, n)]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    price += 1e-9 * squares[-1]  # above rounding errors, so that equal costs go to fewer runs
    cost, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(least, n + 1):
        begin = np.arange(end - least + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + spread + price
        cut[end] = int(np.argmin(total))
        cost[end] = total[cut[end]]
    runs, end = [], n
    while end:
        runs.append((int(cut[end]), end))
        end = int(cut[end])
    return runs[::-1]


def shop_revenue_levels(sales: DataFrame, scenarios: DataFrame, as_of: dt.date) -> DataFrame:
    """The stretches of days in which each shop's daily revenue kept a level, and each shift between them."""
    def levels(days: pd.DataFrame) -> pd.DataFrame:
        first, values = filled(days, as_of)
        rows, before = [], None
        for begin, end in level_runs(values):
            level = float(values[begin:end].mean())
            rows.append((days["shop_id"].iloc[0], first + dt.timedelta(days=begin), first + dt.timedelta(days=end - 1),
                         level, None if before is None else level - before))
            before = level
        return pd.DataFrame(rows, columns=["shop_id", "first_day", "last_day", "level", "shift"]).astype({"shift": "float64"})

    found = revenue_series(sales, scenarios, as_of).groupBy("shop_id").applyInPandas(
        levels, "shop_id long, first_day date, last_day date, level double, shift double")
    return found.withColumn("shift", F.nanvl("shift", F.lit(None).cast("double")))


def delivery_gaps(sales: DataFrame, scenarios: DataFrame, shops: DataFrame, as_of: dt.date) -> DataFrame:
    """Unbroken runs of days on which an open shop has no actual sales row.

    Only days from the first actual row of any shop on are looked at.  Each shop's days with
    sales are compared with the next one, so no day without sales is ever listed."""
    real = sales.where(F.col("day") <= F.lit(as_of)).join(F.broadcast(scenario_rows(scenarios, REAL)), "metric_id", "left_semi")
    delivered = real.select("shop_id", "day").distinct()
    start = F.greatest("opened_on", real.agg(F.min("day")).scalar())
    open_days = shops.select("shop_id", start.alias("start"), F.least("closed_on", F.lit(as_of)).alias("end"))
    open_days = open_days.where((F.col("start") <= F.col("end")) & real.agg(F.min("day")).scalar().isNotNull())
    seen = delivered.join(open_days, "shop_id").where(F.col("day").between(F.col("start"), F.col("end"))).select("shop_id", "day")
    edges = open_days.select("shop_id", F.explode(F.array(F.date_sub("start", 1), F.date_add("end", 1))).alias("day"))
    before = F.lag("day").over(Window.partitionBy("shop_id").orderBy("day"))
    gaps = seen.union(edges).withColumn("before", before).where(F.datediff("day", "before") > 1)
    return gaps.select("shop_id", F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
                       (F.datediff("day", "before") - 1).alias("n_days"))
