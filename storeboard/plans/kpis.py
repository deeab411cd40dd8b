"""The ten dashboard KPIs, as DataFrame functions.

Each function takes the delivered fact tables, the scenario dimension (and the
catalogue where a widget filters on it), a reporting date and ``by``: entity
columns such as ``["shop_id"]``.  With ``by=[]`` a KPI covers the whole chain;
with ``by`` set it is computed per entity in the same job.

Plan shape, the same for every KPI:

1. The period and the scenario are applied to the raw scan (pushed to
   Parquet, scenario by broadcast semi join), then the latest delivery per
   natural key is picked.  Only the period's slice is shuffled.
2. Facts are aggregated *before* any join to the catalogue, down to one row per
   (entity, day, product) or (entity, product).  A product that holds a third
   of all rows is then a single row per day, so the catalogue join is never
   skewed, and the join input is small enough for adaptive execution to pick
   a broadcast when the catalogue side fits.
3. The catalogue is never broadcast by hint, because it grows with the chain;
   the scenario table has a fixed size and always is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeboard.functions import periods
from storeboard.operators.current import SharedCurrent, current_sales, current_site, scenario_rows

REAL = "real"
PROJECTED = "projected"
def _zero_money() -> Column:
    return F.lit(0).cast("decimal(12,2)")


def _sum(c: str | Column, name: str) -> Column:
    return F.sum(c).alias(name)


def resum(c: str, name: str | None = None) -> Column:
    """Sum of partial sums, kept at the type of a single sum: a revenue total
    stays decimal(22,2) (ANSI mode raises rather than overflows), counts stay
    bigint."""
    total = F.sum(c)
    if c in ("revenue",):
        total = total.cast("decimal(22,2)")
    return total.alias(name or c)


def real_sales(sales: DataFrame | SharedCurrent, scenarios: DataFrame, period: periods.Period,
               measures: list[str]) -> DataFrame:
    """Current 'real' sales rows of a period, projected to the key and ``measures``.

    ``sales`` is either the delivered rows (the period is then applied before
    the per-key pick) or a :class:`SharedCurrent` slice picked once for several
    widgets."""
    if isinstance(sales, SharedCurrent):
        return sales.rows(period, scenario_rows(scenarios, REAL))
    needed = ["day", "shop_id", "prod_id", "metric_id", "loaded_at", "batch_id", "revenue", *measures]
    cols = list(dict.fromkeys(needed))
    return current_sales(sales.select(*cols), where=period.contains("day"),
                         scenarios=scenario_rows(scenarios, REAL))


def daily_series(sales: DataFrame, scenarios: DataFrame, measure: str, period: periods.Period,
                 by: list[str] = ()) -> DataFrame:
    """Sum of ``measure`` per day (and entity) over a period; no product join,
    so sales of unknown products count.  Days without rows are absent."""
    cur = real_sales(sales, scenarios, period, [measure])
    return cur.groupBy(*by, "day").agg(_sum(measure, measure))


def category_series(sales: DataFrame, scenarios: DataFrame, products: DataFrame, measure: str,
                    period: periods.Period, where: Column, by: list[str] = ()) -> DataFrame:
    """Daily sum of ``measure`` for products matching ``where`` (exact text).

    Facts are first summed per (entity, day, product), then joined to the
    matching catalogue rows, then summed per (entity, day)."""
    cur = real_sales(sales, scenarios, period, [measure])
    per_product = cur.groupBy(*by, "day", "prod_id").agg(_sum(measure, measure))
    wanted = products.where(where).select("prod_id")
    joined = per_product.join(wanted, "prod_id", "inner")
    return joined.groupBy(*by, "day").agg(resum(measure))


def period_total(sales: DataFrame, scenarios: DataFrame, measure: str, period: periods.Period,
                 by: list[str] = (), entities: DataFrame | None = None) -> DataFrame:
    """One total over a period, dated at its end.  Without ``by`` there is
    always exactly one row (NULL when nothing qualifies); with ``by`` and
    ``entities`` every entity gets a row."""
    cur = real_sales(sales, scenarios, period, [measure])
    if by:
        agg = cur.groupBy(*by).agg(_sum(measure, measure))
        if entities is not None:
            agg = entities.select(*by).join(agg, list(by), "left")
    else:
        agg = cur.agg(_sum(measure, measure))
    return agg.select(*by, F.lit(period.end).alias("day"), measure)


def real_site(site: DataFrame | SharedCurrent, scenarios: DataFrame, period: periods.Period,
              counters: list[str]) -> DataFrame:
    if isinstance(site, SharedCurrent):
        return site.rows(period, scenario_rows(scenarios, REAL))
    cols = list(dict.fromkeys(["day", "shop_id", "metric_id", "loaded_at", "vis_total", *counters]))
    return current_site(site.select(*cols), where=period.contains("day"),
                        scenarios=scenario_rows(scenarios, REAL))


def _site_totals(site: DataFrame, scenarios: DataFrame, period: periods.Period, counters: list[str],
                 outputs: list[Column], by: list[str], entities: DataFrame | None) -> DataFrame:
    cur = real_site(site, scenarios, period, counters)
    aggs = [F.max("day").alias("last_day"), *[F.sum(c).alias("_s_" + c) for c in counters]]
    if by:
        agg = cur.groupBy(*by).agg(*aggs)
        if entities is not None:
            agg = entities.select(*by).join(agg, list(by), "left")
    else:
        agg = cur.agg(*aggs)
    return agg.select(*by, "last_day", *outputs)


def activity_totals(site: DataFrame, scenarios: DataFrame, as_of: dt.date, by: list[str] = (),
                    entities: DataFrame | None = None) -> DataFrame:
    """Month-to-date visits, unique visitors (daily uniques added), active
    visitors and carts (purchase carts plus quote forms: two sums added, so
    NULL when either is NULL)."""
    counters = ["vis_total", "vis_unique", "vis_active", "vis_p_carts", "vis_q_fill"]
    outputs = [
        F.col("_s_vis_total").alias("visits"),
        F.col("_s_vis_unique").alias("unique_visitors"),
        F.col("_s_vis_active").alias("active"),
        (F.col("_s_vis_p_carts") + F.col("_s_vis_q_fill")).alias("carts"),
    ]
    return _site_totals(site, scenarios, periods.mtd(as_of), counters, outputs, list(by), entities)


def purchase_funnel(site: DataFrame, scenarios: DataFrame, as_of: dt.date, by: list[str] = (),
                    entities: DataFrame | None = None) -> DataFrame:
    """Month-to-date carts, check-outs and completed sales."""
    counters = ["vis_p_carts", "vis_p_chkout", "vis_p_sales"]
    outputs = [
        F.col("_s_vis_p_carts").alias("carts"),
        F.col("_s_vis_p_chkout").alias("checkouts"),
        F.col("_s_vis_p_sales").alias("sales"),
    ]
    return _site_totals(site, scenarios, periods.mtd(as_of), counters, outputs, list(by), entities)


def scorecard(sales: DataFrame, scenarios: DataFrame, products: DataFrame, as_of: dt.date,
              by: list[str] = (), category: str = "Products", days: int = 30) -> DataFrame:
    """Per product of one category over ``[T-days, T]``: latest day, revenue,
    profit (unit margin times units, from the stored unit price), highest unit
    price and cost, units."""
    cur = real_sales(sales, scenarios, periods.trailing(as_of, days), ["revenue", "price", "cost", "units"])
    per_product = cur.groupBy(*by, "prod_id").agg(
        F.max("day").alias("last_day"),
        F.sum("revenue").alias("revenue"),
        F.sum((F.col("price") - F.col("cost")) * F.col("units")).alias("profit"),
        F.max("price").alias("unit_price"),
        F.max("cost").alias("unit_cost"),
        F.sum("units").alias("units"),
    )
    wanted = products.where(F.col("prod_cat") == category).select("prod_id", "prod_name")
    return per_product.join(wanted, "prod_id", "inner").select(
        *by, "prod_id", "prod_name", "last_day", "revenue", "profit", "unit_price", "unit_cost", "units"
    )


def breakdown(sales: DataFrame, scenarios: DataFrame, products: DataFrame, as_of: dt.date,
              by: list[str] = (), days: int = 30) -> DataFrame:
    """Revenue per product over ``[T-days, T]``, every category; amounts,
    not shares.  Products with equal names stay separate."""
    cur = real_sales(sales, scenarios, periods.trailing(as_of, days), ["revenue"])
    per_product = cur.groupBy(*by, "prod_id").agg(F.max("day").alias("last_day"), F.sum("revenue").alias("revenue"))
    names = products.select("prod_id", "prod_name")
    return per_product.join(names, "prod_id", "inner").select(*by, "prod_id", "prod_name", "last_day", "revenue")


def progress(sales: DataFrame, scenarios: DataFrame, as_of: dt.date, by: list[str] = ()) -> DataFrame:
    """Actual revenue up to T against planned revenue for T's whole month,
    one row per scenario.  The cut-off at T applies to 'real' rows only, inside
    the sum, so a real row after T adds zero and the row's latest day may lie
    after T; any other scenario than 'projected' sums to zero."""
    month = periods.full_month(as_of)
    cols = ["day", "shop_id", "prod_id", "metric_id", "loaded_at", "batch_id", "revenue"]
    scen = scenarios.select("metric_id", "metric_type")
    if isinstance(sales, SharedCurrent):
        cur = sales.rows(month, scen)
    else:
        cur = current_sales(sales.select(*cols), where=month.contains("day"), scenarios=scen)
    joined = cur.join(F.broadcast(scen), "metric_id", "inner")
    counted = ((F.col("metric_type") == REAL) & (F.col("day") <= F.lit(as_of))) | (F.col("metric_type") == PROJECTED)
    return joined.groupBy(*by, "metric_id", "metric_type").agg(
        F.max("day").alias("last_day"),
        F.sum(F.when(counted, F.col("revenue")).otherwise(_zero_money())).alias("revenue"),
    )


# The ten widgets of the dashboard, each at its own period and filter.

def main_total_rev_7d(sales, scenarios, as_of, by=()):
    """Daily revenue of all shops over ``[T-14, T]``."""
    return daily_series(sales, scenarios, "revenue", periods.trailing(as_of, 14), by)


def bign_total_rev_ytd(sales, scenarios, as_of, by=(), entities=None, include_prior_day=True):
    """Year-to-date revenue total from 31 December of the previous year."""
    return period_total(sales, scenarios, "revenue", periods.ytd(as_of, include_prior_day), by, entities)


def comp_prod_rev_7d(sales, scenarios, products, as_of, by=()):
    """Daily revenue of the 'Products' category since the first of last month."""
    return category_series(sales, scenarios, products, "revenue", periods.since_prev_month(as_of),
                           F.col("prod_cat") == "Products", by)


def barc_serv_rev_7d(sales, scenarios, products, as_of, by=()):
    """Daily revenue of the 'Services' category over ``[T-14, T]``."""
    return category_series(sales, scenarios, products, "revenue", periods.trailing(as_of, 14),
                           F.col("prod_cat") == "Services", by)


def intv_elec_units_mtd(sales, scenarios, products, as_of, by=()):
    """Daily units of 'Electronics' products, month to date (not cumulative)."""
    return category_series(sales, scenarios, products, "units", periods.mtd(as_of),
                           F.col("prod_type") == "Electronics", by)


def units_by_type(sales, scenarios, products, as_of, by=()):
    """Daily units per product type (exact stored text), month to date."""
    cur = real_sales(sales, scenarios, periods.mtd(as_of), ["units"])
    per_product = cur.groupBy(*by, "day", "prod_id").agg(_sum("units", "units"))
    types = products.select("prod_id", "prod_type")
    return per_product.join(types, "prod_id", "inner").groupBy(*by, "prod_type", "day").agg(resum("units"))
