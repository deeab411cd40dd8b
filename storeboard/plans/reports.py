"""Operational reports over the delivered facts: plan comparisons, monthly
roll-ups, rankings and data-quality audits.

All follow the plan shape of :mod:`storeboard.plans.kpis`: key-column filters
before the per-key pick, aggregation before any dimension join, and broadcasts
only of the fixed-size scenario table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.functions import periods
from storeboard.operators import stages as stage_ops
from storeboard.operators.current import current_sales, current_site, scenario_rows
from storeboard.plans.kpis import PROJECTED, REAL, real_sales, resum

SALES_COLS = ["day", "shop_id", "prod_id", "metric_id", "loaded_at", "batch_id"]


def _sum_if(cond: Column, value: str, name: str) -> Column:
    return F.sum(F.when(cond, F.col(value))).alias(name)


def _month(day: str = "day") -> Column:
    return F.trunc(F.col(day), "month")


def scenario_sales(sales: DataFrame, scenarios: DataFrame, names: tuple[str, ...], where: Column | None,
                   measures: list[str]) -> DataFrame:
    """Current sales rows of the named scenarios, tagged with ``metric_type``."""
    scen = scenario_rows(scenarios, *names)
    cols = list(dict.fromkeys([*SALES_COLS, *measures]))
    cur = current_sales(sales.select(*cols), where=where, scenarios=scen)
    return cur.join(F.broadcast(scen), "metric_id", "inner")


def actual_vs_plan_daily(sales, scenarios, as_of: dt.date) -> DataFrame:
    """Actual and planned revenue per shop and day, 1 January to T."""
    cur = scenario_sales(sales, scenarios, (REAL, PROJECTED), periods.year_to_date(as_of).contains(), ["revenue"])
    return cur.groupBy("shop_id", "day").agg(
        _sum_if(F.col("metric_type") == REAL, "revenue", "actual"),
        _sum_if(F.col("metric_type") == PROJECTED, "revenue", "planned"),
    )


def plan_attainment_ytd(sales, scenarios, as_of: dt.date) -> DataFrame:
    """Per shop: actual and planned revenue to T, and the whole year's plan."""
    year = periods.whole_year(as_of.year)
    cur = scenario_sales(sales, scenarios, (REAL, PROJECTED), year.contains(), ["revenue"])
    to_date = F.col("day") <= F.lit(as_of)
    return cur.groupBy("shop_id").agg(
        _sum_if((F.col("metric_type") == REAL) & to_date, "revenue", "actual_to_date"),
        _sum_if((F.col("metric_type") == PROJECTED) & to_date, "revenue", "planned_to_date"),
        _sum_if(F.col("metric_type") == PROJECTED, "revenue", "planned_year"),
    )


def daily_revenue_by_category(sales, scenarios, products, as_of: dt.date) -> DataFrame:
    """Daily revenue per stored category over ``[T-14, T]``."""
    cur = real_sales(sales, scenarios, periods.trailing(as_of, 14), ["revenue"])
    per_product = cur.groupBy("day", "prod_id").agg(F.sum("revenue").alias("revenue"))
    cats = products.select("prod_id", "prod_cat")
    return per_product.join(cats, "prod_id").groupBy("day", "prod_cat").agg(resum("revenue"))


def category_revenue_by_month(sales, scenarios, products) -> DataFrame:
    """Revenue, units and row count per category, type and month, all days."""
    cols = [*SALES_COLS, "revenue", "units"]
    cur = current_sales(sales.select(*cols), scenarios=scenario_rows(scenarios, REAL))
    per_product = cur.groupBy("prod_id", _month().alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("n_rows")
    )
    dims = products.select("prod_id", "prod_cat", "prod_type")
    return per_product.join(dims, "prod_id").groupBy("prod_cat", "prod_type", "month").agg(
        resum("revenue"), resum("units"), resum("n_rows")
    )


def scenario_totals_by_month(sales, scenarios) -> DataFrame:
    """Revenue and units of every scenario per month, unknown products included."""
    scen = scenarios.select("metric_id", "metric_type")
    cur = current_sales(sales.select(*SALES_COLS, "revenue", "units"), scenarios=scen)
    per_month = cur.groupBy("metric_id", _month().alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    return per_month.join(F.broadcast(scen), "metric_id").select("metric_id", "month", "metric_type", "revenue", "units")


def revenue_by_channel_country(sales, scenarios, shops) -> DataFrame:
    """Monthly revenue per shop channel and country.  Facts are first summed
    per (shop, month), so the busiest shop is one row per month at the join."""
    cur = current_sales(sales.select(*SALES_COLS, "revenue"), scenarios=scenario_rows(scenarios, REAL))
    per_shop = cur.groupBy("shop_id", _month().alias("month")).agg(F.sum("revenue").alias("revenue"))
    dims = shops.select("shop_id", "channel", "country_code")
    return per_shop.join(dims, "shop_id").groupBy("channel", "country_code", "month").agg(
        resum("revenue"), F.countDistinct("shop_id").alias("n_shops")
    )


def top_products_by_category(sales, scenarios, products, as_of: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` products of highest revenue per category over ``[T-30, T]``.

    Ties go to the smaller product id.  ``row_number() <= k`` lets Spark keep
    only the top ``k`` per category on the map side, before the shuffle."""
    cur = real_sales(sales, scenarios, periods.trailing(as_of, 30), ["revenue"])
    per_product = cur.groupBy("prod_id").agg(F.sum("revenue").alias("revenue")).where(F.col("revenue").isNotNull())
    named = per_product.join(products.select("prod_id", "prod_cat", "prod_name"), "prod_id")
    w = Window.partitionBy("prod_cat").orderBy(F.col("revenue").desc(), F.col("prod_id").asc())
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("prod_cat", F.col("rank").cast("int").alias("rank"), "prod_id", "prod_name", "revenue")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_delivery_report(sales, scenarios, late_after_days: int = 1) -> DataFrame:
    """Per shop: deliveries (exact repeats once), late ones (delay > 1 day),
    the largest delay and the revenue that arrived late."""
    real = sales.join(F.broadcast(scenario_rows(scenarios, REAL).select("metric_id")), "metric_id", "left_semi")
    deliveries = real.dropDuplicates()
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("day"))
    d = deliveries.select("shop_id", "revenue", delay.alias("delay"))
    late = F.col("delay") > late_after_days
    return d.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max("delay").cast("int").alias("max_delay"),
        F.sum(F.when(late, F.col("revenue"))).alias("late_revenue"),
    )


def _ranking_struct() -> Column:
    return F.struct(
        F.col("loaded_at"), F.col("batch_id"), F.col("revenue"), F.col("units"), F.col("price"), F.col("cost")
    )


def correction_audit(sales) -> DataFrame:
    """Every natural key delivered more than once with different values:
    first and current revenue and units."""
    versions = sales.dropDuplicates()
    rank = _ranking_struct()
    grouped = versions.groupBy(*schemas.SALES_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("current_loaded_at"),
        F.min_by("revenue", rank).alias("first_revenue"),
        F.max_by("revenue", rank).alias("current_revenue"),
        F.min_by("units", rank).alias("first_units"),
        F.max_by("units", rank).alias("current_units"),
    ).where(F.col("n_versions") >= 2)
    return grouped.withColumn("revenue_change", F.col("current_revenue") - F.col("first_revenue"))


def orphan_sales(sales, products) -> DataFrame:
    """Current sales of product ids missing from the catalogue, all scenarios.

    The unknown ids are found first, so only their few rows are put in order of
    delivery.  These are summed per shop before they are summed per product."""
    unknown = sales.select("prod_id").where(F.col("prod_id").isNotNull()).distinct().join(products.select("prod_id"), "prod_id", "left_anti")
    cur = current_sales(sales.select(*SALES_COLS, "revenue").join(unknown, "prod_id", "left_semi"))
    per_shop = cur.groupBy("prod_id", "metric_id", "shop_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("revenue").alias("revenue"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    return per_shop.groupBy("prod_id", "metric_id").agg(
        resum("n_rows"), resum("revenue"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_shops"),
    )


def funnel_anomalies(site, funnel_stages) -> DataFrame:
    """Current site rows (all scenarios) where a stage exceeds its parent."""
    stages = stage_ops.read_stages(funnel_stages)
    cur = current_site(site)
    pairs = cur.select("day", "shop_id", "metric_id", F.inline(stage_ops.pairs_column(stages)))
    bad = F.col("value").isNotNull() & F.col("parent_value").isNotNull() & (F.col("value") > F.col("parent_value"))
    return pairs.where(bad).select("day", "shop_id", "metric_id", "stage", "parent_stage", "value", "parent_value")


def funnel_rates_mtd(site, scenarios, funnel_stages, as_of: dt.date) -> DataFrame:
    """Month-to-date conversion of each stage per shop, beside the planned rate."""
    stages = stage_ops.read_stages(funnel_stages)
    cur = current_site(site, where=periods.mtd(as_of).contains(), scenarios=scenario_rows(scenarios, REAL))
    pairs = cur.select("shop_id", F.inline(stage_ops.pairs_column(stages)))
    both = F.col("value").isNotNull() & F.col("parent_value").isNotNull()
    agg = pairs.groupBy("shop_id", "stage").agg(
        F.sum(F.when(both, F.col("value"))).alias("stage_sum"),
        F.sum(F.when(both, F.col("parent_value"))).alias("parent_sum"),
        F.first("rate_pct").alias("rate_pct"),
    )
    return agg.select(
        "shop_id", "stage", "stage_sum", "parent_sum",
        F.try_divide(F.col("stage_sum").cast("double"), F.col("parent_sum").cast("double")).alias("actual_rate"),
        (F.col("rate_pct") / F.lit(100.0)).alias("planned_rate"),
    ).withColumn("actual_rate", F.when(F.col("parent_sum") != 0, F.col("actual_rate")))


def sales_outside_shop_dates(sales, scenarios, shops) -> DataFrame:
    """Actual sales dated before a shop opened or after it closed."""
    cur = current_sales(sales.select(*SALES_COLS, "revenue"), scenarios=scenario_rows(scenarios, REAL))
    per_day = cur.groupBy("shop_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    dated = per_day.join(shops.select("shop_id", "opened_on", "closed_on"), "shop_id")
    before = F.col("day") < F.col("opened_on")
    after = F.col("closed_on").isNotNull() & (F.col("day") > F.col("closed_on"))
    outside = dated.where(before | after)
    return outside.groupBy("shop_id").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("n_before"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).alias("n_after"),
        resum("revenue"),
    )


def site_actual_vs_plan_mtd(site, scenarios, as_of: dt.date) -> DataFrame:
    """Per shop: actual visits to T, planned visits to T and for the month."""
    scen = scenario_rows(scenarios, REAL, PROJECTED)
    cur = current_site(site.select("day", "shop_id", "metric_id", "loaded_at", *schemas.SITE_COUNTERS),
                       where=periods.full_month(as_of).contains(), scenarios=scen)
    tagged = cur.join(F.broadcast(scen), "metric_id")
    to_date = F.col("day") <= F.lit(as_of)
    return tagged.groupBy("shop_id").agg(
        _sum_if((F.col("metric_type") == REAL) & to_date, "vis_total", "actual_visits"),
        _sum_if((F.col("metric_type") == PROJECTED) & to_date, "vis_total", "planned_to_date"),
        _sum_if(F.col("metric_type") == PROJECTED, "vis_total", "planned_month"),
    )


def target_revisions(targets) -> DataFrame:
    """Targets set more than once: first and current amount."""
    rank = F.struct(F.col("set_at"), F.col("target_id"))
    return targets.groupBy(*schemas.TARGET_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("set_at").alias("first_set_at"),
        F.max("set_at").alias("current_set_at"),
        F.min_by("amount", rank).alias("first_amount"),
        F.max_by("amount", rank).alias("current_amount"),
    ).where(F.col("n_versions") >= 2).withColumn("change", F.col("current_amount") - F.col("first_amount"))


WHITE_SPACE = r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$"


def normalised_text(c: str) -> Column:
    """Text without surrounding white space, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(F.col(c), WHITE_SPACE, ""))


def product_name_collisions(products) -> DataFrame:
    """Catalogue rows that name one product once case and blanks are ignored."""
    filled = products.where(F.col("prod_cat").isNotNull() & F.col("prod_type").isNotNull() & F.col("prod_name").isNotNull())
    norm = filled.select(
        "prod_id", "prod_cat", "prod_type", "prod_name",
        normalised_text("prod_cat").alias("norm_cat"),
        normalised_text("prod_type").alias("norm_type"),
        normalised_text("prod_name").alias("norm_name"),
    )
    return norm.groupBy("norm_cat", "norm_type", "norm_name").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.min("prod_id").alias("first_prod_id"),
        F.count_distinct(F.struct("prod_cat", "prod_type", "prod_name")).alias("n_spellings"),
    ).where(F.col("n_products") >= 2)


def ytd_revenue_history(sales, scenarios) -> DataFrame:
    """The year-to-date total as it stood on every calendar day of the data.

    Daily totals (one row per day) are spread onto a gap-free calendar; a
    running sum per year plus the previous 31 December gives each day's
    year-to-date value.  Only day-level rows reach the window."""
    cur = current_sales(sales.select(*SALES_COLS, "revenue"), scenarios=scenario_rows(scenarios, REAL))
    daily = cur.groupBy("day").agg(F.sum("revenue").alias("rev"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("t"))
    days = calendar.join(daily.withColumnRenamed("day", "t"), "t", "left")
    w = Window.partitionBy(F.year("t")).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = days.withColumn("run", F.sum("rev").over(w)).withColumn(
        "prior", F.when((F.month("t") == 12) & (F.dayofmonth("t") == 31), F.col("rev"))
    )
    prior = running.where(F.col("prior").isNotNull()).select(
        (F.year("t") + 1).alias("y"), F.col("prior").alias("prior_rev")
    )
    out = running.join(prior, F.year(running["t"]) == prior["y"], "left")
    total = F.when(F.col("run").isNull() & F.col("prior_rev").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("run"), F.lit(0)) + F.coalesce(F.col("prior_rev"), F.lit(0))
    )
    return out.select("t", total.cast("decimal(22,2)").alias("revenue"))


def period_bounds(sales) -> DataFrame:
    """Every period bound for each distinct day of the sales facts."""
    days = sales.select(F.col("day").alias("t")).where(F.col("t").isNotNull()).distinct()
    return days.select("t", *[c.alias(n) for n, c in periods.bounds_columns(F.col("t")).items()])


def revenue_to_date_by_shop(sales, scenarios, as_of: dt.date) -> DataFrame:
    """Actual revenue per shop from 1 January of T's year to T."""
    cur = real_sales(sales, scenarios, periods.year_to_date(as_of), ["revenue"])
    return cur.groupBy("shop_id").agg(F.sum("revenue").alias("actual"))


def product_margin_by_type_30d(sales, scenarios, products, as_of: dt.date) -> DataFrame:
    """Revenue, profit and profit share of revenue per stored category and
    type over ``[T-30, T]``; profit is the unit margin times units."""
    cur = real_sales(sales, scenarios, periods.trailing(as_of, 30), ["revenue", "price", "cost", "units"])
    per_product = cur.groupBy("prod_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum((F.col("price") - F.col("cost")) * F.col("units")).alias("profit"),
    )
    dims = products.select("prod_id", "prod_cat", "prod_type")
    agg = per_product.join(dims, "prod_id").groupBy("prod_cat", "prod_type").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("profit").cast("decimal(34,2)").alias("profit"),
        F.count(F.lit(1)).alias("n_products"),
    )
    share = F.when(F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double"))
    return agg.select("prod_cat", "prod_type", "revenue", "profit", share.alias("margin_share"), "n_products")


def site_plan_vs_actual_daily(site, scenarios, as_of: dt.date) -> DataFrame:
    """Per shop and day of T's month up to T: actual and planned visits and
    completed sales."""
    scen = scenario_rows(scenarios, REAL, PROJECTED)
    cur = current_site(site.select("day", "shop_id", "metric_id", "loaded_at", *schemas.SITE_COUNTERS),
                       where=periods.mtd(as_of).contains(), scenarios=scen)
    tagged = cur.join(F.broadcast(scen), "metric_id")
    real, plan = F.col("metric_type") == REAL, F.col("metric_type") == PROJECTED
    return tagged.groupBy("shop_id", "day").agg(
        _sum_if(real, "vis_total", "actual_visits"),
        _sum_if(plan, "vis_total", "planned_visits"),
        _sum_if(real, "vis_p_sales", "actual_sales"),
        _sum_if(plan, "vis_p_sales", "planned_sales"),
    )


def funnel_conversion_history(site, scenarios, funnel_stages) -> DataFrame:
    """Actual conversion of each funnel stage per shop and calendar month over
    all loaded months, beside the planned rate; sums count only the rows where
    both the stage and its parent are known."""
    stages = stage_ops.read_stages(funnel_stages)
    cur = current_site(site, scenarios=scenario_rows(scenarios, REAL))
    pairs = cur.select("shop_id", _month().alias("month"), F.inline(stage_ops.pairs_column(stages)))
    both = F.col("value").isNotNull() & F.col("parent_value").isNotNull()
    agg = pairs.groupBy("shop_id", "month", "stage").agg(
        F.sum(F.when(both, F.col("value"))).alias("stage_sum"),
        F.sum(F.when(both, F.col("parent_value"))).alias("parent_sum"),
        F.first("rate_pct").alias("rate_pct"),
    )
    rate = F.when(F.col("parent_sum") != 0, F.col("stage_sum").cast("double") / F.col("parent_sum").cast("double"))
    return agg.select("shop_id", "month", "stage", "stage_sum", "parent_sum", rate.alias("actual_rate"),
                      (F.col("rate_pct") / F.lit(100.0)).alias("planned_rate"))
