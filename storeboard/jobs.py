"""Runnable jobs: each reads the shop tables under ``root`` and returns one
result DataFrame.  Every job takes ``(spark, root)``; the reporting date comes
from :func:`storeboard.session.resolve_as_of` unless given.

These are the entry points a scheduler calls; the calculations themselves
live in :mod:`storeboard.plans` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.functions import periods
from storeboard.operators.current import SharedCurrent
from storeboard.plans import assortment, balance, comparisons, drivers, feed, kpis, loads, planning, reports, series, shortfall
from storeboard.session import fresh_path, resolve_as_of, work_root
from storeboard.sources import feed_io, jdbc, tables
from storeboard.sources.tables import ShopTables


#: A database inside this process, which only a local session shares with its executors.
LOCAL_DATABASE = "jdbc:derby:memory:storeboard;create=true"


def _setup(spark: SparkSession, root: str, as_of) -> tuple[ShopTables, dt.date]:
    return ShopTables(spark, root), resolve_as_of(spark, as_of)


# Dashboard widgets, chain-wide.

def main_total_rev_7d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.main_total_rev_7d(t.sales_day, t.scenarios, d)


def bign_total_rev_ytd(spark: SparkSession, root: str, as_of=None, include_prior_day: bool = True) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.bign_total_rev_ytd(t.sales_day, t.scenarios, d, include_prior_day=include_prior_day)


def comp_prod_rev_7d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.comp_prod_rev_7d(t.sales_day, t.scenarios, t.products, d)


def barc_serv_rev_7d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.barc_serv_rev_7d(t.sales_day, t.scenarios, t.products, d)


def intv_elec_units_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.intv_elec_units_mtd(t.sales_day, t.scenarios, t.products, d)


def pipe_wsite_act_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.activity_totals(t.wsite_day, t.scenarios, d)


def funl_wsite_sales_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.purchase_funnel(t.wsite_day, t.scenarios, d)


def tabl_all_metrics_30d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.scorecard(t.sales_day, t.scenarios, t.products, d)


def piec_prod_rev_30d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.breakdown(t.sales_day, t.scenarios, t.products, d)


def prog_tot_rev_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.progress(t.sales_day, t.scenarios, d)


# The same widgets per shop.

def shop_revenue_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.main_total_rev_7d(t.sales_day, t.scenarios, d, by=["shop_id"]).select("shop_id", "day", "revenue")


def shop_revenue_ytd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.bign_total_rev_ytd(t.sales_day, t.scenarios, d, by=["shop_id"])


def shop_activity_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.activity_totals(t.wsite_day, t.scenarios, d, by=["shop_id"])


def shop_funnel_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.purchase_funnel(t.wsite_day, t.scenarios, d, by=["shop_id"])


def shop_product_scorecard_30d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.scorecard(t.sales_day, t.scenarios, t.products, d, by=["shop_id"])


def shop_revenue_breakdown_30d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.breakdown(t.sales_day, t.scenarios, t.products, d, by=["shop_id"])


def shop_progress_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.progress(t.sales_day, t.scenarios, d, by=["shop_id"])


def shop_units_by_type_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return kpis.units_by_type(t.sales_day, t.scenarios, t.products, d, by=["shop_id"])


# Reports and audits.




def actual_vs_plan_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.actual_vs_plan_daily(t.sales_day, t.scenarios, d)


def plan_attainment_ytd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.plan_attainment_ytd(t.sales_day, t.scenarios, d)


def daily_revenue_by_category(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.daily_revenue_by_category(t.sales_day, t.scenarios, t.products, d)


def category_revenue_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.category_revenue_by_month(t.sales_day, t.scenarios, t.products)


def scenario_totals_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.scenario_totals_by_month(t.sales_day, t.scenarios)


def revenue_by_channel_country(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.revenue_by_channel_country(t.sales_day, t.scenarios, t.shops)


def top_products_by_category(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.top_products_by_category(t.sales_day, t.scenarios, t.products, d)


def late_delivery_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.late_delivery_report(t.sales_day, t.scenarios)


def correction_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.correction_audit(ShopTables(spark, root).sales_day)


def orphan_sales(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.orphan_sales(t.sales_day, t.products)


def funnel_anomalies(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.funnel_anomalies(t.wsite_day, t.funnel_stages)


def funnel_rates_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.funnel_rates_mtd(t.wsite_day, t.scenarios, t.funnel_stages, d)


def sales_outside_shop_dates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.sales_outside_shop_dates(t.sales_day, t.scenarios, t.shops)


def site_actual_vs_plan_mtd(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.site_actual_vs_plan_mtd(t.wsite_day, t.scenarios, d)


def target_revisions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.target_revisions(ShopTables(spark, root).targets)


def product_name_collisions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.product_name_collisions(ShopTables(spark, root).products)


def ytd_revenue_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.ytd_revenue_history(t.sales_day, t.scenarios)


def period_bounds(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.period_bounds(ShopTables(spark, root).sales_day)


# The metric feed.



def feed_points(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return feed.feed_points(t.sales_day, t.scenarios, t.products, d)


def feed_stages(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return feed.feed_stages(t.wsite_day, t.scenarios, d)


def feed_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return feed.feed_table(t.sales_day, t.scenarios, t.products, d)


def feed_breakdown(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return feed.feed_breakdown(t.sales_day, t.scenarios, t.products, d)


def feed_progress(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return feed.feed_progress(t.sales_day, t.scenarios, d)


def _feed_folder(spark: SparkSession, out: str | None) -> str:
    return out or work_root(spark).rstrip("/") + "/feeds"


def _publish(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Store feed records and their document below ``folder``; returns the stored records."""
    feed_io.write_records(records, folder + "/records")
    stored = feed_io.read_records(spark, folder + "/records")
    feed_io.write_documents(feed.envelopes(stored), folder + "/document")
    return stored


def dashboard_feed(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """The whole reporting run: compute all widget records, store them,
    publish one ``{"data": [...]}`` document for the date (a rerun replaces
    it) and return the stored records."""
    t, d = _setup(spark, root, as_of)
    records = feed.dashboard_records(t.sales_day, t.wsite_day, t.scenarios, t.products, d)
    return _publish(spark, records, f"{_feed_folder(spark, out)}/as_of={d.isoformat()}")


def feed_envelope(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    records = feed.dashboard_records(t.sales_day, t.wsite_day, t.scenarios, t.products, d)
    return feed.envelopes(records)


def shop_feed_envelopes(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """One feed document per shop, each from that shop's rows alone, written
    to ``out/shops/as_of=DATE/batch=SHOP`` and returned as a table."""
    t, d = _setup(spark, root, as_of)
    folder, staging = f"{_feed_folder(spark, out)}/shops/as_of={d.isoformat()}", fresh_path(spark, "staging")
    picked = feed.widget_sales(t.sales_day, t.scenarios, d)
    try:
        picked.write.parquet(staging)
        sales = SharedCurrent(spark.read.schema(picked.schema).parquet(staging))
        shops = feed.feed_entities(t.sales_day, t.wsite_day, ["shop_id"])
        docs = feed.shop_documents(sales, t.wsite_day, t.scenarios, t.products, d, shops)
        docs.write.mode("overwrite").parquet(folder + "/table")
    finally:
        tables.remove_own_path(spark, staging)
    stored = spark.read.parquet(folder + "/table")
    feed_io.write_documents(stored, folder + "/documents", per_batch=True)
    return stored


def shop_feed_delivery(spark: SparkSession, root: str, as_of=None, url: str | None = None, user: str = "feed",
                       password: str = "", transport=None) -> DataFrame:
    """Send every shop's feed document in a request of its own and keep the
    whole answers, as a stored table."""
    if url is None:
        raise ValueError("shop_feed_delivery needs the url of the service")
    docs = shop_feed_envelopes(spark, root, as_of)
    answers = feed_io.push_documents(docs, url, user, password, transport)
    return answers.select("batch", "status", F.to_json("headers").alias("headers"), F.col("response").alias("body"))


def feed_json_roundtrip(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write the dashboard feed as JSON text to a fresh folder and read it back."""
    t, d = _setup(spark, root, as_of)
    records = feed.dashboard_records(t.sales_day, t.wsite_day, t.scenarios, t.products, d)
    folder = fresh_path(spark, "feed-json")
    feed_io.write_records(records, folder)
    return feed_io.read_records(spark, folder)


def feed_push(spark: SparkSession, root: str, as_of=None, url: str | None = None,
              user: str = "feed", password: str = "", transport=None) -> DataFrame:
    """Publish the dashboard document to ``url`` with basic auth and return
    the receipts.  Without a URL nothing is sent: the documents go to a fresh
    outbox folder below the work root."""
    t, d = _setup(spark, root, as_of)
    records = feed.dashboard_records(t.sales_day, t.wsite_day, t.scenarios, t.products, d)
    docs = feed.envelopes(records)
    if url is None:
        return feed_io.file_documents(docs, fresh_path(spark, "outbox"))
    return feed_io.push_documents(docs, url, user, password, transport)


# Loads, checks and merges.  Stored tables live under the work root unless a
# folder is given.

def _table_folder(spark: SparkSession, out: str | None, name: str) -> str:
    return f"{out or work_root(spark).rstrip('/') + '/tables'}/{name}"


def load_sales_day(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return loads.load_facts(spark, "sales_day", t.sales_day, _table_folder(spark, out, "sales_day"),
                            _table_folder(spark, out, "quarantine/sales_day"))


def load_wsite_day(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return loads.load_facts(spark, "wsite_day", t.wsite_day, _table_folder(spark, out, "wsite_day"),
                            _table_folder(spark, out, "quarantine/wsite_day"))


def load_products(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return loads.load_products(spark, t.products, _table_folder(spark, out, "products"),
                               _table_folder(spark, out, "quarantine/products"))


def load_scenarios(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return loads.load_scenarios(spark, t.scenarios, _table_folder(spark, out, "scenarios"),
                                _table_folder(spark, out, "quarantine/scenarios"))


def load_targets(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return loads.load_targets(spark, t.targets, _table_folder(spark, out, "targets"))


def rebuild_warehouse(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Load all five tables anew and account for every delivered row."""
    load = {"scenarios": load_scenarios, "products": load_products, "sales_day": load_sales_day,
            "wsite_day": load_wsite_day, "targets": load_targets}
    t = ShopTables(spark, root)
    loaded = {name: job(spark, root, out=out) for name, job in load.items()}
    refused = {name: spark.read.parquet(_table_folder(spark, out, f"quarantine/{name}")) for name in load if name != "targets"}
    return loads.account({name: getattr(t, name) for name in load}, refused, loaded)


def merge_duplicate_products(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return loads.merge_duplicate_products(spark, t.sales_day, t.products, _table_folder(spark, out, "sales_by_kept_product"))


def key_violations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return loads.key_violations(t.scenarios, t.products, t.sales_day, t.wsite_day)


def jdbc_roundtrip(spark: SparkSession, root: str, as_of=None, url: str | None = None,
                   table: str = "SALES_DAY", partitions: int = 8) -> DataFrame:
    """Write the loaded sales facts to a database table (replacing it) and
    read them back in parallel over day ranges.  The default database is an
    in-memory Derby inside this process, which only local mode can share."""
    loaded = load_sales_day(spark, root)
    target = url or LOCAL_DATABASE
    jdbc.write_table(loaded, target, table)
    return jdbc.read_table(spark, target, table, schemas.SALES_DAY, "day", partitions)


def database_dashboard_feed(spark: SparkSession, root: str, as_of=None, url: str | None = None,
                            partitions: int = 8, out: str | None = None) -> DataFrame:
    """Load the four dashboard tables into a database (replacing them), read them
    back and publish the dashboard feed from what was read.

    ``url`` holds the address and login, of MySQL for example; the default is an
    in-memory Derby that only local mode can share.  The days that the widgets need
    are read from the database once and stored, so the ten widgets don't query it again."""
    t, d = _setup(spark, root, as_of)
    target = url or LOCAL_DATABASE
    facts = {"sales_day": load_sales_day(spark, root), "wsite_day": load_wsite_day(spark, root)}
    for name, frame in (facts | {"scenarios": t.scenarios, "products": t.products}).items():
        jdbc.write_table(frame, target, f"dashboard_{name}")
    needed = F.col("day").between(F.lit(min(periods.ytd(d).start, periods.since_prev_month(d).start, periods.trailing(d, 30).start)),
                                  F.lit(periods.full_month(d).end))
    pulled = fresh_path(spark, "pulled")
    current = {}
    for name in facts:
        rows = jdbc.read_table(spark, target, f"dashboard_{name}", schemas.TABLES[name], "day", partitions)
        tables.replace_table(loads.month_layout(rows.where(needed)), f"{pulled}/{name}", ["month"])
        current[name] = SharedCurrent.stored(
            tables.read_stored(spark, f"{pulled}/{name}", schemas.TABLES[name], {"month": loads.MONTH}))
    # Names are compared by Spark: a database may ignore their case, or not compare long text at all.
    for name in ("scenarios", "products"):
        rows = jdbc.read_whole_table(spark, target, f"dashboard_{name}", schemas.TABLES[name])
        tables.replace_table(rows, tables.table_path(pulled, name))
    stored = ShopTables(spark, pulled)
    records = feed.dashboard_records(current["sales_day"], current["wsite_day"], stored.scenarios, stored.products, d)
    return _publish(spark, records, f"{_feed_folder(spark, out)}/database/as_of={d.isoformat()}")


# Planning.

def _plan_year(spark: SparkSession, year, as_of=None) -> int:
    """The plan year: given, else the year of the reporting date."""
    return int(year) if year is not None else resolve_as_of(spark, as_of).year


def plan_calendar(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return planning.plan_calendar(ShopTables(spark, root).targets)


def plan_seasonal_shares(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return planning.seasonal_shares(planning.plan_calendar(t.targets), t.season_weights).drop("year")


def plan_conserved_shares(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    shares = planning.seasonal_shares(planning.plan_calendar(t.targets), t.season_weights)
    return planning.conserved_shares(shares).drop("year")


def plan_daily_targets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return planning.daily_targets(t.targets, t.season_weights)


def plan_product_mix(spark: SparkSession, root: str, as_of=None, year=None) -> DataFrame:
    t = ShopTables(spark, root)
    daily = planning.daily_targets(t.targets, t.season_weights)
    return planning.product_mix(daily, t.products, _plan_year(spark, year, as_of))


def plan_units_price(spark: SparkSession, root: str, as_of=None, year=None, out: str | None = None) -> DataFrame:
    """Planned units, price and cost per product and day of the plan year,
    stored as the plan scenario (metric_id 1) of that year, replacing an
    earlier plan for it."""
    t = ShopTables(spark, root)
    y = _plan_year(spark, year, as_of)
    daily = planning.daily_targets(t.targets, t.season_weights)
    mix = planning.product_mix(daily, t.products, y, carry=["list_price", "list_cost"])
    plan = planning.units_and_price(mix)
    path = _table_folder(spark, out, "plan_sales_day")
    stored = plan.withColumn("metric_id", F.lit(1).cast("long")).withColumn("month", F.trunc("day", "month"))
    tables.replace_partitions(stored, path, ["metric_id", "month"])
    back = spark.read.parquet(path)
    of_year = F.col("month").between(dt.date(y, 1, 1), dt.date(y, 12, 31))
    return back.where((F.col("metric_id") == 1) & of_year).select(
        "day", "prod_id", "revenue", "units", "price", "cost")


def shop_plan_attainment_mtd(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the product plan of the year, then set each shop's revenue against it."""
    t, d = _setup(spark, root, as_of)
    plan = plan_units_price(spark, root, d, out=out)
    return comparisons.shop_plan_attainment_mtd(t.sales_day, t.scenarios, plan, d)


def plan_shop_products_monthly(spark: SparkSession, root: str, as_of=None, year=None) -> DataFrame:
    t = ShopTables(spark, root)
    y = _plan_year(spark, year, as_of)
    sold = kpis.real_sales(t.sales_day, t.scenarios, periods.whole_year(y - 1), ["revenue"]) \
        .groupBy("shop_id", "prod_id").agg(F.sum("revenue").alias("sold"))
    return planning.shop_products_monthly(t.targets, t.season_weights, t.products, sold, y)


def season_weights_from_actuals(spark: SparkSession, root: str, as_of=None, year=None) -> DataFrame:
    """Seasonal weights learned from ``year``, by default the last whole year."""
    t = ShopTables(spark, root)
    y = int(year) if year is not None else resolve_as_of(spark, as_of).year - 1
    revenue = kpis.real_sales(t.sales_day, t.scenarios, periods.whole_year(y), ["revenue"]) \
        .groupBy("shop_id", "day").agg(F.sum("revenue").alias("revenue"))
    return planning.season_weights_from_actuals(t.targets, t.season_weights, revenue, y)


def revenue_as_known(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return comparisons.revenue_as_known(t.sales_day, t.scenarios)


def same_shop_growth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return comparisons.same_shop_growth(t.sales_day, t.scenarios, t.shops, d)


def shop_year_end_outlook(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return comparisons.shop_year_end_outlook(t.sales_day, t.scenarios, t.targets, t.season_weights, d)


def attainment_as_set(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return comparisons.attainment_as_set(t.sales_day, t.scenarios, t.targets, t.season_weights, d)


def plan_gap_drivers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return drivers.plan_gap_drivers(t.sales_day, t.scenarios, d)


def shortfall_slices(spark: SparkSession, root: str, as_of=None, share: float = 0.8) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    parts = shortfall.parts_of(t.sales_day, t.scenarios, t.products, t.shops, t.targets, t.season_weights, d)
    return shortfall.shortfall_slices(parts, share)


def revenue_subtotals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return drivers.revenue_subtotals(t.sales_day, t.scenarios, t.shops, t.products)


def shop_revenue_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return series.shop_revenue_forecast(t.sales_day, t.scenarios, d)


def shop_revenue_levels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return series.shop_revenue_levels(t.sales_day, t.scenarios, d)


def delivery_gaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return series.delivery_gaps(t.sales_day, t.scenarios, t.shops, d)


def assortment_overlap(spark: SparkSession, root: str, as_of=None, out: str | None = None, a: periods.Period | None = None,
                       b: periods.Period | None = None) -> DataFrame:
    """Store each shop's product sketches, then compare two periods: by default the
    first quarters of the reporting date's year and of the year before.  Further periods
    are answered from the stored table by :func:`assortment.assortment_overlap`."""
    t, d = _setup(spark, root, as_of)
    path = _table_folder(spark, out, "product_sketches")
    tables.replace_table(assortment.product_sketches(t.sales_day, t.scenarios), path, ["month"])
    a, b = a or periods.first_quarter(d.year - 1), b or periods.first_quarter(d.year)
    return assortment.assortment_overlap(spark.read.parquet(path), a, b)


def plan_shop_products_balanced(spark: SparkSession, root: str, as_of=None, year=None) -> DataFrame:
    t = ShopTables(spark, root)
    y = _plan_year(spark, year, as_of)
    sold = kpis.real_sales(t.sales_day, t.scenarios, periods.whole_year(y - 1), ["revenue"]) \
        .groupBy("shop_id", "prod_id").agg(F.sum("revenue").cast("decimal(22,2)").alias("last_year"))
    return balance.balanced_plan(sold, t.targets, t.products, y)


def plan_whole_units(spark: SparkSession, root: str, as_of=None, year=None) -> DataFrame:
    t = ShopTables(spark, root)
    daily = planning.daily_targets(t.targets, t.season_weights)
    return planning.whole_units(planning.product_mix(daily, t.products, _plan_year(spark, year, as_of), carry=["list_price"]))


def plan_funnel(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return planning.plan_funnel(planning.daily_targets(t.targets, t.season_weights), t.funnel_stages)


def plan_reforecast_remaining(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    actual = reports.revenue_to_date_by_shop(t.sales_day, t.scenarios, d)
    return planning.reforecast_remaining(t.targets, t.season_weights, actual, d)


def plan_with_actuals(spark: SparkSession, root: str, as_of=None, year=None, out: str | None = None) -> DataFrame:
    """Build the site plan of the year from targets and store it beside the
    actuals in one scenario-tagged site fact table, partitioned by month."""
    t = ShopTables(spark, root)
    y = _plan_year(spark, year, as_of)
    loaded = loads.current_facts("wsite_day", t.wsite_day)
    plan = planning.plan_funnel(planning.daily_targets(t.targets, t.season_weights), t.funnel_stages) \
        .where(F.year("day") == y)
    return loads.store_site_plan(spark, loaded, plan, y, _table_folder(spark, out, "site_fact"))


def product_margin_by_type_30d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.product_margin_by_type_30d(t.sales_day, t.scenarios, t.products, d)


def site_plan_vs_actual_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t, d = _setup(spark, root, as_of)
    return reports.site_plan_vs_actual_daily(t.wsite_day, t.scenarios, d)


def funnel_conversion_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.funnel_conversion_history(t.wsite_day, t.scenarios, t.funnel_stages)
