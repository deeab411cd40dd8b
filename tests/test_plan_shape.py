"""Plan properties: filters reach the scan, no Python in the hot path, and
results do not depend on how the input is partitioned."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from storeboard import jobs
from storeboard.operators.current import SharedCurrent
from storeboard.plans import feed, kpis, planning
from storeboard.sources.tables import ShopTables
from tests.fixtures import frames

AS_OF = dt.date(2026, 6, 20)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.main_total_rev_7d(spark, sf001, as_of=AS_OF))
    assert "PushedFilters: [GreaterThanOrEqual(day,2026-06-06), LessThanOrEqual(day,2026-06-20)" in plan


def test_kpi_and_feed_plans_have_no_python(spark, sf001):
    names = ["main_total_rev_7d", "tabl_all_metrics_30d", "prog_tot_rev_mtd", "dashboard_feed_records",
             "plan_product_mix", "plan_funnel"]
    t = ShopTables(spark, sf001)
    frames = {
        "dashboard_feed_records": feed.envelopes(feed.dashboard_records(t.sales_day, t.wsite_day, t.scenarios, t.products, AS_OF)),
    }
    for n in names:
        df = frames.get(n) or getattr(jobs, n)(spark, sf001, as_of=AS_OF)
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p, n


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = ShopTables(spark, sf001)
    base = sorted(tuple(r) for r in kpis.scorecard(t.sales_day, t.scenarios, t.products, AS_OF).collect())
    shuffled = t.sales_day.repartition(7, F.rand(11))
    again = sorted(tuple(r) for r in kpis.scorecard(shuffled, t.scenarios, t.products, AS_OF).collect())
    assert base == again


def test_feed_over_stored_current_rows_does_not_pick_again(spark, sf001, tmp_path):
    from storeboard.plans import loads
    from storeboard.sources import tables
    t = ShopTables(spark, sf001)
    stored = {}
    for kind, df in (("sales_day", t.sales_day), ("wsite_day", t.wsite_day)):
        path = str(tmp_path / kind)
        loads.load_facts(spark, kind, df, path, str(tmp_path / ("q_" + kind)))
        stored[kind] = SharedCurrent.stored(tables.read_stored(spark, path, loads.FACTS[kind][0], {"month": loads.MONTH}))
    df = feed.dashboard_records(stored["sales_day"], stored["wsite_day"], t.scenarios, t.products, AS_OF)
    plan = _plan(df)
    scanned = set(re.findall(r"Location: \w+\(\d+ paths?\)\[([^\]]*)\]", plan))
    assert not any(p.endswith(("sales_day.parquet", "wsite_day.parquet")) for p in scanned), scanned
    assert "WindowGroupLimit" not in plan
    assert "PartitionFilters: [isnotnull(month" in plan
    shared = sorted(tuple(r) for r in df.collect())
    direct = sorted(tuple(r) for r in feed.dashboard_records(t.sales_day, t.wsite_day, t.scenarios, t.products, AS_OF).collect())
    assert shared == direct


def test_shop_documents_read_the_amounts_of_delivered_sales_once(spark, sf0001, monkeypatch):
    plans = []

    def documents(*args, make=feed.shop_documents):
        made = make(*args)
        plans.append(_plan(made))
        return made

    monkeypatch.setattr(feed, "shop_documents", documents)
    jobs.shop_feed_envelopes(spark, sf0001, as_of=AS_OF)
    scans = [line for line in plans[0].splitlines() if "FileScan" in line and "sales_day.parquet" in line]
    assert scans and not any("revenue" in line for line in scans)


@pytest.mark.parametrize("day", [dt.date(2014, 1, 1), dt.date(2014, 3, 1), dt.date(2014, 3, 20)])
def test_shared_sales_rows_hold_every_period_of_the_widgets(spark, day):
    t = frames(spark)
    no_keys = t["sales_day"].limit(3).withColumn("prod_id", F.lit(None).cast("long"))
    sales = t["sales_day"].union(t["sales_day"]).union(no_keys)

    def records(shown):
        rows = feed.sales_records(shown, t["scenarios"], t["products"], day, ["shop_id"], sales.select("shop_id").distinct())
        return sorted(tuple(r) for r in rows.collect())

    assert records(SharedCurrent(feed.widget_sales(sales, t["scenarios"], day))) == records(sales)


def test_targets_are_spread_over_days_by_several_tasks(spark, sf001):
    t = ShopTables(spark, sf001)
    daily = planning.daily_targets(t.targets, t.season_weights)
    assert daily.select(F.spark_partition_id()).distinct().count() > 1
