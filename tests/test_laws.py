"""Relations that must hold between jobs on the shop tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from storeboard import jobs

AS_OF = dt.date(2026, 6, 20)
FOLDERS = ["sf0.01", "odd"]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_shop_trends_sum_to_the_chain_trend(spark, folder):
    root = _root(folder)
    chain = _map(jobs.main_total_rev_7d(spark, root, as_of=AS_OF), "day", "revenue")
    shops = _map(jobs.shop_revenue_trend(spark, root, as_of=AS_OF).groupBy("day").agg(F.sum("revenue").alias("r")), "day", "r")
    assert chain == shops


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_rows_equal_the_category_widget(spark, folder):
    root = _root(folder)
    services = _map(jobs.daily_revenue_by_category(spark, root, as_of=AS_OF).where("prod_cat = 'Services'"), "day", "revenue")
    assert services == _map(jobs.barc_serv_rev_7d(spark, root, as_of=AS_OF), "day", "revenue")
    units = jobs.shop_units_by_type_mtd(spark, root, as_of=AS_OF).where("prod_type = 'Electronics'") \
        .groupBy("day").agg(F.sum("units").alias("u"))
    assert _map(units, "day", "u") == _map(jobs.intv_elec_units_mtd(spark, root, as_of=AS_OF), "day", "units")


@pytest.mark.parametrize("folder", FOLDERS)
def test_breakdown_lists_are_aligned(spark, folder):
    rows = {r["key"]: json.loads(r["value_json"]) for r in jobs.feed_breakdown(spark, _root(folder), as_of=AS_OF).collect()}
    assert len(rows["piec_prod_rev_30d@values"]) == len(rows["piec_prod_rev_30d@labels"])
    assert len(rows["piec_prod_rev_30d@values"]) == jobs.piec_prod_rev_30d(spark, _root(folder), as_of=AS_OF).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_split_sums_to_the_day_plan(spark, folder):
    root = _root(folder)
    mix = jobs.plan_product_mix(spark, root, as_of=AS_OF).groupBy("day").agg(F.sum("revenue").alias("s"))
    daily = jobs.plan_daily_targets(spark, root).where("measure = 'revenue' AND year(day) = 2026") \
        .groupBy("day").agg(F.sum("amount").alias("r"))
    got, want = _map(mix, "day", "s"), _map(daily, "day", "r")
    assert len(got) == 365
    for d, s in got.items():
        assert s == pytest.approx(want.get(d) or 0.0, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_and_reforecast(spark, folder):
    root = _root(folder)
    shares = jobs.plan_seasonal_shares(spark, root).groupBy("profile", F.year("day").alias("y")).agg(F.sum("share").alias("s"))
    assert all(r["s"] is None or r["s"] <= 1 + 1e-12 for r in shares.collect())
    cons = jobs.plan_conserved_shares(spark, root).groupBy("profile", F.year("day").alias("y")).agg(F.sum("share_conserved").alias("s"))
    assert all(r["s"] is None or abs(r["s"] - 1) < 1e-9 for r in cons.collect())
    spread = jobs.plan_reforecast_remaining(spark, root, as_of=AS_OF).groupBy("shop_id").agg(F.sum("amount").alias("s"))
    targets = jobs.load_targets(spark, root).where("year = 2026 AND measure = 'revenue'")
    real_ytd = jobs.actual_vs_plan_daily(spark, root, as_of=AS_OF).groupBy("shop_id").agg(F.sum("actual").alias("a"))
    remaining = {r["shop_id"]: (None if r["amount"] is None else float(r["amount"]) - float(r["a"] or 0))
                 for r in targets.join(real_ytd, "shop_id", "left").collect()}
    for r in spread.collect():
        want = remaining[r["shop_id"]]
        if want is None:
            assert r["s"] is None
        else:
            assert r["s"] == pytest.approx(want, rel=1e-9, abs=1e-4)
