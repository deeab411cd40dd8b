"""Planning on one shop with a known seasonal profile, mix and funnel."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.plans import planning

D = dt.date

# A seasonal profile: month weights (sum 224), week-of-month weights (sum 105)
# and day-slot weights (sum 100).
MONTH = [20, 16, 22, 25, 20, 16, 12, 10, 20, 25, 22, 16]
WEEK = [35, 25, 20, 15, 10]
SLOT = [17, 20, 23, 17, 13, 7, 3]
# Products: id, category, type, name, mix weight, list price, list cost.
PRODUCTS = [
    (0, "Products", "Accessories", "Wall Chargers", 5, 10, 6),
    (1, "Products", "Accessories", "Memory Cards", 5, 20, 12),
    (2, "Products", "Electronics", "Media Players", 10, 55, 32),
    (3, "Products", "Electronics", "GPS Units", 15, 90, 46),
    (4, "Products", "Electronics", "Tablets 10in", 45, 300, 190),
    (5, "Services", "Consulting", "Home Cinemas", 20, 100, 40),
]
# Funnel stages: stage, parent, rate in percent of the parent, position.
STAGES = [
    ("vis_total", None, 100.0, 1), ("vis_unique", "vis_total", 80.0, 2), ("vis_active", "vis_unique", 30.0, 3),
    ("vis_p_carts", "vis_active", 5.0, 4), ("vis_p_chkout", "vis_p_carts", 20.0, 5),
    ("vis_p_sales", "vis_p_chkout", 50.0, 6), ("vis_q_fill", "vis_active", 0.15, 7),
    ("vis_q_submit", "vis_q_fill", 20.0, 8), ("vis_q_accept", "vis_q_submit", 10.0, 9),
]


@pytest.fixture(scope="module")
def plan(spark):
    weights = [("ref", "month", i + 1, float(w)) for i, w in enumerate(MONTH)] + \
        [("ref", "week", i + 1, float(w)) for i, w in enumerate(WEEK)] + \
        [("ref", "slot", i + 1, float(w)) for i, w in enumerate(SLOT)]
    sw = spark.createDataFrame(weights, schemas.SEASON_WEIGHTS)
    set_at = dt.datetime(2013, 11, 1)
    targets = spark.createDataFrame([
        (1, 7, 2014, "revenue", Decimal("10000000.00"), "ref", set_at),
        (2, 7, 2014, "visits", Decimal("250000000.00"), "ref", set_at),
        (3, 8, 2014, "revenue", Decimal("0.00"), "ref", set_at),
        # A superseded revision of shop 8's target.
        (4, 8, 2014, "revenue", Decimal("5.00"), "ref", set_at - dt.timedelta(days=1)),
    ], schemas.TARGETS)
    products = spark.createDataFrame(
        [(i, c, t, n, None, Decimal(p), Decimal(k), float(w)) for i, c, t, n, w, p, k in PRODUCTS], schemas.PRODUCTS)
    stages = spark.createDataFrame(STAGES, schemas.FUNNEL_STAGES)
    return {"weights": sw, "targets": targets, "products": products, "stages": stages}


def test_shares_sum_below_one_unless_conserved(plan):
    shares = planning.seasonal_shares(planning.plan_calendar(plan["targets"]), plan["weights"])
    total = shares.agg(F.sum("share")).first()[0]
    assert total == pytest.approx(22337.1 / 23520, abs=1e-9)
    cons = planning.conserved_shares(shares).agg(F.sum("share_conserved")).first()[0]
    assert cons == pytest.approx(1.0, abs=1e-12)
    assert shares.count() == 365


def test_daily_targets_and_product_split(plan):
    daily = planning.daily_targets(plan["targets"], plan["weights"])
    shop7 = {(r["measure"], r["day"]): r["amount"] for r in daily.where("shop_id = 7").collect()}
    assert shop7[("revenue", D(2014, 1, 1))] == pytest.approx(50595.238095, abs=1e-5)
    assert shop7[("revenue", D(2014, 7, 6))] == pytest.approx(12500.0, abs=1e-6)
    assert sum(v for (m, _), v in shop7.items() if m == "revenue") == pytest.approx(9497066.33, abs=0.01)
    zero = daily.where("shop_id = 8").select("amount").distinct().collect()
    assert [r[0] for r in zero] == [0.0]
    mix = planning.product_mix(daily, plan["products"], 2014, carry=["list_price", "list_cost"])
    up = {(r["day"], r["prod_id"]): r for r in planning.units_and_price(mix).collect()}
    jan = up[(D(2014, 1, 1), 0)]
    assert (round(jan["revenue"], 2), jan["units"], round(jan["price"], 2)) == (2529.76, 253, 10.0)
    jul = up[(D(2014, 7, 6), 5)]
    assert (round(jul["revenue"], 2), jul["units"], round(jul["price"], 2)) == (2500.0, 25, 100.0)
    day_total = sum(r["revenue"] for (d, _), r in up.items() if d == D(2014, 7, 6))
    assert day_total == pytest.approx(12500.0, abs=1e-6)
    for r in up.values():
        assert r["units"] * float(PRODUCTS[r["prod_id"]][5]) >= r["revenue"] - 1e-4


def test_zero_revenue_gives_zero_units_and_no_price(spark, plan):
    mix = spark.createDataFrame([(D(2014, 1, 1), 0, 0.0, Decimal("10.00"), Decimal("6.00"))],
                                "day date, prod_id bigint, revenue double, list_price decimal(12,2), list_cost decimal(12,2)")
    row = planning.units_and_price(mix).collect()[0]
    assert (row["units"], row["price"], row["cost"]) == (0, None, Decimal("6.00"))


def test_funnel_rounds_halves_up(plan):
    daily = planning.daily_targets(plan["targets"], plan["weights"])
    fun = planning.plan_funnel(daily, plan["stages"]).where("shop_id = 7 AND day = DATE'2014-07-06'").collect()[0]
    assert [fun[c] for c in schemas.SITE_COUNTERS] == [312500, 250000, 75000, 3750, 750, 375, 113, 23, 2]


def test_calendar_follows_day_of_month(spark):
    years = spark.createDataFrame([(2016,), (2016,), (None,)], "year int")
    cal = {r["day"]: r for r in planning.calendar_of_years(years).collect()}
    assert len(cal) == 366
    assert (cal[D(2016, 2, 29)]["week"], cal[D(2016, 2, 29)]["slot"]) == (5, 1)
    assert (cal[D(2016, 1, 7)]["week"], cal[D(2016, 1, 7)]["slot"]) == (1, 7)
    assert (cal[D(2016, 1, 8)]["week"], cal[D(2016, 1, 8)]["slot"]) == (2, 1)
