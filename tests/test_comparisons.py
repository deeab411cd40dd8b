"""Comparisons, learned seasons and rebuilt tables on small hand-built shops."""

import datetime as dt
import tempfile
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from storeboard import schemas
from storeboard.plans import comparisons, loads, planning
from tests.fixtures import frames, money, ts

D = dt.date


def sales(spark, rows):
    """(day, shop, product, revenue, loaded on) of actual sales."""
    return spark.createDataFrame(
        [(D.fromisoformat(day), shop, prod, 0, money(rev), None, None, 1, ts(loaded), i)
         for i, (day, shop, prod, rev, loaded) in enumerate(rows)], schemas.SALES_DAY)


def test_revenue_as_known_follows_corrections(spark):
    rows = [
        ("2014-03-01", 1, 1, 10, "2014-03-02"), ("2014-03-01", 1, 1, 10, "2014-03-02"),
        ("2014-03-01", 1, 2, 5, "2014-03-03"),
        ("2014-03-01", 1, 1, None, "2014-03-05"), ("2014-03-01", 1, 2, None, "2014-03-06"),
        ("2014-03-01", 1, 2, 7, "2014-03-07"),
    ]
    known = comparisons.revenue_as_known(sales(spark, rows), frames(spark)["scenarios"]).collect()
    assert sorted((r["known_on"].day, r["revenue"], r["n_rows"]) for r in known) == [
        (2, Decimal(10), 1), (3, Decimal(15), 2), (5, Decimal(5), 2), (6, None, 2), (7, Decimal(7), 2)]


def test_same_shop_growth_counts_shops_open_in_both_months(spark):
    shops = spark.createDataFrame([
        (1, "a", "web", "PT", D(2013, 1, 1), None), (2, "b", "web", "PT", D(2013, 1, 2), None),
        (3, "c", "web", "PT", D(2012, 1, 1), D(2014, 2, 27)),
    ], "shop_id long, shop_name string, channel string, country_code string, opened_on date, closed_on date")
    rows = [("2013-01-31", 1, 1, 10, "2014-03-02"), ("2014-01-01", 1, 1, 15, "2014-03-02"), ("2014-01-01", 2, 1, 99, "2014-03-02"),
            ("2013-01-05", 3, 1, 10, "2014-03-02"), ("2014-03-01", 1, 1, 15, "2014-03-02")]
    got = comparisons.same_shop_growth(sales(spark, rows), frames(spark)["scenarios"], shops, D(2014, 3, 30)).collect()
    assert sorted((r["month"].month, r["n_shops"], r["revenue"], r["revenue_before"], r["growth"]) for r in got) == [
        (1, 2, Decimal(15), Decimal(20), -0.25), (2, 2, None, None, None)]
    assert comparisons.same_shop_growth(sales(spark, rows), frames(spark)["scenarios"], shops, D(2014, 1, 30)).count() == 0


def season(spark):
    weights = [("flat", kind, i + 1, 1.0) for kind, size in planning.KINDS.items() for i in range(size)]
    return spark.createDataFrame(weights, schemas.SEASON_WEIGHTS)


def test_outlook_equals_actuals_at_the_end_of_the_year(spark):
    targets = spark.createDataFrame([(1, 1, 2014, "revenue", Decimal("100.00"), "flat", ts("2013-12-01")),
                                     (2, 2, 2014, "revenue", None, "unknown", ts("2013-12-01"))], schemas.TARGETS)
    sold = sales(spark, [("2014-01-01", 1, 1, 40, "2014-03-02")])
    scenarios = frames(spark)["scenarios"]

    def outlook(day):
        got = comparisons.shop_year_end_outlook(sold, scenarios, targets, season(spark), day).collect()
        return {r["shop_id"]: tuple(r)[1:] for r in got}

    assert outlook(D(2014, 12, 31)) == {1: (Decimal(100), Decimal(40), 40.0, -60.0), 2: (None, Decimal(0), None, None)}
    assert outlook(D(2014, 1, 1))[1][2] == pytest.approx(40 * 365)


def test_fitted_weights_reproduce_the_totals():
    calendar = pd.date_range("2014-01-01", "2014-12-31")
    days = pd.DataFrame({"profile": "p", "month": calendar.month, "week": (calendar.day - 1) // 7 + 1,
                         "slot": (calendar.day - 1) % 7 + 1})
    days["amount"] = np.random.default_rng(1).uniform(1, 9, len(days))
    got = planning.fitted_weights(days).set_index(["kind", "position"])["learned"]
    days["fit"] = [got["month", m] * got["week", w] * got["slot", s] for m, w, s in days[["month", "week", "slot"]].to_numpy()]
    days["fit"] *= days["amount"].sum() / days["fit"].sum()
    for kind in planning.KINDS:
        assert got[kind].sum() == pytest.approx(1)
        totals = days.groupby(kind)[["amount", "fit"]].sum()
        assert np.allclose(totals["amount"], totals["fit"], rtol=1e-9)
    days.loc[days["slot"] == 3, "amount"] = 0.0
    assert planning.fitted_weights(days)["learned"].isna().all()


def test_merged_products_keep_revenue_under_the_smallest_id(spark):
    t = frames(spark)
    twin = spark.createDataFrame([(99, "Products", "Accessories", "Cable", None, None, None, 1.0)], schemas.PRODUCTS)
    path = tempfile.mkdtemp(prefix="merged-") + "/t"
    merged = loads.merge_duplicate_products(spark, t["sales_day"], t["products"].union(twin), path)
    rows = sales(spark, [("2014-03-10", 1, 0, 5, "2014-03-11"), ("2014-03-10", 1, 99, 7, "2014-03-11")])
    assert merged.where("prod_id = 99").count() == 0
    both = loads.merge_duplicate_products(spark, rows, t["products"].union(twin), path).collect()
    assert [(r["prod_id"], r["revenue"], r["units"], r["profit"], r["n_merged"]) for r in both] == [(0, Decimal(12), 2, None, 2)]


def test_scenario_load_refuses_long_names_and_account_adds_up(spark):
    rows = spark.createDataFrame([(1, "real", None), (2, "real", ""), (3, "x" * 33, None), (4, None, "d" * 257)], schemas.SCENARIOS)
    work = tempfile.mkdtemp(prefix="scenarios-")
    kept = loads.load_scenarios(spark, rows, work + "/t", work + "/q")
    assert sorted(map(tuple, kept.collect())) == [(1, "real", None), (2, "real", "")]
    refused = spark.read.parquet(work + "/q")
    assert {r["metric_id"]: r["reason"] for r in refused.collect()} == {
        3: "length:metric_type", 4: "not_null:metric_type,length:metric_desc"}
    account = loads.account({"scenarios": rows}, {"scenarios": refused}, {"scenarios": kept}).collect()
    assert list(map(tuple, account)) == [("scenarios", 4, 2, 0, 2)]
