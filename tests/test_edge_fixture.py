"""Period edges, NULLs, orphans, repeats and corrections on a hand-built shop."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from storeboard.plans import feed, kpis
from tests.fixtures import AS_OF, frames

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def series(df, col):
    return {r["day"]: (None if r[col] is None else r[col]) for r in df.collect()}


def test_trailing_revenue_counts_orphans_and_keeps_null_days(t):
    got = series(kpis.main_total_rev_7d(t["sales_day"], t["scenarios"], AS_OF), "revenue")
    assert got == {D(2014, 3, 6): Decimal("128.00"), D(2014, 3, 10): Decimal("57.00"),
                   D(2014, 3, 12): None, D(2014, 3, 20): Decimal("20.00")}


def test_year_to_date_starts_on_the_prior_day(t):
    row = kpis.bign_total_rev_ytd(t["sales_day"], t["scenarios"], AS_OF).collect()
    assert [(r["day"], r["revenue"]) for r in row] == [(AS_OF, Decimal("431.00"))]
    row = kpis.bign_total_rev_ytd(t["sales_day"], t["scenarios"], AS_OF, include_prior_day=False).collect()
    assert row[0]["revenue"] == Decimal("429.00")


def test_category_series(t):
    got = series(kpis.comp_prod_rev_7d(t["sales_day"], t["scenarios"], t["products"], AS_OF), "revenue")
    assert got == {D(2014, 2, 1): Decimal("8.00"), D(2014, 2, 17): Decimal("16.00"), D(2014, 2, 18): Decimal("32.00"),
                   D(2014, 3, 1): Decimal("100.00"), D(2014, 3, 10): Decimal("50.00"), D(2014, 3, 12): None,
                   D(2014, 3, 20): Decimal("20.00")}
    got = series(kpis.barc_serv_rev_7d(t["sales_day"], t["scenarios"], t["products"], AS_OF), "revenue")
    assert got == {D(2014, 3, 6): Decimal("128.00")}
    got = series(kpis.intv_elec_units_mtd(t["sales_day"], t["scenarios"], t["products"], AS_OF), "units")
    assert got == {D(2014, 3, 1): 3, D(2014, 3, 10): 2}


def test_site_totals_use_the_latest_delivery(t):
    act = kpis.activity_totals(t["wsite_day"], t["scenarios"], AS_OF).collect()[0]
    assert (act["last_day"], act["visits"], act["unique_visitors"], act["active"], act["carts"]) == \
        (D(2014, 3, 18), 300, 230, 74, 18)
    fun = kpis.purchase_funnel(t["wsite_day"], t["scenarios"], AS_OF).collect()[0]
    assert (fun["carts"], fun["checkouts"], fun["sales"]) == (16, 7, 3)


def test_scorecard_and_breakdown(t):
    card = {r["prod_id"]: r for r in kpis.scorecard(t["sales_day"], t["scenarios"], t["products"], AS_OF).collect()}
    assert sorted(card) == [0, 2, 10]
    assert (card[0]["revenue"], card[0]["profit"], card[0]["unit_price"], card[0]["unit_cost"], card[0]["units"]) == \
        (Decimal("20.00"), Decimal("-4.00"), Decimal("5.00"), Decimal("6.00"), 4)
    assert (card[2]["revenue"], card[2]["profit"], card[2]["units"]) == (Decimal("132.00"), Decimal("53.99"), 5)
    assert card[10]["profit"] is None and card[10]["unit_cost"] is None
    pie = {r["prod_id"]: r["revenue"] for r in kpis.breakdown(t["sales_day"], t["scenarios"], t["products"], AS_OF).collect()}
    assert pie == {0: Decimal("20.00"), 2: Decimal("132.00"), 5: Decimal("192.00"), 10: Decimal("50.00")}


def test_progress_cuts_actuals_inside_the_sum(t):
    got = {r["metric_type"]: (r["last_day"], r["revenue"]) for r in kpis.progress(t["sales_day"], t["scenarios"], AS_OF).collect()}
    assert got == {"real": (D(2014, 3, 25), Decimal("369.00")), "projected": (D(2014, 3, 31), Decimal("700.00")),
                   "stretch": (D(2014, 3, 15), Decimal("0.00"))}


def _feed(t, as_of):
    rows = feed.dashboard_records(t["sales_day"], t["wsite_day"], t["scenarios"], t["products"], as_of).collect()
    return sorted(rows, key=lambda r: (r["widget_pos"], r["record_pos"]))


def test_feed_records(t):
    rows = _feed(t, AS_OF)
    # 26 records of the two-scenario dashboard, plus one @max_value for the third scenario.
    assert len(rows) == 27
    by_key = {r["key"]: r for r in rows}
    assert json.loads(by_key["tabl_all_metrics_30d@rows"]["value_json"]) == [
        ["Cable", "20.00", "-4.00", "5.00", "6.00", "4"],
        ["Radio", "132.00", "53.99", "33.33", "20.00", "5"],
        ["Cable", "50.00", None, "25.00", None, "2"],
    ]
    assert by_key["tabl_all_metrics_30d@rows"]["date"] == "2014-03-10"
    assert json.loads(by_key["piec_prod_rev_30d@labels"]["value_json"]) == ["Cable", "Radio", "Setup", "Cable"]
    assert json.loads(by_key["piec_prod_rev_30d@values"]["value_json"]) == ["20.00", "132.00", "192.00", "50.00"]
    assert json.loads(by_key["pipe_wsite_act_mtd@values"]["value_json"]) == ["300", "230", "74", "18"]
    assert by_key["prog_tot_rev_mtd"]["value_json"] == '"369.00"'
    # The caption is dated like the scenario of highest id (the third one here).
    assert by_key["prog_tot_rev_mtd@label"]["date"] == "2014-03-15"
    points = [r for r in rows if r["widget_pos"] == 1]
    assert [r["record_pos"] for r in points] == [0, 1, 2, 3]
    assert [r["value_json"] for r in points] == ['"128.00"', '"57.00"', "null", '"20.00"']


def test_empty_periods_still_give_ten_records(t):
    rows = _feed(t, D(2020, 1, 15))
    assert len(rows) == 10
    keys = [(r["widget_pos"], r["key"], r["date"], r["value_json"]) for r in rows]
    assert keys[0] == (2, "bign_total_rev_ytd", "2020-01-15", "null")
    assert keys[1] == (6, "pipe_wsite_act_mtd@values", None, "[null,null,null,null]")
    assert (8, "tabl_all_metrics_30d@rows", "", "[]") in keys
    assert (9, "piec_prod_rev_30d@labels", "", "[]") in keys
    assert keys[-1] == (10, "prog_tot_rev_mtd@label", "", '"MTD"')


def test_envelope_keeps_nulls_and_order(t):
    doc = feed.envelopes(feed.dashboard_records(t["sales_day"], t["wsite_day"], t["scenarios"], t["products"],
                                                D(2020, 1, 15))).collect()[0]
    parsed = json.loads(doc["document"])
    assert doc["record_count"] == 10 and len(parsed["data"]) == 10
    assert parsed["data"][0] == {"key": "bign_total_rev_ytd", "date": "2020-01-15", "value": None}
    assert parsed["data"][1]["date"] is None
    assert parsed["data"][-1] == {"key": "prog_tot_rev_mtd@label", "date": "", "value": "MTD"}
