"""Totals keep the type of a single sum, however many levels they pass."""

import datetime as dt

import pytest

from storeboard import jobs

AS_OF = dt.date(2026, 6, 20)
TOTALS = [
    "main_total_rev_7d", "bign_total_rev_ytd", "comp_prod_rev_7d", "barc_serv_rev_7d", "intv_elec_units_mtd",
    "tabl_all_metrics_30d", "piec_prod_rev_30d", "prog_tot_rev_mtd", "shop_units_by_type_mtd",
    "daily_revenue_by_category", "category_revenue_by_month", "scenario_totals_by_month",
    "revenue_by_channel_country", "top_products_by_category", "orphan_sales", "sales_outside_shop_dates",
    "ytd_revenue_history", "actual_vs_plan_daily", "plan_attainment_ytd", "late_delivery_report",
]
WANT = {"revenue": "decimal(22,2)", "units": "bigint", "profit": "decimal(34,2)", "n_rows": "bigint",
        "actual": "decimal(22,2)", "planned": "decimal(22,2)", "late_revenue": "decimal(22,2)"}


@pytest.mark.parametrize("name", TOTALS)
def test_total_types(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001, as_of=AS_OF)
    for f in df.schema.fields:
        if f.name in WANT:
            assert f.dataType.simpleString() == WANT[f.name], (name, f.name, f.dataType.simpleString())
