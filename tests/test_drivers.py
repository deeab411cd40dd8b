"""Plan gaps, forecasts, levels, gaps and balanced plans on small hand-built shops."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest

from storeboard import schemas
from storeboard.functions.periods import Period
from storeboard.plans import assortment, comparisons, drivers, planning, series, shortfall
from tests.fixtures import frames, money, ts
from tests.test_comparisons import sales, season

D = dt.date


def facts(spark, rows):
    """(day, shop, product, scenario, revenue, units) as delivered the day after."""
    return spark.createDataFrame(
        [(D.fromisoformat(day), shop, prod, metric, money(rev), None, None, units, ts(day), i)
         for i, (day, shop, prod, metric, rev, units) in enumerate(rows)], schemas.SALES_DAY)


def test_gap_effects_add_up_and_twice_the_units_are_volume_alone(spark):
    rows = [
        ("2014-03-01", 1, 1, 1, 100, 10), ("2014-03-01", 1, 2, 1, 60, 3), ("2014-03-02", 1, 1, 0, 200, 20), ("2014-03-02", 1, 2, 0, 120, 6),
        ("2014-03-01", 2, 1, 1, 100, 10), ("2014-03-01", 2, 1, 0, 60, 5), ("2014-03-01", 2, 9, 0, 40, 5),
        ("2014-03-01", 3, 1, 0, 7, 1), ("2013-12-31", 3, 1, 0, 900, 1), ("2014-03-21", 3, 1, 0, 900, 1),
    ]
    got = {r["shop_id"]: tuple(r)[1:] for r in drivers.plan_gap_drivers(facts(spark, rows), frames(spark)["scenarios"], D(2014, 3, 20)).collect()}
    assert got == {
        1: (320, 160, 160, pytest.approx(160), pytest.approx(0), pytest.approx(0)),
        # Half of the ten planned units were sold at 12 instead of 10; the unplanned product brought the rest.
        2: (100, 100, 0, pytest.approx(0), pytest.approx(-10), pytest.approx(10)),
        3: (7, 0, 7, None, None, None),
    }


def test_subtotals_count_a_shop_once(spark):
    shops = spark.createDataFrame([(1, "web", "PT"), (2, "web", "ES")], "shop_id long, channel string, country_code string")
    rows = [("2014-03-01", 1, 0, 0, 5, 1), ("2014-04-01", 1, 5, 0, 7, 2), ("2014-04-01", 2, 5, 0, None, None), ("2014-04-01", 2, 99, 0, 50, 1)]
    t = frames(spark)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in drivers.revenue_subtotals(facts(spark, rows), t["scenarios"], shops, t["products"]).collect()}
    assert got[None, None, None, None] == (12, 3, 2)
    assert got["web", None, "Services", None] == (7, 2, 2)
    assert got[None, "PT", None, None] == (12, 3, 1)
    assert got["web", "ES", "Services", D(2014, 4, 1)] == (None, None, 1)


def test_forecast_of_a_steady_week_is_exact():
    values = np.tile([10.0, 20, 30, 40, 50, 60, 70], 5)[:33]
    forecast, band = series.seasonal_forecast(values, 30)
    assert forecast == pytest.approx([values[(33 + h) % 7] for h in range(30)])
    assert band[:26] == pytest.approx(np.zeros(26)) and np.isnan(band[26:]).all()
    # One day off by 10 lifts the level by 1 and its weekday by another 1.
    forecast, _ = series.seasonal_forecast(np.append(np.full(7, 5.0), 15.0), 7)
    assert forecast == pytest.approx([6, 6, 6, 6, 6, 6, 7])


def test_forecasts_and_levels_of_shops(spark):
    rows = [(str(D(2014, 1, 1) + dt.timedelta(days=i)), 1, 1, 0, 10 if i < 40 else 110, 1) for i in range(79)]
    rows += [("2014-03-16", 2, 1, 0, 8, 1), ("2014-03-20", 2, 1, 0, None, 1)]
    t, scenarios = facts(spark, rows), frames(spark)["scenarios"]
    levels = sorted(map(tuple, series.shop_revenue_levels(t, scenarios, D(2014, 3, 20)).collect()))
    assert levels == [(1, D(2014, 1, 1), D(2014, 2, 9), 10.0, None), (1, D(2014, 2, 10), D(2014, 3, 20), 110.0, 100.0),
                      (2, D(2014, 3, 16), D(2014, 3, 20), 1.6, None)]
    coming = series.shop_revenue_forecast(t, scenarios, D(2014, 3, 20)).collect()
    assert {r["shop_id"] for r in coming} == {1} and len(coming) == 30  # five days are too few
    assert all(r["high"] - r["forecast"] == pytest.approx(r["band"]) for r in coming)


def test_level_runs_cost_least():
    pick = np.random.default_rng(5)

    def cost(values, cuts):
        price = np.mean(np.diff(values) ** 2) * np.log(len(values))
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, cuts[1:]))

    for _ in range(30):
        values = np.repeat(pick.integers(0, 6, 4), 4)[: pick.integers(9, 16)].astype(float)
        values = values + pick.normal(size=len(values)) * 0.5
        n = len(values)
        every = [[0, *c, n] for k in range(4) for c in combinations(range(1, n), k) if all(b - a >= 3 for a, b in zip([0, *c], [*c, n]))]
        runs = series.level_runs(values, least=3)
        assert [a for a, _ in runs] + [n] == min(every, key=lambda c: cost(values, c))
        assert series.level_runs(2 * values, least=3) == runs
    assert series.level_runs(np.full(60, 3.3)) == [(0, 60)]


def test_delivery_gaps_lie_between_deliveries_of_open_shops(spark):
    shops = spark.createDataFrame([
        (1, D(2013, 1, 1), None), (2, D(2014, 3, 4), D(2014, 3, 6)), (3, D(2014, 3, 9), D(2014, 3, 8)), (4, D(2014, 3, 19), None),
    ], "shop_id long, opened_on date, closed_on date")
    rows = [(f"2014-03-{d:02}", 1, p, 0, None, None) for d in (2, 3, 7, 7, 20, 25) for p in (1, 2)] + [("2014-03-05", 1, 1, 1, 5, 1), ("2014-03-01", 8, 1, 0, 1, 1)]
    got = series.delivery_gaps(facts(spark, rows), frames(spark)["scenarios"], shops, D(2014, 3, 20)).collect()
    assert sorted((r[0], r[1].day, r[2].day, r[3]) for r in got) == [(1, 1, 1, 1), (1, 4, 6, 3), (1, 8, 19, 12), (2, 4, 6, 3), (4, 19, 20, 2)]


def test_overlap_is_answered_from_stored_sketches(spark):
    rows = [("2014-03-01", 1, p, 0, 1, 1) for p in range(50)] + [("2014-03-09", 1, p, 0, None, 1) for p in range(40, 60)] + [("2014-03-09", 2, 7, 0, 1, 1), ("2014-03-09", 3, 7, 1, 1, 1)]
    scenarios = frames(spark)["scenarios"]
    early, late = Period(D(2014, 3, 1), D(2014, 3, 5)), Period(D(2014, 3, 9), D(2014, 3, 9))
    stored = assortment.product_sketches(facts(spark, rows + rows[:5]), scenarios)
    assert sorted(map(tuple, assortment.assortment_overlap(stored, early, late).collect())) == [(1, 50, 20, 10), (2, 0, 1, 0)]
    assert sorted(map(tuple, assortment.assortment_overlap(stored, late, early).collect())) == [(1, 20, 50, 10), (2, 1, 0, 0)]


def test_a_revised_target_changes_no_earlier_day(spark):
    first = (1, 1, 2014, "revenue", Decimal("365.00"), "flat", ts("2014-01-03"))
    revised = (2, 1, 2014, "revenue", Decimal("730.00"), "flat", ts("2014-01-05", 23))
    sold = sales(spark, [("2014-01-01", 1, 1, 4, "2014-03-02"), ("2014-01-06", 1, 1, 2, "2014-03-02")])

    def days(targets):
        rows = comparisons.attainment_as_set(sold, frames(spark)["scenarios"], spark.createDataFrame(targets, schemas.TARGETS), season(spark), D(2014, 1, 6))
        return {r["day"].day: tuple(r)[2:] for r in rows.collect()}

    before, after = days([first]), days([first, revised])
    assert [after[d][0] for d in range(1, 7)] == [None, None, 1, 1, 2, 2]
    assert all(after[d] == before[d] for d in range(1, 5)) and after[2] == (None, None, 0.0, 4, None)
    assert after[5][1] == pytest.approx(2 * before[5][1])
    assert after[6][3] == 6 and after[6][4] == pytest.approx(6 / (after[3][1] * 2 + after[5][1] * 2))


def test_whole_units_add_up_to_the_year(spark):
    rows = [(D(2014, 1, d), 1, r, 10.0) for d, r in ((1, 14.0), (2, 16.0), (3, 16.0), (4, 0.0))] + [(D(2014, 1, 1), 2, 5.0, 0.0), (D(2014, 1, 1), 3, None, 1.0)]
    got = planning.whole_units(spark.createDataFrame(rows, "day date, prod_id long, revenue double, list_price double")).collect()
    # 1.4 + 1.6 + 1.6 is 4.6, so 5: two units are missing after rounding down.
    assert sorted((r["prod_id"], r["day"].day, r["units"]) for r in got) == [(1, 1, 1), (1, 2, 2), (1, 3, 2), (1, 4, 0), (2, 1, None), (3, 1, None)]


def every_set(parts, share):
    """All sets of slices, smallest first, as the search must rank them."""
    names = {n for p in parts for n in product(*((x, None) for x in p))}
    inside = {n: {p for p in parts if all(a is None or a == b for a, b in zip(n, p))} for n in names}
    fit = [n for n in names if all(parts[p] >= 0 for p in inside[n]) and any(parts[p] > 0 for p in inside[n])]
    wanted = share * sum(x for x in parts.values() if x > 0)
    for size in range(1, len(fit) + 1):
        found = []
        for chosen in combinations(fit, size):
            held = sum(parts[p] for p in set().union(*(inside[n] for n in chosen)))
            if held >= wanted - 1e-6:
                found.append((-round(held, 2), -sum(n.count(None) for n in chosen), sorted(map(shortfall.text_order, chosen)), sorted(chosen, key=shortfall.text_order)))
        if found:
            return min(found)[3]
    return []


def test_slices_are_the_fewest_of_all_sets():
    pick = random.Random(2)
    for _ in range(60):
        parts = {p: float(pick.choice([0, 1, 2, 5, 9, 9, -1])) for p in product("ab", "xyz", "MN") if pick.random() < 0.8}
        got = shortfall.fewest_slices(parts, 0.8)
        assert sorted(got, key=shortfall.text_order) == every_set(parts, 0.8)
    assert shortfall.fewest_slices({("a", "x", "M"): -1.0}, 0.8) == []
