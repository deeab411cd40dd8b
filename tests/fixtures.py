"""Small hand-built shop tables with known answers, including odd rows:
exact repeats, later corrections, NULL measures, orphan products, a sale at a
loss, future-dated actuals and a third scenario."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storeboard import schemas

D = dt.date
AS_OF = D(2014, 3, 20)


def ts(day: str, hour: int = 6) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


SCENARIOS = [(0, "real", None), (1, "projected", None), (2, "stretch", "not reported")]

PRODUCTS = [
    (0, "Products", "Accessories", "Cable", None, money(5), money(2), 1.0),
    (2, "Products", "Electronics", "Radio", None, money(16), money(9), 1.0),
    (5, "Services", "Consulting", "Setup", None, money(64), money(30), 1.0),
    (10, "Products", "Electronics", "Cable", None, money(25), None, 1.0),
    (11, "Products", "Accessories", "Strap", None, money(3), money(1), 1.0),
]

# (day, prod_id, metric_id, revenue, price, cost, units); shop 1 unless noted.
_SALES = [
    ("2013-12-30", 0, 0, 1.00, 1.00, 0.50, 1),
    ("2013-12-31", 0, 0, 2.00, 2.00, 1.00, 1),
    ("2014-01-31", 0, 0, 4.00, 4.00, 2.00, 1),
    ("2014-02-01", 0, 0, 8.00, 4.00, 2.00, 2),
    ("2014-02-17", 2, 0, 16.00, 16.00, 9.00, 1),
    ("2014-02-18", 2, 0, 32.00, 16.00, 9.00, 2),
    ("2014-03-01", 2, 0, 100.00, 33.33, 20.00, 3),
    ("2014-03-05", 5, 0, 64.00, 64.00, 30.00, 1),
    ("2014-03-06", 5, 0, 128.00, 64.00, 30.00, 2),
    ("2014-03-10", 10, 0, 50.00, 25.00, None, 2),
    ("2014-03-10", 99, 0, 7.00, 7.00, 3.00, 1),
    ("2014-03-12", 0, 0, None, None, None, None),
    ("2014-03-20", 0, 0, 20.00, 5.00, 6.00, 4),
    ("2014-03-25", 0, 0, 500.00, 5.00, 2.00, 100),
    ("2014-03-01", 0, 1, 300.00, 5.00, 2.00, 60),
    ("2014-03-31", 0, 1, 400.00, 5.00, 2.00, 80),
    ("2014-04-01", 0, 1, 900.00, 5.00, 2.00, 180),
    ("2014-03-15", 0, 2, 999.00, 5.00, 2.00, 200),
]


def sales_rows():
    rows = []
    for i, (day, prod, metric, rev, price, cost, units) in enumerate(_SALES):
        rows.append((D.fromisoformat(day), 1, prod, metric, money(rev), money(price), money(cost), units,
                     ts(day), 100 + i))
    # An exact repeat of the 2014-03-20 row (same delivery twice).
    rows.append(rows[12])
    # A superseded first delivery of 2014-03-06: earlier loaded_at, other values.
    rows.append((D(2014, 3, 6), 1, 5, 0, money(1000), money(1000), money(30), 1, ts("2014-03-06", 1), 50))
    return rows


SITE = [
    ("2014-02-28", 0, 1000, 800, 240, 12, 6, 3, 4, 2, 1),
    ("2014-03-01", 0, 100, 80, 24, 6, 3, 2, 2, 1, 1),
    ("2014-03-18", 0, 200, 150, 50, 10, 4, 1, None, 0, 0),
    ("2014-03-18", 1, 900, 700, 200, 40, 8, 4, 3, 1, 0),
    ("2014-03-21", 0, 500, 400, 120, 9, 5, 2, 1, 1, 0),
]


def site_rows():
    rows = [(D.fromisoformat(d), 1, m, *vals, ts(d)) for d, m, *vals in SITE]
    # A later correction of 2014-03-01 that the loads must prefer, and its stale repeat.
    stale = (D(2014, 3, 1), 1, 0, 7, 7, 7, 7, 7, 7, 7, 7, 7, ts("2014-03-01", 0))
    rows.append(stale)
    return rows


def frames(spark):
    return {
        "scenarios": spark.createDataFrame(SCENARIOS, schemas.SCENARIOS),
        "products": spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        "sales_day": spark.createDataFrame(sales_rows(), schemas.SALES_DAY),
        "wsite_day": spark.createDataFrame(site_rows(), schemas.WSITE_DAY),
    }
