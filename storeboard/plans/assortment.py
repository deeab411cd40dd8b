"""How many products a shop sold in any period, from stored summaries.

For every shop and day a sketch of its products is stored.  Sketches of any days can be
merged and intersected, so further periods are answered without the sales rows.  Up to
``2 ** PRECISION`` products the counts are exact; beyond that they are off by less than one
percent in most cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.functions.periods import Period
from storeboard.operators.current import scenario_rows
from storeboard.plans.kpis import REAL

PRECISION = 14


def product_sketches(sales: DataFrame, scenarios: DataFrame) -> DataFrame:
    """(shop_id, day, month, products): a sketch of the products with an actual sales row.

    Repeated and corrected deliveries name the same product again, which changes no sketch."""
    real = sales.join(F.broadcast(scenario_rows(scenarios, REAL)), "metric_id", "left_semi").where("shop_id is not null and day is not null")
    sketch = F.theta_sketch_agg("prod_id", PRECISION)
    return real.groupBy("shop_id", "day").agg(sketch.alias("products")).withColumn("month", F.trunc("day", "month"))


def assortment_overlap(sketches: DataFrame, a: Period, b: Period) -> DataFrame:
    """Per shop: the number of products sold in ``a``, in ``b`` and in both."""
    touched = F.lit(False)
    for period in (a, b):
        touched = touched | F.col("month").between(F.lit(period.start.replace(day=1)), F.lit(period.end))
    rows = sketches.where(touched & (a.contains() | b.contains()))
    merged = rows.groupBy("shop_id").agg(*[
        F.theta_union_agg(F.when(period.contains(), F.col("products")), PRECISION).alias(name) for name, period in (("a", a), ("b", b))])
    return merged.select(
        "shop_id", F.theta_sketch_estimate("a").alias("products_a"), F.theta_sketch_estimate("b").alias("products_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"))
