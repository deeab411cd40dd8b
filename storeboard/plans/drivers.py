"""Why revenue is off its plan, and where: additive effects and subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.functions import periods
from storeboard.operators.current import current_sales, scenario_rows
from storeboard.plans.kpis import PROJECTED, REAL

MONEY = "decimal(22,2)"


def plan_gap_drivers(sales: DataFrame, scenarios: DataFrame, as_of: dt.date) -> DataFrame:
    """Each shop's gap to plan, year to date, as volume, mix and price effects that add up to it.

    * volume: the planned revenue scaled by the units sold against those planned,
    * price: what the planned products brought in above their planned revenue per unit,
    * mix: the rest, from selling other products than planned.

    The effects are NULL for a shop without planned units."""
    wanted = scenario_rows(scenarios, REAL, PROJECTED)
    cols = [*schemas.SALES_KEY, "loaded_at", "batch_id", "revenue", "units"]
    current = current_sales(sales.select(*cols), where=periods.year_to_date(as_of).contains(), scenarios=wanted)
    typed = current.join(F.broadcast(wanted), "metric_id")

    def total(measure: str, scenario: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("metric_type") == scenario, F.col(measure))), F.lit(0))

    per_product = typed.groupBy("shop_id", "prod_id").agg(
        total("revenue", REAL).cast(MONEY).alias("actual"), total("revenue", PROJECTED).cast(MONEY).alias("planned"),
        total("units", REAL).alias("sold"), total("units", PROJECTED).alias("to_sell"))
    at_plan_price = F.col("sold") * F.col("planned").cast("double") / F.col("to_sell")
    per_shop = per_product.groupBy("shop_id").agg(
        F.sum("actual").cast(MONEY).alias("actual"), F.sum("planned").cast(MONEY).alias("planned"),
        F.sum("sold").alias("sold"), F.sum("to_sell").alias("to_sell"),
        F.coalesce(F.sum(F.when(F.col("to_sell") > 0, F.col("actual").cast("double") - at_plan_price)), F.lit(0.0)).alias("price"))
    gap = F.col("actual") - F.col("planned")
    some = F.col("to_sell") > 0
    volume = F.when(some, F.col("planned").cast("double") * (F.col("sold") / F.col("to_sell") - 1))
    return per_shop.select(
        "shop_id", "actual", "planned", gap.cast("decimal(23,2)").alias("gap"), volume.alias("volume_effect"),
        (gap.cast("double") - volume - F.col("price")).alias("mix_effect"), F.when(some, F.col("price")).alias("price_effect"))


def revenue_subtotals(sales: DataFrame, scenarios: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Actual revenue by channel, country, category and month with every subtotal.

    A NULL column stands for all its values together.  Facts are summed per shop,
    category and month first, so that what is multiplied for the 16 levels is short."""
    cols = [*schemas.SALES_KEY, "loaded_at", "batch_id", "revenue", "units"]
    current = current_sales(sales.select(*cols), scenarios=scenario_rows(scenarios, REAL))
    month = F.trunc("day", "month").alias("month")
    per_product = current.groupBy("shop_id", "prod_id", month).agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    per_category = per_product.join(products.select("prod_id", "prod_cat"), "prod_id").groupBy("shop_id", "prod_cat", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    rows = per_category.join(shops.select("shop_id", "channel", "country_code"), "shop_id")
    return rows.cube("channel", "country_code", "prod_cat", "month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units").alias("units"), F.count_distinct("shop_id").alias("n_shops"))
