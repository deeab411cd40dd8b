"""Actual revenue set against plans, targets, earlier years and earlier knowledge.

Facts are summed per shop, month or day before they meet another table, so the
busiest shop is a few rows at each join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.functions import periods
from storeboard.operators.current import SALES_ORDER, current_sales, current_targets, latest_per_key, scenario_rows
from storeboard.plans import planning
from storeboard.plans.kpis import REAL, real_sales
from storeboard.plans.reports import revenue_to_date_by_shop, utc_date

MONEY = "decimal(22,2)"


def ratio(a: str, b: str) -> Column:
    """``a / b`` in floating point, NULL where either is NULL or ``b`` is 0."""
    return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))


def shop_plan_attainment_mtd(sales: DataFrame, scenarios: DataFrame, plan: DataFrame, as_of: dt.date) -> DataFrame:
    """Per shop: actual revenue month to date against the chain's product plan.

    ``plan`` is the stored plan (``day``, ``revenue``).  It has no shops, so every
    shop is set against the whole chain's plan and the attainments add up to the
    chain's own."""
    month = plan.where(periods.full_month(as_of).contains())
    to_date = F.sum(F.when(F.col("day") <= F.lit(as_of), F.col("revenue")))
    actual = real_sales(sales, scenarios, periods.mtd(as_of), ["revenue"]).groupBy("shop_id").agg(
        F.sum("revenue").cast(MONEY).alias("actual_to_date"))
    return actual.select(
        "shop_id", "actual_to_date",
        month.agg(to_date).scalar().alias("planned_to_date"),
        month.agg(F.sum("revenue")).scalar().alias("planned_month"),
    ).withColumn("attainment", ratio("actual_to_date", "planned_to_date"))


def revenue_as_known(sales: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each day's actual revenue as it was known after every date of delivery.

    The last delivery of a key on each date replaces the one before it, so it
    changes the day's total by the difference.  These changes are summed per day
    and date, and only those few rows are added up over time."""
    real = sales.join(F.broadcast(scenario_rows(scenarios, REAL).select("metric_id")), "metric_id", "left_semi")
    known = real.select(*schemas.SALES_KEY, *SALES_ORDER, utc_date(F.col("loaded_at")).alias("known_on"))
    for c in schemas.SALES_KEY:
        known = known.where(F.col(c).isNotNull())
    versions = latest_per_key(known, [*schemas.SALES_KEY, "known_on"], [F.col(c).desc_nulls_last() for c in SALES_ORDER])
    earlier = Window.partitionBy(*schemas.SALES_KEY).orderBy("known_on")
    changes = versions.select(
        "day", "known_on", "revenue", F.lag("revenue").over(earlier).alias("before"),
        (F.row_number().over(earlier) == 1).cast("long").alias("is_new"),
    ).groupBy("day", "known_on").agg(
        (F.coalesce(F.sum("revenue"), F.lit(0)) - F.coalesce(F.sum("before"), F.lit(0))).alias("revenue"),
        (F.count("revenue") - F.count("before")).alias("n_values"),
        F.sum("is_new").alias("n_rows"),
    )
    so_far = Window.partitionBy("day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "day", "known_on",
        F.when(F.sum("n_values").over(so_far) > 0, F.sum("revenue").over(so_far)).cast(MONEY).alias("revenue"),
        F.sum("n_rows").over(so_far).alias("n_rows"),
    )


def same_shop_growth(sales: DataFrame, scenarios: DataFrame, shops: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue of each finished month of T's year against the year before, per
    channel, over the shops open throughout both months."""
    january = as_of.replace(month=1, day=1)
    month_end = periods.full_month(as_of).end
    last = month_end if month_end == as_of else as_of.replace(day=1) - dt.timedelta(days=1)  # of the finished months
    months = F.sequence(F.lit(january), F.lit(as_of.replace(month=12, day=1)), F.expr("INTERVAL 1 MONTH"))
    comparable = shops.select("shop_id", "channel", "opened_on", "closed_on", F.explode(months).alias("month")).where(
        (F.last_day("month") <= F.lit(as_of)) & (F.col("opened_on") <= F.add_months("month", -12))
        & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.last_day("month"))))

    this_year = F.col("day").between(F.lit(january), F.lit(last))
    year_before = F.col("day").between(F.add_months(F.lit(january), -12), F.last_day(F.add_months(F.lit(last), -12)))
    cols = [*schemas.SALES_KEY, "loaded_at", "batch_id", "revenue"]
    current = current_sales(sales.select(*cols), where=this_year | year_before, scenarios=scenario_rows(scenarios, REAL))
    is_now = F.year("day") == as_of.year
    start = F.trunc("day", "month")
    per_shop = current.groupBy("shop_id", F.when(is_now, start).otherwise(F.add_months(start, 12)).alias("month")).agg(
        F.sum(F.when(is_now, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(~is_now, F.col("revenue"))).alias("revenue_before"),
    )
    return comparable.select("shop_id", "channel", "month").join(per_shop, ["shop_id", "month"], "left").groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("n_shops"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("revenue_before").cast(MONEY).alias("revenue_before"),
    ).withColumn("growth", ratio("revenue", "revenue_before") - 1)


def shop_year_end_outlook(sales: DataFrame, scenarios: DataFrame, targets: DataFrame, season_weights: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Where each shop's revenue ends the year if it keeps its pace, against its target.

    The revenue to date is scaled by the share of the year that its seasonal
    profile puts on the days so far."""
    year = F.lit(as_of.year).alias("year")
    shares = planning.seasonal_shares(planning.calendar_of_years(targets.sparkSession.range(1).select(year)), season_weights)
    season = shares.groupBy("profile").agg(
        F.sum("share").alias("whole"), F.sum(F.when(F.col("day") <= F.lit(as_of), F.col("share"))).alias("so_far"))
    target = current_targets(targets.where((F.col("year") == as_of.year) & (F.col("measure") == "revenue")))
    actual = revenue_to_date_by_shop(sales, scenarios, as_of)
    both = target.join(F.broadcast(season), "profile", "left").join(actual, "shop_id", "left").select(
        "shop_id", F.col("amount").alias("target"),
        F.coalesce(F.col("actual"), F.lit(0)).cast(MONEY).alias("actual_to_date"), ratio("whole", "so_far").alias("scale"))
    outlook = F.col("actual_to_date").cast("double") * F.col("scale")
    return both.select("shop_id", "target", "actual_to_date", outlook.alias("outlook"),
                       (outlook - F.col("target").cast("double")).alias("gap"))


def attainment_as_set(sales: DataFrame, scenarios: DataFrame, targets: DataFrame, season_weights: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """Each shop's revenue to date against the targets in force on each day of the year so far.

    A revision holds from the day it was set (UTC) until the next one, so it changes no
    earlier day.  Days before the first target have no plan."""
    january = F.lit(as_of.replace(month=1, day=1))
    rows = targets.where((F.col("year") == as_of.year) & (F.col("measure") == "revenue") & F.col("set_at").isNotNull())
    rows = rows.select("shop_id", "target_id", "amount", "profile", "set_at", utc_date(F.col("set_at")).alias("since"))
    last = latest_per_key(rows, ["shop_id", "since"], [F.col("set_at").desc(), F.col("target_id").desc_nulls_last()]).drop("set_at")
    none = rows.select("shop_id").distinct().select("shop_id", *[
        F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("target_id", "amount", "profile")], F.lit(None).cast("date").alias("since"))
    # The row without a date comes first and holds until the first target.
    following = F.lead("since").over(Window.partitionBy("shop_id").orderBy("since"))
    spans = last.unionByName(none).withColumn("until", F.least(F.date_sub(following, 1), F.lit(as_of))).withColumn("since", F.greatest("since", january))
    days = spans.where("since <= until").select("shop_id", "target_id", "amount", "profile", F.explode(F.sequence("since", "until")).alias("day"))

    year = targets.sparkSession.range(1).select(F.lit(as_of.year).alias("year"))
    shares = planning.seasonal_shares(planning.calendar_of_years(year), season_weights).select("profile", "day", "share")
    actual = real_sales(sales, scenarios, periods.year_to_date(as_of), ["revenue"]).groupBy("shop_id", "day").agg(F.sum("revenue").alias("actual"))
    planned = days.join(F.broadcast(shares), ["profile", "day"], "left").join(actual, ["shop_id", "day"], "left")
    so_far = Window.partitionBy("shop_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return planned.withColumn("planned", F.col("amount").cast("double") * F.col("share")).select(
        "shop_id", "day", "target_id", "planned",
        F.coalesce(F.sum("planned").over(so_far), F.lit(0.0)).alias("planned_to_date"),
        F.coalesce(F.sum("actual").over(so_far), F.lit(0)).cast(MONEY).alias("actual_to_date"),
    ).withColumn("attainment", ratio("actual_to_date", "planned_to_date"))
