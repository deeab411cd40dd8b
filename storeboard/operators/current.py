"""Current rows: the latest delivery per natural key.

Facts arrive as deliveries: exact repeats, later corrections and late rows.
The current value of a key is the delivery with the latest ``loaded_at``;
ties between different rows fall to the larger ``batch_id`` and then to the
larger revenue (NULL lowest) for sales, or the larger ``vis_total`` for site
counters.  The remaining columns break any further tie, so the pick never
depends on file order or partitioning.

Predicates on key columns (day ranges, scenario ids) commute with the
per-key pick, so callers pass them in and they are applied *before* the
shuffle; the Parquet scan then reads only the slice a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeboard import schemas


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``key``: the first under ``order`` (all descending)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _desc(cols: list[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


SALES_ORDER = ["loaded_at", "batch_id", "revenue", "units", "price", "cost"]
SITE_ORDER = ["loaded_at", "vis_total", *[c for c in schemas.SITE_COUNTERS if c != "vis_total"]]


def current_sales(sales: DataFrame, where: Column | None = None, scenarios: DataFrame | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """Current sales rows.  ``where`` may only use key columns; ``scenarios``
    (already filtered to the wanted scenario rows) restricts metric ids by a
    broadcast semi join, also before the per-key pick.  ``by`` names the key
    columns in another order, or with columns that follow from them."""
    df = sales
    if where is not None:
        df = df.where(where)
    if scenarios is not None:
        df = df.join(F.broadcast(scenarios.select("metric_id")), "metric_id", "left_semi")
    df = df.where(F.col("day").isNotNull() & F.col("shop_id").isNotNull()
                  & F.col("prod_id").isNotNull() & F.col("metric_id").isNotNull())
    cols = [c for c in SALES_ORDER if c in df.columns]
    return latest_per_key(df, by or schemas.SALES_KEY, _desc(cols))


def current_site(site: DataFrame, where: Column | None = None, scenarios: DataFrame | None = None,
                 by: list[str] | None = None) -> DataFrame:
    """Current site counter rows, with the same contract as :func:`current_sales`."""
    df = site
    if where is not None:
        df = df.where(where)
    if scenarios is not None:
        df = df.join(F.broadcast(scenarios.select("metric_id")), "metric_id", "left_semi")
    df = df.where(F.col("day").isNotNull() & F.col("shop_id").isNotNull() & F.col("metric_id").isNotNull())
    cols = [c for c in SITE_ORDER if c in df.columns]
    return latest_per_key(df, by or schemas.SITE_KEY, _desc(cols))


def current_targets(targets: DataFrame) -> DataFrame:
    """The target revision in force per (shop, year, measure): latest
    ``set_at``, then the larger ``target_id``."""
    df = targets.where(F.col("shop_id").isNotNull() & F.col("year").isNotNull() & F.col("measure").isNotNull())
    return latest_per_key(df, schemas.TARGET_KEY, _desc(["set_at", "target_id"]))


def scenario_rows(scenarios: DataFrame, *names: str) -> DataFrame:
    """Scenario rows whose ``metric_type`` is exactly one of ``names``.

    The scenario table has a fixed, tiny size, so it is always broadcast."""
    return scenarios.where(F.col("metric_type").isin(*names)).select("metric_id", "metric_type")


class SharedCurrent:
    """A stored table that already holds current rows (for example the table
    a streaming load keeps), shared by several widgets.

    The table is partitioned by ``month``; each widget reads only the months
    and days of its own period, and no widget repeats the per-key pick."""

    def __init__(self, current: DataFrame):
        self.current = current

    @classmethod
    def stored(cls, table: DataFrame) -> "SharedCurrent":
        """Wrap a stored table of current rows that has a ``month`` column."""
        return cls(table)

    def rows(self, period, scenarios: DataFrame | None) -> DataFrame:
        df = self.current
        if "month" in df.columns:
            df = df.where(F.col("month").between(F.lit(period.start.replace(day=1)), F.lit(period.end)))
        df = df.where(period.contains("day"))
        if scenarios is not None:
            df = df.join(F.broadcast(scenarios.select("metric_id")), "metric_id", "left_semi")
        return df
