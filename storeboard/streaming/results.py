"""Results kept current by the streaming loads."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard.operators.current import SharedCurrent, scenario_rows
from storeboard.plans import feed, kpis, loads
from storeboard.sources import feed_io, tables
from storeboard.streaming.loads import refresh_months


def daily_revenue(current_sales: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Actual revenue and distinct products per shop and day from current rows.

    Within one scenario every current row of a shop and day is another product, so
    rows are counted there, which needs no shuffle by product."""
    wanted = scenario_rows(scenarios, kpis.REAL).select("metric_id")
    products = F.countDistinct("prod_id") if wanted.distinct().limit(2).count() > 1 else F.count("prod_id")
    real = current_sales.join(F.broadcast(wanted), "metric_id", "left_semi")
    return real.groupBy("shop_id", "day").agg(F.sum("revenue").alias("revenue"), products.alias("n_products"))


def monthly_site_activity(current_site: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Monthly site activity per shop from current rows."""
    real = current_site.join(F.broadcast(scenario_rows(scenarios, kpis.REAL).select("metric_id")), "metric_id", "left_semi")
    agg = real.groupBy("shop_id", F.trunc("day", "month").alias("month")).agg(
        F.max("day").alias("last_day"),
        F.sum("vis_total").alias("visits"), F.sum("vis_unique").alias("unique_visitors"),
        F.sum("vis_active").alias("active"),
        (F.sum("vis_p_carts") + F.sum("vis_q_fill")).alias("carts"),
        F.sum("vis_p_sales").alias("sales"),
    )
    return agg.select("shop_id", "month", "last_day", "visits", "unique_visitors", "active", "carts", "sales")


def daily_revenue_hook(scenarios: DataFrame, facts_path: str, result_path: str):
    def hook(spark: SparkSession, batch: DataFrame, months: list) -> None:
        current = loads.read_fact_table(spark, facts_path, "sales_day", months)
        refresh_months(spark, result_path, months, lambda rows: daily_revenue(rows, scenarios), current)
    return hook


def site_activity_hook(scenarios: DataFrame, facts_path: str, result_path: str):
    def hook(spark: SparkSession, batch: DataFrame, months: list) -> None:
        current = loads.read_fact_table(spark, facts_path, "wsite_day", months)
        refresh_months(spark, result_path, months, lambda rows: monthly_site_activity(rows, scenarios), current)
    return hook


def feed_hook(kind: str, scenarios: DataFrame, products: DataFrame, sales_path: str, site_path: str,
              feed_path: str, as_of: dt.date):
    """Republish the dashboard feed after a batch of ``kind``.

    Only the widgets that show facts of this kind are computed from the stored
    current rows; the records of the others are kept."""
    def records_of(spark: SparkSession, part: str) -> DataFrame:
        if part == "sales_day":
            return feed.sales_records(_stored(spark, sales_path, part), scenarios, products, as_of)
        return feed.feed_stages(_stored(spark, site_path, part), scenarios, as_of)

    def hook(spark: SparkSession, batch: DataFrame, months: list) -> None:
        parts = {part: f"{feed_path}/parts/{part}" for part in loads.FACTS}
        for part, path in parts.items():
            if part == kind or not tables.path_exists(spark, f"{path}/_SUCCESS"):
                feed_io.write_records(records_of(spark, part), path)
        records = reduce(DataFrame.unionByName, [feed_io.read_records(spark, path) for path in parts.values()])
        feed_io.write_records(records, feed_path + "/records")
        stored = feed_io.read_records(spark, feed_path + "/records")
        feed_io.write_documents(feed.envelopes(stored), feed_path + "/document")
    return hook


SHOP_DOCUMENTS = "batch string, record_count bigint, document string"
SHOP_RECORDS = "shop_id bigint, widget_pos int, record_pos bigint, key string, date string, value_json string"
#: Shops are published in so many groups, each a folder, however many shops there are.
SHOP_GROUPS = 256


def shop_feed_hooks(scenarios: DataFrame, products: DataFrame, sales_path: str, site_path: str,
                    documents_path: str, as_of: dt.date, kept_path: str) -> dict:
    """For each kind of facts, the hook that republishes the feed documents of the shops
    that a batch has rows for.

    All documents of their groups are made anew from the stored current rows, so each
    group is replaced as a whole and a replayed batch publishes the same again.

    Within a run only sales batches change what the sales widgets show.  Their records are
    kept below ``kept_path``, and a batch of site counters computes them only for groups
    that have none yet or gained a shop."""
    group = F.pmod(F.xxhash64("shop_id"), F.lit(SHOP_GROUPS)).cast("int")
    kept: dict[int, str] = {}  # the folder with the latest records of each group

    def groups_of(shops: DataFrame) -> list[int]:
        return [r["shop_group"] for r in shops.select(group.alias("shop_group")).distinct().collect()]

    def kept_records(spark: SparkSession, groups: list[int]) -> DataFrame:
        folders = {kept[g] for g in groups}
        return reduce(DataFrame.unionByName, [
            spark.read.schema(SHOP_RECORDS).parquet(folder).where(group.isin([g for g in groups if kept[g] == folder]))
            for folder in sorted(folders)])

    def hook_of(kind: str):
        def hook(spark: SparkSession, batch: DataFrame, months: list) -> None:
            shops = batch.where("shop_id is not null").select("shop_id")
            groups = groups_of(shops)
            if not groups:
                return
            sales, site = (_stored_or_empty(spark, path, k) for path, k in ((sales_path, "sales_day"), (site_path, "wsite_day")))
            outdated, known = groups, [g for g in groups if g in kept]
            if kind != "sales_day" and known:
                outdated = groups_of(shops.join(kept_records(spark, known), "shop_id", "left_anti"))
            if outdated:
                folder = f"{kept_path}/{uuid.uuid4().hex}"
                facts = [df.where(group.isin(outdated)) for df in (sales, site)]
                feed.sales_records(SharedCurrent.stored(facts[0]), scenarios, products, as_of, ["shop_id"],
                                   feed.feed_entities(*facts, ["shop_id"])).write.parquet(folder)
                kept.update(dict.fromkeys(outdated, folder))
            records = kept_records(spark, groups)
            documents = feed.shop_documents(
                SharedCurrent.stored(sales), SharedCurrent.stored(site.where(group.isin(groups))), scenarios, products,
                as_of, records.select("shop_id").distinct(), records)
            grouped = documents.withColumn("shop_group", F.pmod(F.xxhash64(F.col("batch").cast("long")), F.lit(SHOP_GROUPS)).cast("int"))
            tables.replace_partitions(grouped.repartition("shop_group"), documents_path, ["shop_group"])
        return hook
    return {kind: hook_of(kind) for kind in loads.FACTS}


def _stored(spark: SparkSession, path: str, kind: str) -> SharedCurrent:
    return SharedCurrent.stored(_stored_or_empty(spark, path, kind))


def _stored_or_empty(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The stored current rows with their ``month`` partition column."""
    schema = loads.FACTS[kind][0]
    if tables.path_exists(spark, path):
        return tables.read_stored(spark, path, schema, {"month": loads.MONTH})
    return spark.createDataFrame([], tables.read_stored_schema(schema, {"month": loads.MONTH}))
