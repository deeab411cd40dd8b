"""Declared schemas of the shop tables and of the metric feed.

Tables are always read with these schemas instead of an inferred one, so a
delivery with a drifted column type fails at read time rather than silently
changing a result type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
TARGET_MONEY = DecimalType(16, 2)

SCENARIOS = StructType(
    [
        StructField("metric_id", LongType()),
        StructField("metric_type", StringType()),
        StructField("metric_desc", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("prod_id", LongType()),
        StructField("prod_cat", StringType()),
        StructField("prod_type", StringType()),
        StructField("prod_name", StringType()),
        StructField("prod_desc", StringType()),
        StructField("list_price", MONEY),
        StructField("list_cost", MONEY),
        StructField("mix_weight", DoubleType()),
    ]
)

SHOPS = StructType(
    [
        StructField("shop_id", LongType()),
        StructField("shop_name", StringType()),
        StructField("channel", StringType()),
        StructField("country_code", StringType()),
        StructField("city", StringType()),
        StructField("opened_on", DateType()),
        StructField("closed_on", DateType()),
    ]
)

SALES_DAY = StructType(
    [
        StructField("day", DateType()),
        StructField("shop_id", LongType()),
        StructField("prod_id", LongType()),
        StructField("metric_id", LongType()),
        StructField("revenue", MONEY),
        StructField("price", MONEY),
        StructField("cost", MONEY),
        StructField("units", IntegerType()),
        StructField("loaded_at", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)

SITE_COUNTERS = [
    "vis_total",
    "vis_unique",
    "vis_active",
    "vis_p_carts",
    "vis_p_chkout",
    "vis_p_sales",
    "vis_q_fill",
    "vis_q_submit",
    "vis_q_accept",
]

WSITE_DAY = StructType(
    [
        StructField("day", DateType()),
        StructField("shop_id", LongType()),
        StructField("metric_id", LongType()),
        *[StructField(c, IntegerType()) for c in SITE_COUNTERS],
        StructField("loaded_at", TimestampType()),
    ]
)

TARGETS = StructType(
    [
        StructField("target_id", LongType()),
        StructField("shop_id", LongType()),
        StructField("year", IntegerType()),
        StructField("measure", StringType()),
        StructField("amount", TARGET_MONEY),
        StructField("profile", StringType()),
        StructField("set_at", TimestampType()),
    ]
)

SEASON_WEIGHTS = StructType(
    [
        StructField("profile", StringType()),
        StructField("kind", StringType()),
        StructField("position", IntegerType()),
        StructField("weight", DoubleType()),
    ]
)

FUNNEL_STAGES = StructType(
    [
        StructField("stage", StringType()),
        StructField("parent_stage", StringType()),
        StructField("rate_pct", DoubleType()),
        StructField("stage_pos", IntegerType()),
    ]
)

FEED = StructType(
    [
        StructField("widget_pos", IntegerType()),
        StructField("record_pos", LongType()),
        StructField("key", StringType()),
        StructField("date", StringType()),
        StructField("value_json", StringType()),
    ]
)

TABLES = {
    "scenarios": SCENARIOS,
    "products": PRODUCTS,
    "shops": SHOPS,
    "sales_day": SALES_DAY,
    "wsite_day": WSITE_DAY,
    "targets": TARGETS,
    "season_weights": SEASON_WEIGHTS,
    "funnel_stages": FUNNEL_STAGES,
}

# Natural keys of the fact tables and primary keys of the dimensions.
SALES_KEY = ["day", "shop_id", "prod_id", "metric_id"]
SITE_KEY = ["day", "shop_id", "metric_id"]
TARGET_KEY = ["shop_id", "year", "measure"]
PRIMARY_KEYS = {
    "scenarios": ["metric_id"],
    "products": ["prod_id"],
    "sales_day": SALES_KEY,
    "wsite_day": SITE_KEY,
}

# Column length limits of the catalogue and scenario tables, in characters.
MAX_LENGTHS = {
    "scenarios": {"metric_type": 32, "metric_desc": 256},
    "products": {"prod_cat": 32, "prod_type": 32, "prod_name": 64, "prod_desc": 256},
}
NOT_NULL = {
    "scenarios": ["metric_id", "metric_type"],
    "products": ["prod_id", "prod_cat", "prod_type", "prod_name"],
    "sales_day": SALES_KEY,
    "wsite_day": SITE_KEY,
}
UNIQUE = {
    "scenarios": ["metric_type"],
    "products": ["prod_cat", "prod_type", "prod_name"],
}
