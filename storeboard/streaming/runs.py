"""Streaming jobs over folders of arriving delivery files.

Each job keeps its state under ``out_dir``: ``table`` (the loaded current
rows), ``checkpoint`` (stream progress), ``quarantine`` (rows with a NULL key)
and, where it maintains a result, ``result`` or ``feed``.  Calling a job again
with the same ``out_dir`` resumes from the checkpoint: only files that arrived
since are processed.  A call processes what has arrived and returns; a scheduler
calls it as often as needed, or :func:`start_fact_stream` runs without an end.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from storeboard import schemas
from storeboard.plans import loads
from storeboard.sources import feed_io, tables
from storeboard.streaming import results
from storeboard.streaming.loads import run_until_idle, start_fact_stream


def _paths(out_dir: str, kind: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {
        "table": f"{base}/{kind}/table",
        "checkpoint": f"{base}/{kind}/checkpoint",
        "quarantine": f"{base}/{kind}/quarantine",
    }


def _result(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A maintained result; empty as long as nothing usable has arrived."""
    nothing = spark.createDataFrame([], columns)
    if not tables.path_exists(spark, path):
        return nothing
    return spark.read.schema(columns).parquet(path).select(*nothing.columns)


def stream_load(spark: SparkSession, kind: str, source_dir: str, out_dir: str,
                max_files_per_trigger: int | None = None, hooks=()) -> DataFrame:
    """Upsert every delivery file that has arrived into the stored table."""
    p = _paths(out_dir, kind)
    q = start_fact_stream(spark, kind, source_dir, p["table"], p["checkpoint"], p["quarantine"],
                          max_files_per_trigger, list(hooks))
    run_until_idle(q)
    if not tables.path_exists(spark, p["table"]):
        return spark.createDataFrame([], loads.FACTS[kind][0])
    return loads.read_fact_table(spark, p["table"], kind)


def stream_daily_revenue(spark: SparkSession, source_dir: str, scenarios: DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Actual revenue per shop and day, kept current as sales deliveries stream in."""
    p = _paths(out_dir, "sales_day")
    result = f"{out_dir.rstrip('/')}/daily_revenue"
    stream_load(spark, "sales_day", source_dir, out_dir, max_files_per_trigger,
                [results.daily_revenue_hook(scenarios, p["table"], result)])
    return _result(spark, result, "shop_id bigint, day date, revenue decimal(22,2), n_products bigint")


def stream_site_activity(spark: SparkSession, source_dir: str, scenarios: DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly site activity per shop, kept current as counter deliveries stream in."""
    p = _paths(out_dir, "wsite_day")
    result = f"{out_dir.rstrip('/')}/site_activity"
    stream_load(spark, "wsite_day", source_dir, out_dir, max_files_per_trigger,
                [results.site_activity_hook(scenarios, p["table"], result)])
    counts = [f"{c} bigint" for c in ("visits", "unique_visitors", "active", "carts", "sales")]
    return _result(spark, result, ", ".join(["shop_id bigint", "month date", "last_day date", *counts]))


def stream_dashboard_feed(spark: SparkSession, sales_dir: str, site_dir: str, scenarios: DataFrame,
                          products: DataFrame, as_of: dt.date, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Republish the dashboard feed after every micro-batch of either stream;
    returns the last published records."""
    sp, wp = _paths(out_dir, "sales_day"), _paths(out_dir, "wsite_day")
    feed_path = f"{out_dir.rstrip('/')}/feed/as_of={as_of.isoformat()}"
    for kind, folder in (("sales_day", sales_dir), ("wsite_day", site_dir)):
        hook = results.feed_hook(kind, scenarios, products, sp["table"], wp["table"], feed_path, as_of)
        stream_load(spark, kind, folder, out_dir, max_files_per_trigger, [hook])
    if not tables.path_exists(spark, feed_path + "/records"):
        return spark.createDataFrame([], schemas.FEED)
    return feed_io.read_records(spark, feed_path + "/records")


def stream_shop_feed_envelopes(spark: SparkSession, sales_dir: str, site_dir: str, scenarios: DataFrame,
                               products: DataFrame, as_of: dt.date, out_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Republish the documents of the shops in every micro-batch of either stream;
    returns the last published document of each shop."""
    sp, wp = _paths(out_dir, "sales_day"), _paths(out_dir, "wsite_day")
    published = f"{out_dir.rstrip('/')}/shop_feed/as_of={as_of.isoformat()}"
    kept = f"{out_dir.rstrip('/')}/shop_records-{uuid.uuid4().hex}"
    hooks = results.shop_feed_hooks(scenarios, products, sp["table"], wp["table"], published, as_of, kept)
    try:
        for kind, folder in (("sales_day", sales_dir), ("wsite_day", site_dir)):
            stream_load(spark, kind, folder, out_dir, max_files_per_trigger, [hooks[kind]])
    finally:
        tables.remove_own_path(spark, kept)
    return _result(spark, published, results.SHOP_DOCUMENTS).select("batch", "record_count", "document")
