"""Typed loads: quarantine, idempotence, merges and key checks."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.plans import loads
from storeboard.sources import tables
from tests.fixtures import frames

D = dt.date


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_quarantines_null_keys_and_is_idempotent(spark):
    t = frames(spark)
    # A delivered row without a shop, made up for the test.
    bad = spark.createDataFrame([(D(2014, 3, 2), None, 0, 0, Decimal("1.00"), None, None, 1,
                                  dt.datetime(2014, 3, 3), 999)], schemas.SALES_DAY)
    delivered = t["sales_day"].unionByName(bad)
    work = tempfile.mkdtemp(prefix="load-")
    first = _rows(loads.load_facts(spark, "sales_day", delivered, work + "/t", work + "/q"))
    again = _rows(loads.load_facts(spark, "sales_day", delivered.orderBy(F.rand(3)), work + "/t", work + "/q"))
    assert first == again
    keys = [(r[0], r[1], r[2], r[3]) for r in first]
    assert len(keys) == len(set(keys))
    q = spark.read.parquet(work + "/q").collect()
    assert len(q) == 1 and q[0]["reason"] == "not_null:shop_id"
    corrected = [r for r in first if r[0] == D(2014, 3, 6)][0]
    assert corrected[4] == Decimal("128.00")
    assert any(os.path.basename(p).startswith("month=") for p in os.listdir(work + "/t"))


def test_merge_equals_full_load_for_any_split(spark):
    t = frames(spark)
    sales = t["sales_day"]
    full = _rows(loads.current_facts("sales_day", sales))
    for split in (100, 108, 112, 200):
        work = tempfile.mkdtemp(prefix="merge-")
        loads.load_facts(spark, "sales_day", sales.where(F.col("batch_id") < split), work + "/t", work + "/q")
        delivery = sales.where(F.col("batch_id") >= split)
        once = _rows(loads.merge_facts(spark, "sales_day", work + "/t", delivery))
        twice = _rows(loads.merge_facts(spark, "sales_day", work + "/t", delivery))
        assert once == full == twice


def test_next_merge_completes_one_that_stopped_during_its_swap(spark, monkeypatch):
    sales = frames(spark)["sales_day"]
    path = tempfile.mkdtemp(prefix="swap-") + "/t"
    loads.load_facts(spark, "sales_day", sales.where("batch_id < 108"), path, path + "_q")
    lost = loads.touched_months(sales.where("batch_id >= 108"))[0]

    def stop_after_losing_a_month(spark, staging, table_path):
        shutil.move(f"{table_path}/month={lost}", tempfile.mkdtemp(prefix="lost-"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(loads, "apply_months", stop_after_losing_a_month)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.merge_facts(spark, "sales_day", path, sales.where("batch_id >= 108"))
    after = loads.merge_facts(spark, "sales_day", path, sales.where("batch_id >= 108"))
    assert _rows(after) == _rows(loads.current_facts("sales_day", sales))


def test_merge_shuffles_once_for_pick_and_files(spark):
    plan = loads.merge_layout("sales_day", frames(spark)["sales_day"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "rangepartitioning(month" in plan


def test_repeated_merge_writes_nothing_until_the_month_changes(spark, tmp_path):
    sales, path = frames(spark)["sales_day"], str(tmp_path / "t")
    delivery = sales.where("batch_id >= 108")

    def files():
        return sorted(f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet"))

    loads.load_facts(spark, "sales_day", sales.where("batch_id < 108"), path, path + "_q")
    loaded = files()
    first = _rows(loads.merge_facts(spark, "sales_day", path, delivery))
    merged = files()
    assert merged != loaded
    assert _rows(loads.merge_facts(spark, "sales_day", path, delivery.orderBy(F.rand(5)))) == first
    assert files() == merged
    month = loads.touched_months(delivery)[0]
    shutil.move(f"{path}/month={month}", str(tmp_path / "lost"))
    again = _rows(loads.merge_facts(spark, "sales_day", path, delivery))
    of_month = [r for r in again if r[0].replace(day=1) == month]
    assert of_month == [r for r in _rows(loads.current_facts("sales_day", delivery)) if r[0].replace(day=1) == month]


def test_deliveries_that_differ_in_the_place_of_a_null_are_told_apart(spark):
    row = frames(spark)["sales_day"].limit(1)
    price = F.lit("5.00").cast("decimal(12,2)")
    a, b = (row.withColumns({c: F.lit(None).cast("decimal(12,2)"), other: price}) for c, other in (("price", "cost"), ("cost", "price")))
    assert loads.delivery_marks(a) != loads.delivery_marks(b)


def test_first_delivery_with_only_null_keys_leaves_an_empty_table(spark):
    path = tempfile.mkdtemp(prefix="empty-") + "/t"
    nulls = frames(spark)["sales_day"].withColumn("shop_id", F.lit(None).cast("long"))
    assert loads.merge_facts(spark, "sales_day", path, nulls).count() == 0


def test_merge_reads_only_the_months_of_the_delivery(spark):
    sales = frames(spark)["sales_day"]
    path = tempfile.mkdtemp(prefix="prune-") + "/t"
    loads.load_facts(spark, "sales_day", sales, path, path + "_q")
    plan = loads.read_fact_table(spark, path, "sales_day", [D(2014, 3, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_site_plan_write_refuses_duplicate_keys(spark):
    t = frames(spark)
    loaded = loads.current_facts("wsite_day", t["wsite_day"])
    plan = spark.createDataFrame([(1, D(2014, 5, 1), *range(9)), (1, D(2014, 5, 1), *range(9))],
                                 "shop_id bigint, day date, " + ", ".join(f"{c} bigint" for c in schemas.SITE_COUNTERS))
    with pytest.raises(loads.KeyViolation):
        loads.store_site_plan(spark, loaded, plan, 2014, tempfile.mkdtemp(prefix="plan-") + "/site")


def test_product_rules(spark):
    rows = [
        (1, "Products", "Accessories", "Cable", None, None, None, 1.0),
        (2, "Products", "Accessories", "Cable", None, None, None, 1.0),
        (3, "products", "Accessories", "Cable", None, None, None, 1.0),
        (4, "Products", "Accessories", "x" * 65, None, None, None, 1.0),
        (5, "Products", None, "Plug", None, None, None, 1.0),
        (6, "Products", "Accessories", "Plug", "d" * 257, None, None, 1.0),
    ]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    work = tempfile.mkdtemp(prefix="products-")
    kept = sorted(r["prod_id"] for r in loads.load_products(spark, df, work + "/t", work + "/q").collect())
    assert kept == [1, 3]
    reasons = {r["prod_id"]: r["reason"] for r in spark.read.parquet(work + "/q").collect()}
    assert reasons == {2: "unique", 4: "length:prod_name", 5: "not_null:prod_type", 6: "length:prod_desc"}


def test_a_stopped_load_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    old = spark.range(5).select("id", (F.col("id") % 2).alias("part"))
    tables.replace_table(old, path, ["part"])
    failing = old.select("id", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("part")).cast("long").alias("part"))
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(failing, path, ["part"])
    assert spark.read.parquet(path).count() == 5
    tables.replace_table(old.where("id > 2"), path, ["part"])
    assert sorted((r["id"], r["part"]) for r in spark.read.parquet(path).collect()) == [(3, 1), (4, 0)]
