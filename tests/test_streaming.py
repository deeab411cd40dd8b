"""Streaming loads survive replays and restarts and apply late corrections."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.plans import feed, loads
from storeboard.streaming import results, runs, silence
from tests.fixtures import frames


def _rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.SALES_DAY.fieldNames()).collect())


def _deliver(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_" + name))
    src = os.path.join(folder, "_" + name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.replace(os.path.join(src, part), os.path.join(folder, name + ".parquet"))


def test_replayed_batch_and_late_correction(spark, tmp_path):
    t = frames(spark)
    sales = t["sales_day"]
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(incoming)
    _deliver(sales.where(F.col("batch_id") < 105), incoming, "a")
    _deliver(sales.where(F.col("batch_id") >= 105), incoming, "b")
    first = _rows(runs.stream_load(spark, "sales_day", incoming, out, 1))
    assert first == _rows(loads.current_facts("sales_day", sales))
    # Forget that the last micro-batch was committed, as after a crash
    # between the table write and the commit: the batch is replayed.
    commits = os.path.join(out, "sales_day", "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert _rows(runs.stream_load(spark, "sales_day", incoming, out, 1)) == first
    # A correction of 2014-03-20, delivered late, replaces the earlier value.
    late = spark.createDataFrame([(dt.date(2014, 3, 20), 1, 0, 0, Decimal("21.00"), Decimal("5.25"), Decimal("6.00"), 4,
                                   dt.datetime(2014, 6, 1), 900)], schemas.SALES_DAY)
    _deliver(late, incoming, "c")
    after = _rows(runs.stream_load(spark, "sales_day", incoming, out, 1))
    assert after == _rows(loads.current_facts("sales_day", sales.unionByName(late)))
    assert [r[4] for r in after if r[0] == dt.date(2014, 3, 20)] == [Decimal("21.00")]


def test_streamed_daily_revenue_replaces_corrected_values(spark, tmp_path):
    t = frames(spark)
    sales = t["sales_day"]
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(incoming)
    _deliver(sales.where(F.col("loaded_at") < dt.datetime(2014, 3, 6, 3)), incoming, "a")
    _deliver(sales.where(F.col("loaded_at") >= dt.datetime(2014, 3, 6, 3)), incoming, "b")
    got = runs.stream_daily_revenue(spark, incoming, t["scenarios"], out, 1)
    want = results.daily_revenue(loads.current_facts("sales_day", sales), t["scenarios"])
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.select(*got.columns).collect())
    day6 = [r["revenue"] for r in got.collect() if r["day"] == dt.date(2014, 3, 6)]
    assert day6 == [Decimal("128.00")]


def test_daily_revenue_counts_products_once_over_several_scenarios(spark):
    t = frames(spark)
    row = t["sales_day"].where("metric_id = 0").limit(1)
    both = row.union(row.withColumn("metric_id", F.lit(7).cast("long")))
    real = t["scenarios"].where("metric_id = 0")
    assert [r["n_products"] for r in results.daily_revenue(both, real.union(real)).collect()] == [1]
    two = real.union(real.withColumn("metric_id", F.lit(7).cast("long")))
    assert [r["n_products"] for r in results.daily_revenue(both, two).collect()] == [1]


def test_daily_revenue_of_one_scenario_is_not_shuffled_by_product(spark):
    t = frames(spark)
    plan = results.daily_revenue(t["sales_day"], t["scenarios"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_streams_return_empty_results_before_anything_arrives(spark, tmp_path):
    t = frames(spark)
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(incoming)
    day = dt.date(2014, 3, 20)

    def all_results():
        yield runs.stream_daily_revenue(spark, incoming, t["scenarios"], f"{out}/revenue")
        yield runs.stream_site_activity(spark, str(tmp_path), t["scenarios"], f"{out}/site")
        yield runs.stream_dashboard_feed(spark, incoming, str(tmp_path), t["scenarios"], t["products"], day, f"{out}/feed")
        yield runs.stream_shop_feed_envelopes(spark, incoming, str(tmp_path), t["scenarios"], t["products"], day, f"{out}/shops")
        yield silence.stream_silent_shops(spark, incoming, t["scenarios"], f"{out}/silence")

    assert [df.count() for df in all_results()] == [0] * 5
    _deliver(t["sales_day"].limit(2).withColumn("day", F.lit(None).cast("date")), incoming, "a")
    assert runs.stream_daily_revenue(spark, incoming, t["scenarios"], f"{out}/revenue").count() == 0


def test_silent_shops_are_reported_until_a_late_file_disproves_it(spark, tmp_path):
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(incoming)
    scenarios = frames(spark)["scenarios"]

    def arrive(name, *deliveries):
        rows = [(dt.date(2014, 3, 1), shop, 1, metric, None, None, None, None, dt.datetime(2014, 3, day, hour), 1) for shop, metric, day, hour in deliveries]
        _deliver(spark.createDataFrame(rows, schemas.SALES_DAY), incoming, name)
        return sorted((r[0], r[1].day, (r[2] - r[1]).days) for r in silence.stream_silent_shops(spark, incoming, scenarios, out, 1).collect())

    assert arrive("a", (1, 0, 1, 0), (2, 0, 3, 0), (3, 1, 1, 0)) == []  # just two days, and a planned row
    assert arrive("b", (2, 0, 5, 0), (2, 0, 5, 0)) == [(1, 1, 2)]
    assert arrive("c", (1, 0, 9, 0)) == [(1, 1, 2), (2, 5, 2)]
    assert arrive("d", (1, 0, 3, 0)) == [(1, 3, 2), (2, 5, 2)]
    assert arrive("e", (1, 0, 5, 0), (1, 0, 7, 0)) == [(2, 5, 2)]


def test_shop_documents_stand_in_few_folders_however_many_shops(spark, tmp_path):
    t = frames(spark)
    day, out = dt.date(2014, 3, 20), str(tmp_path / "out")
    sales_in, site_in = str(tmp_path / "sales"), str(tmp_path / "site")
    os.makedirs(sales_in)
    os.makedirs(site_in)
    shops = spark.range(1, results.SHOP_GROUPS + 101).withColumnRenamed("id", "shop_id")
    sales = t["sales_day"].where("day = '2014-03-20' and shop_id = 1").drop("shop_id").crossJoin(shops).select(*schemas.SALES_DAY.fieldNames())
    again = sales.where("shop_id = 7").withColumns({"revenue": F.lit("7.00").cast("decimal(12,2)"), "loaded_at": F.lit(dt.datetime(2014, 7, 1))})

    def publish():
        got = runs.stream_shop_feed_envelopes(spark, sales_in, site_in, t["scenarios"], t["products"], day, out)
        return sorted(tuple(r) for r in got.collect())

    def wanted(delivered):
        docs = feed.shop_documents(delivered, t["wsite_day"].limit(0), t["scenarios"], t["products"], day)
        return sorted(tuple(r) for r in docs.select("batch", "record_count", "document").collect())

    _deliver(sales, sales_in, "a")
    assert publish() == wanted(sales)
    _deliver(again, sales_in, "b")
    assert publish() == wanted(sales.union(again))
    folders = [n for n in os.listdir(f"{out}/shop_feed/as_of={day}") if "=" in n]
    assert 1 < len(folders) <= results.SHOP_GROUPS


def test_site_counters_compute_sales_records_only_for_groups_with_a_new_shop(spark, tmp_path, monkeypatch):
    t = frames(spark)
    day, out = dt.date(2014, 3, 20), str(tmp_path / "out")
    sales_in, site_in = str(tmp_path / "sales"), str(tmp_path / "site")
    os.makedirs(sales_in)
    os.makedirs(site_in)
    computed = []

    def sales_records(*args, make=feed.sales_records):
        computed.append([r["shop_id"] for r in args[-1].collect()])
        return make(*args)

    def site_of(shop):
        return t["wsite_day"].withColumn("shop_id", F.lit(shop).cast("long"))

    site = site_of(1).union(site_of(None))
    _deliver(t["sales_day"].where("shop_id = 1"), sales_in, "a")
    _deliver(site, site_in, "a")
    _deliver(site_of(9).union(site), site_in, "b")
    monkeypatch.setattr(feed, "sales_records", sales_records)
    got = runs.stream_shop_feed_envelopes(spark, sales_in, site_in, t["scenarios"], t["products"], day, out, 1)
    assert sorted(computed) == [[1], [9]]
    monkeypatch.undo()
    want = feed.shop_documents(t["sales_day"].where("shop_id = 1"), site.union(site_of(9)), t["scenarios"], t["products"], day)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.select(*got.columns).collect())
    assert not [name for name in os.listdir(out) if name.startswith("shop_records")]
