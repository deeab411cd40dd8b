"""Typed, key-checked loads of the delivered tables, and merges of new
deliveries into the loaded fact tables.

Fact tables are stored as Parquet partitioned by ``month`` (first day of the
day's month).  A load replaces the whole table; a merge rewrites only the
months that the delivery touches.  Rows with a NULL key column are never
loaded; they go to a quarantine table with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.operators import quality
from storeboard.operators.current import current_sales, current_site, current_targets
from storeboard.session import fresh_path
from storeboard.sources import tables

MONTH = schemas.StructField("month", schemas.DateType())

FACTS = {
    "sales_day": (schemas.SALES_DAY, schemas.SALES_KEY, current_sales),
    "wsite_day": (schemas.WSITE_DAY, schemas.SITE_KEY, current_site),
}


class KeyViolation(ValueError):
    """Raised instead of writing a table whose key is not unique."""


def null_key_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Delivered rows with a NULL key column, with the reason."""
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in key]))
    return df.withColumn("reason", F.array_join(reasons, ",")).where(F.col("reason") != "")


def current_facts(kind: str, delivered: DataFrame) -> DataFrame:
    """Current rows of a delivered fact table."""
    schema, _, pick = FACTS[kind]
    return pick(delivered.select(*schema.fieldNames()))


def month_layout(current: DataFrame) -> DataFrame:
    """Arrange current rows for a month-partitioned write.

    The per-key pick shuffles by natural key, where Spark first keeps the
    top row per key within each map task, so even a key repeated across a
    large share of the deliveries reaches one task as a handful of rows.
    The picked rows are then rebalanced by month (adaptive execution splits a
    large month into several tasks and merges small ones) and sorted by day,
    so each month gets a few large files whose day statistics prune reads."""
    return tables.with_month(current).hint("rebalance", "month").sortWithinPartitions("day", "shop_id")


def assert_unique(df: DataFrame, key: list[str], what: str) -> None:
    """Refuse to go on when ``key`` is held by several rows of ``df``."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise KeyViolation(f"{what}: key {tuple(dup[0][c] for c in key)} is held by {dup[0]['n']} rows")


def read_fact_table(spark: SparkSession, path: str, kind: str, months: list | None = None) -> DataFrame:
    """The loaded rows, of all months or of the given ones only; a table that
    no delivery has reached yet has no rows."""
    schema = FACTS[kind][0]
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = tables.read_stored(spark, path, schema, {"month": MONTH})
    if months is not None:
        stored = stored.where(F.col("month").isin(months))
    return stored.select(*schema.fieldNames())


def touched_months(delivery: DataFrame) -> list:
    """First days of the months that a delivery has rows for."""
    month = F.trunc("day", "month").alias("month")
    return [r["month"] for r in delivery.select(month).where("month is not null").distinct().collect()]


def delivery_marks(delivery: DataFrame) -> dict:
    """For each month that a delivery has rows for, the name of a file that marks
    these rows as merged.

    The name holds their number and the sums of both halves of their hashes, so it
    doesn't depend on their order.  Hashes skip NULLs, so which values are NULL is hashed as well."""
    nulls = [F.col(c).isNull() for c in delivery.columns]
    hashed = delivery.select(F.trunc("day", "month").alias("month"), F.xxhash64(*delivery.columns, *nulls).alias("h"))
    high, low = F.shiftrightunsigned("h", 32), F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))
    sums = hashed.where("month is not null").groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(high).alias("high"), F.sum(low).alias("low"))
    return {r["month"]: f"_merged-{r['n']:x}-{r['high']:x}-{r['low']:x}" for r in sums.collect()}


def merge_layout(kind: str, rows: DataFrame) -> DataFrame:
    """Current rows of ``rows`` by month, day and key, for a month-partitioned write.

    Ranges of the key are dealt to the tasks, so a task holds all rows of its keys and
    writes few months: one shuffle and one sort serve both the pick and the files."""
    _, key, pick = FACTS[kind]
    return pick(tables.with_month(rows).repartitionByRange("month", *key), by=["month", *key])


def finish_swaps(spark: SparkSession, table_path: str) -> None:
    """Complete merges that stopped after writing their months.

    A merge writes its months beside the table first.  Months that were written
    in full but not all put in place are put there before anything else reads or
    changes the table."""
    for staging in tables.subfolders(spark, staging_root(table_path)):
        if tables.path_exists(spark, f"{staging}/_SUCCESS") and not tables.path_exists(spark, f"{staging}/_APPLIED"):
            apply_months(spark, staging, table_path)


def staging_root(table_path: str) -> str:
    return table_path.rstrip("/") + "_months"


def apply_months(spark: SparkSession, staging: str, table_path: str) -> None:
    """Move the written months into the table.

    The months that they replace are kept below ``staging`` until the next merge writes
    there.  Moved months are gone from ``staging``, so this can be repeated after a stop."""
    for written in tables.subfolders(spark, staging):
        month = written.rsplit("/", 1)[1]
        if month.startswith("month="):
            tables.swap_folder(spark, written, f"{table_path}/{month}", f"{staging}/_replaced/{month}")
    tables.touch(spark, f"{staging}/_APPLIED")


def load_facts(spark: SparkSession, kind: str, delivered: DataFrame, table_path: str,
               quarantine_path: str) -> DataFrame:
    """Load delivered fact rows: quarantine NULL keys, keep the latest
    delivery per key, write the table partitioned by month, replacing it."""
    finish_swaps(spark, table_path)  # none may be left to undo this load later
    schema, key, _ = FACTS[kind]
    typed = delivered.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    tables.replace_table(null_key_rows(typed, key), quarantine_path)
    loaded = current_facts(kind, typed)
    tables.replace_table(month_layout(loaded), table_path, ["month"])
    return read_fact_table(spark, table_path, kind)


def merge_facts(spark: SparkSession, kind: str, table_path: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into a loaded fact table by key, newest delivery
    winning, reading and rewriting only the months the delivery touches.

    Merging the same delivery again changes nothing: each month names the delivery
    that was merged into it last and isn't written again for the same rows.  A merge
    that was stopped at any point is completed by the next one."""
    finish_swaps(spark, table_path)
    schema, key, _ = FACTS[kind]
    typed = delivery.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    typed = typed.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    marks = {month: mark for month, mark in delivery_marks(typed).items()
             if not tables.path_exists(spark, f"{table_path}/month={month}/{mark}")}
    if not marks:
        return read_fact_table(spark, table_path, kind)
    months = list(marks)
    news = typed.where(F.trunc("day", "month").isin(months))
    combined = read_fact_table(spark, table_path, kind, months).unionByName(news)
    staging = f"{staging_root(table_path)}/merge"
    merge_layout(kind, combined).write.mode("overwrite").partitionBy("month").parquet(staging)
    for month, mark in marks.items():
        tables.touch(spark, f"{staging}/month={month}/{mark}")
    apply_months(spark, staging, table_path)
    return read_fact_table(spark, table_path, kind)


def load_checked(spark: SparkSession, checked: DataFrame, schema: schemas.StructType, table_path: str,
                 quarantine_path: str) -> DataFrame:
    """Store rows that break no rule unchanged; refused rows go to quarantine
    with the ``broken_rules`` as their reason."""
    staging = fresh_path(spark, "staging")
    checked.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    refused = staged.where(F.size("broken_rules") > 0).withColumn("reason", F.array_join("broken_rules", ","))
    tables.replace_table(refused.drop("broken_rules"), quarantine_path)
    tables.replace_table(staged.where(F.size("broken_rules") == 0).drop("broken_rules"), table_path)
    tables.remove_own_path(spark, staging)
    return tables.read_stored(spark, table_path, schema)


def load_products(spark: SparkSession, products: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the catalogue under its rules."""
    checked = quality.product_rules(products.select(*schemas.PRODUCTS.fieldNames()))
    return load_checked(spark, checked, schemas.PRODUCTS, table_path, quarantine_path)


def load_scenarios(spark: SparkSession, scenarios: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the scenario table under its rules."""
    checked = quality.scenario_rules(scenarios.select(*schemas.SCENARIOS.fieldNames()))
    return load_checked(spark, checked, schemas.SCENARIOS, table_path, quarantine_path)


def load_targets(spark: SparkSession, targets: DataFrame, table_path: str) -> DataFrame:
    """Write the target revision in force per shop, year and measure."""
    cur = current_targets(targets.select(*schemas.TARGETS.fieldNames()))
    tables.replace_table(cur, table_path)
    cols = ["shop_id", "year", "measure", "target_id", "amount", "profile", "set_at"]
    return tables.read_stored(spark, table_path, schemas.TARGETS).select(*cols)


def account(delivered: dict[str, DataFrame], refused: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows delivered, refused by a rule, superseded and loaded.

    Superseded rows broke no rule but repeat another row or were replaced by a
    later delivery."""
    counts = [
        frame.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), F.lit(what).alias("what"), "n")
        for what, frames in (("delivered", delivered), ("refused", refused), ("loaded", loaded))
        for table, frame in frames.items()
    ]
    per_table = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).alias(f"n_{what}")
          for what in ("delivered", "refused", "loaded")])
    superseded = F.col("n_delivered") - F.col("n_refused") - F.col("n_loaded")
    return per_table.select("table_name", "n_delivered", "n_refused", superseded.alias("n_superseded"), "n_loaded")


def merge_duplicate_products(spark: SparkSession, sales: DataFrame, products: DataFrame, table_path: str) -> DataFrame:
    """Current sales with every duplicate catalogue row's id replaced by the
    smallest id of the same category, type and name, stored by month.

    Only the ids that change are joined; sales of unknown products keep theirs."""
    triple = ["prod_cat", "prod_type", "prod_name"]
    kept = products.groupBy(*triple).agg(F.min("prod_id").alias("kept_id"), F.collect_set("prod_id").alias("ids"))
    moved = kept.select("kept_id", F.explode("ids").alias("prod_id")).where("prod_id != kept_id")
    current = current_sales(sales.select(*schemas.SALES_DAY.fieldNames())).join(moved, "prod_id", "left")
    merged = current.groupBy("day", "shop_id", F.coalesce("kept_id", "prod_id").alias("prod_id"), "metric_id").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum(F.col("units").cast("long")).alias("units"),
        F.sum((F.col("price") - F.col("cost")) * F.col("units")).cast("decimal(34,2)").alias("profit"),
        F.count(F.lit(1)).alias("n_merged"),
    )
    tables.replace_table(month_layout(merged), table_path, ["month"])
    return tables.read_stored(spark, table_path, merged.schema, {"month": MONTH}).select(*merged.columns)


def key_violations(scenarios: DataFrame, products: DataFrame, sales: DataFrame, site: DataFrame) -> DataFrame:
    """Every key, uniqueness, not-null and length violation of the delivered
    catalogue, scenario and fact tables."""
    parts = [
        quality.key_violations_of(scenarios, "scenarios"),
        quality.key_violations_of(products, "products"),
        quality.key_violations_of(sales, "sales_day"),
        quality.key_violations_of(site, "wsite_day"),
    ]
    return reduce(DataFrame.unionByName, parts)


SITE_FACT_COLS = ["day", "shop_id", "metric_id", *schemas.SITE_COUNTERS]


def store_site_plan(spark: SparkSession, loaded_site: DataFrame, plan: DataFrame, year: int,
                    table_path: str, plan_metric_id: int = 1) -> DataFrame:
    """The site fact table after a planning run for ``year``: loaded rows
    except the old plan of that year, plus the new plan rows.  The key is
    checked before writing; a duplicate refuses the write."""
    keep = loaded_site.where(~((F.col("metric_id") == plan_metric_id) & (F.year("day") == year)))
    keep = keep.select(*SITE_FACT_COLS)
    tagged = plan.select(
        "day", "shop_id", F.lit(plan_metric_id).cast("long").alias("metric_id"),
        *[F.col(c).cast("int").alias(c) for c in schemas.SITE_COUNTERS],
    )
    table = keep.unionByName(tagged)
    assert_unique(table, schemas.SITE_KEY, "site fact table")
    tables.replace_table(tables.with_month(table).hint("rebalance", "month"), table_path, ["month"])
    return spark.read.parquet(table_path).select(*SITE_FACT_COLS)
