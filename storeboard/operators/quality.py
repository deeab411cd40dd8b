"""Key, uniqueness, not-null and length rules for delivered tables.

Spark's file tables declare no keys, so the rules are checked as queries:
duplicate keys by aggregation, NULLs and lengths by column predicates.  The
same rule definitions drive both the violation report and the quarantine of
refused rows at load time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from storeboard import schemas


def key_text(df: DataFrame, cols: list[str]) -> Column:
    """Key values joined by '|', dates as yyyy-MM-dd, NULL as empty."""
    parts = []
    for c in cols:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, DateType):
            col = F.date_format(col, "yyyy-MM-dd")
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def _report(df: DataFrame, table: str, rule: Column | str, text: Column) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), rule_col.alias("rule"), text.alias("key_text"))


def key_violations_of(df: DataFrame, table: str) -> DataFrame:
    """All rule violations of one table as (table_name, rule, key_text, n_rows)."""
    key = schemas.PRIMARY_KEYS[table]
    parts: list[DataFrame] = []
    # Primary key: a key value held by several rows; all identical or not.
    filled = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    # Rows are compared by a hash of all columns, so one grouping by key is enough.  The
    # hash passes over NULLs, so where they stand is hashed too.
    content = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_key = filled.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), (F.min(content) != F.max(content)).alias("_differ")
    ).where(F.col("n_rows") > 1)
    parts.append(per_key.select(
        F.lit(table).alias("table_name"),
        F.when(F.col("_differ"), "primary_key").otherwise("duplicate_row").alias("rule"),
        key_text(per_key, key).alias("key_text"), "n_rows",
    ))
    # Not-null and length rules, reported by the row's key.
    row_rules = []
    for c in schemas.NOT_NULL.get(table, []):
        row_rules.append((f"not_null:{c}", F.col(c).isNull()))
    for c, limit in schemas.MAX_LENGTHS.get(table, {}).items():
        row_rules.append((f"length:{c}", F.char_length(F.col(c)) > limit))
    if row_rules:
        flagged = df.select(
            key_text(df, key).alias("key_text"),
            broken(row_rules).alias("_rules"),
        ).where(F.size("_rules") > 0)
        parts.append(flagged.select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"), "key_text")
                     .groupBy("table_name", "rule", "key_text").agg(F.count(F.lit(1)).alias("n_rows")))
    # Uniqueness of the natural name.
    uniq = schemas.UNIQUE.get(table)
    if uniq:
        groups = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in uniq])) \
            .groupBy(*uniq).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
        parts.append(groups.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                                   key_text(groups, uniq).alias("key_text"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def broken(checks: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds for a row."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def scenario_rules(scenarios: DataFrame) -> DataFrame:
    """Every scenario row with the list of rules it breaks (empty when none).

    An id held by several rows is refused on all of them; names may repeat."""
    per_id = scenarios.where(F.col("metric_id").isNotNull()).groupBy("metric_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    checks = [
        *[(f"not_null:{c}", F.col(c).isNull()) for c in schemas.NOT_NULL["scenarios"]],
        ("primary_key", F.col("_id_rows") > 1),
        *[(f"length:{c}", F.char_length(F.col(c)) > n) for c, n in schemas.MAX_LENGTHS["scenarios"].items()],
    ]
    return scenarios.join(per_id, "metric_id", "left").select(*scenarios.columns, broken(checks).alias("broken_rules"))


def product_rules(products: DataFrame) -> DataFrame:
    """Every catalogue row with the list of rules it breaks (empty when none).

    Within a group sharing (category, type, name), every row but the one of
    smallest id breaks uniqueness, even if that row is refused for another
    rule.  A product id held by several rows is refused on all of them.

    Group facts (rows per id, smallest id per name) are aggregated with a
    map-side combine and joined back, so a group of copies holding a large
    share of the catalogue is never sorted in one task."""
    triple = ["prod_cat", "prod_type", "prod_name"]
    filled = F.col("prod_cat").isNotNull() & F.col("prod_type").isNotNull() & F.col("prod_name").isNotNull()
    per_id = products.where(F.col("prod_id").isNotNull()).groupBy("prod_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    per_name = products.where(filled).groupBy(*triple).agg(F.min("prod_id").alias("_first_id"))
    rows = products.join(per_id, "prod_id", "left").join(per_name, triple, "left")
    checks = [
        ("not_null:prod_id", F.col("prod_id").isNull()),
        ("primary_key", F.col("prod_id").isNotNull() & (F.col("_id_rows") > 1)),
        *[(f"not_null:{c}", F.col(c).isNull()) for c in triple],
        *[(f"length:{c}", F.char_length(F.col(c)) > n) for c, n in schemas.MAX_LENGTHS["products"].items()],
        ("unique", filled & ~F.col("prod_id").eqNullSafe(F.col("_first_id"))),
    ]
    return rows.withColumn("broken_rules", broken(checks)).select(*products.columns, "broken_rules")
