"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix, shard.

Every stage is a function of ``(spark, docs, folder)``.  Its result is stored and read
again as the next stage's ``docs``, so a lost executor or a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard.llm import decontamination, mixing, near_dedup, sharding, toxicity
from storeboard.llm.tables import documents, store

TOXIC_FROM = 0.5
SIMILAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half.

    Null and empty texts score as the labelled examples do on average, so they stay
    unless most examples are toxic.  Repeated rows stay or go together.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = "score_of_" + max(docs.columns, key=len)  # a name that no column has
    scored = toxicity.scored(docs, labels, score_col=score, evidence_col=f"{score}_evidence")
    return scored.filter(F.col(score) < TOXIC_FROM).select(*docs.columns)


def numbered(docs: DataFrame, stage: str) -> tuple[DataFrame, str]:
    """Stored rows of ``docs`` with a unique number each, and the name of its column.

    Documents can lack an id or share one; by its number each row is judged alone.
    """
    number = "number_of_" + max(docs.columns, key=len)  # a name that no column has
    return store(docs.withColumn(number, F.monotonically_increasing_id()), f"pipeline/{stage}_rows"), number


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    rows, number = numbered(docs, "near_duplicates")
    groups = near_dedup.near_duplicates(rows, id_col=number, percent=SIMILAR_PERCENT).select(number, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    first = rows.select(number, "doc_id").join(groups, number).groupBy("component_id").agg(F.min_by(number, order).alias(number))
    return rows.join(first, number, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts hold none and stay.  Each row is judged by its own text, also
    where rows share an id or have none.
    """
    rows, number = numbered(docs, "benchmark_decontamination")
    leaks = decontamination.contaminated(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=number)
    return rows.join(leaks.select(number).distinct(), number, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as many times as its source's target weight asks for.

    Documents are told apart by id and text, so the same documents always give the same mix.
    """
    name = "key_of_" + max(docs.columns, key=len)  # a name that no column has
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    mixed = mixing.mixed(rows, id_col=name).groupBy(F.col(name).alias("mixed_key"), F.col("source").alias("mixed_source"))
    copies = mixed.agg(F.max("copies").alias("mixed_copies"))
    both = (F.col(name) == F.col("mixed_key")) & F.col("source").eqNullSafe(F.col("mixed_source"))
    taken = rows.join(copies.filter("mixed_copies > 0"), both)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "mixed_copies")).alias("mixed_copy")).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot.

    Null and empty texts take a slot like any others, and equal texts share a shard
    while one has room for them.  Columns named ``shard`` or ``slot`` are replaced.
    """
    return sharding.sharded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
