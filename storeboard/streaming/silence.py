"""Shops that have stopped delivering, watched on the stream of sales deliveries.

A shop's deliveries form spells: times no further apart than the allowed silence.  Each spell
ends in a silence, which is reported as soon as a delivery of any shop shows that the time is
up.  Spells can be merged in any order, so files may arrive out of order: a late file that
fills a silence joins two spells, and the alert between them is gone.

The state is a small table with a row per spell.  Every micro-batch writes it anew beside the
one before, so a batch that is replayed after a stop starts from the same state again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeboard import schemas
from storeboard.operators.current import scenario_rows
from storeboard.plans.kpis import REAL
from storeboard.sources import tables
from storeboard.streaming.loads import run_until_idle

SILENCE = timedelta(hours=48)
SPELLS = "shop_id bigint, first_delivery timestamp, last_delivery timestamp, stream_batch bigint"


def merged_spells(spells: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """Join the spells (or single deliveries) of a shop that are no further apart than ``silence``."""
    by_start = Window.partitionBy("shop_id").orderBy("first_delivery", "last_delivery")
    latest = F.max("last_delivery").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_delivery") > latest + F.lit(silence), F.lit(False))
    counted = spells.withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return counted.groupBy("shop_id", "spell").agg(F.min("first_delivery").alias("first_delivery"), F.max("last_delivery").alias("last_delivery")).drop("spell")


def silent_shops(spells: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """One alert for each spell that ended more than ``silence`` before the latest delivery of all."""
    alert_at = F.col("last_delivery") + F.lit(silence)
    now = spells.agg(F.max("last_delivery")).scalar()
    return spells.where(alert_at < now).select("shop_id", "last_delivery", alert_at.alias("alert_at"))


def stored_spells(spark: SparkSession, folder: str, slots: tuple[int, ...] = (0, 1)) -> DataFrame:
    """The spells of the latest micro-batch that wrote to one of the two ``slots``."""
    state = spark.createDataFrame([], SPELLS)
    for slot in slots:
        if tables.path_exists(spark, f"{folder}/{slot}/_SUCCESS"):
            state = state.union(spark.read.schema(SPELLS).parquet(f"{folder}/{slot}"))
    return state.where(F.col("stream_batch") == state.agg(F.max("stream_batch")).scalar()).drop("stream_batch")


def stream_silent_shops(spark: SparkSession, source_dir: str, scenarios: DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the delivery files that have arrived and return all alerts as they stand.

    The alerts are also stored below ``out_dir`` after every micro-batch, so a silence is
    reported while the stream runs.  Calling it again resumes from the checkpoint."""
    base = out_dir.rstrip("/") + "/silent_shops"
    reader = spark.readStream.schema(schemas.SALES_DAY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def watch(batch: DataFrame, batch_id: int) -> None:
        real = batch.join(F.broadcast(scenario_rows(scenarios, REAL)), "metric_id", "left_semi").where("shop_id is not null and loaded_at is not null")
        delivered = real.select("shop_id", F.col("loaded_at").alias("first_delivery"), F.col("loaded_at").alias("last_delivery")).distinct()
        # Batches take turns between two slots, so the state of the one before is never overwritten here.
        earlier = stored_spells(spark, f"{base}/state", (1 - batch_id % 2,))
        merged = merged_spells(earlier.union(delivered)).withColumn("stream_batch", F.lit(batch_id).cast("long"))
        slot = f"{base}/state/{batch_id % 2}"
        tables.replace_table(merged, slot)
        tables.replace_table(silent_shops(spark.read.schema(SPELLS).parquet(slot)), f"{base}/alerts")

    stream = reader.parquet(source_dir).writeStream.foreachBatch(watch).option("checkpointLocation", f"{base}/checkpoint")
    run_until_idle(stream.trigger(availableNow=True).start())
    return silent_shops(stored_spells(spark, f"{base}/state"))
